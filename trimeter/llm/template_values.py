"""The chat template sandbox: supported value types and the allowlist of operations on them.

Values are plain data, and ``a.b`` only performs dictionary lookups. Every operation preserves the provenance of
strings (see ``quoting``).
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from trimeter.llm.quoting import CONTENT, Quoted, concat_quoted, change_case
from trimeter.llm.template_syntax import TemplateError


class TemplateRaisedError(TemplateError):
    """Raised when a template calls ``raise_exception``, usually because a conversation's roles are out of order."""


@dataclass(frozen=True)
class PartialList(Sequence):
    """A view of indices ``places`` of a list too long for one task, which stores the ``held`` items and renders the ``own`` range."""

    held: Mapping[int, object]
    own: range
    places: range

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, key: int | slice) -> object:
        if isinstance(key, slice):
            return replace(self, places=self.places[key])
        if self.places[key] not in self.held:
            raise TemplateError(
                f"turn {self.places[key]} is out of reach in a conversation that is rendered in parts"
            )
        return self.held[self.places[key]]


def as_text(value: object) -> str:
    """Convert a value to output text. Lists and dictionaries may contain anything, so they are tagged entirely as ``CONTENT``."""
    if isinstance(value, str):
        return value
    if value is None or isinstance(value, int):
        return "" if value is None else str(value)
    return Quoted.of(
        str(tuple(value) if isinstance(value, PartialList) else value), CONTENT
    )


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    in_bounds = (
        isinstance(container, Sequence)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if in_bounds else None


def _lstrip(value: object, characters: str | None = None) -> str:
    text = as_text(value)
    return text[len(text) - len(text.lstrip(characters)) :]


def _rstrip(value: object, characters: str | None = None) -> str:
    text = as_text(value)
    return text[: len(text.rstrip(characters))]


def _strip(value: object, characters: str | None = None) -> str:
    return _rstrip(_lstrip(value, characters), characters)


def _split(value: object, separator: str) -> tuple[str, ...]:
    text, parts, start = as_text(value), [], 0
    for part in text.split(separator):
        parts.append(text[start : start + len(part)])
        start += len(part) + len(separator)
    return tuple(parts)


def _join(items: Sequence, separator: str = "") -> str:
    return concat_quoted(
        [text for i in range(len(items)) for text in (separator, as_text(items[i]))][1:]
    )


def _make_case_converter(method_name: str) -> Callable[[object], str]:
    return lambda value: change_case(as_text(value), getattr(str, method_name))


def _raise_exception(reason: object) -> None:
    raise TemplateRaisedError(str(reason))


OPERATIONS: dict[str, Callable] = {
    "item": _get_item,
    "slice": lambda items, start, end: items[start:end],
    "list": lambda *items: items,
    "not": operator.not_,
    "in": lambda item, container: item in container,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: as_text(left) + as_text(right),
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
    "|length": len,
    "|first": lambda items: _get_item(items, 0),
    "|last": lambda items: _get_item(items, -1),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|join": _join,
    "|trim": _strip,
    ".strip": _strip,
    ".lstrip": _lstrip,
    ".rstrip": _rstrip,
    ".split": _split,
    ".startswith": str.startswith,
    ".endswith": str.endswith,
    ".get": dict.get,
    **{
        f"{prefix}replace": lambda value, old, new: _join(_split(value, old), new)
        for prefix in "|."
    },
    **{
        f"{prefix}{name}": _make_case_converter(name)
        for prefix in "|."
        for name in ("lower", "upper", "capitalize", "title")
    },
    "raise_exception()": _raise_exception,
}
