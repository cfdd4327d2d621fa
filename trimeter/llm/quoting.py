r"""Track which characters come from chat messages and which from the template, so only message text is escaped.

Escaping runs once, on the rendered text. Templates therefore see the raw input, their filters cannot undo an escape,
and a control string is detected even if a field supplies only part of it. All escape sequences start with a backslash:
``\n`` is a line feed in a role, ``\&`` is the empty string, and any other escaped character is a literal.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

TEMPLATE, CONTENT, ROLE = " ", "c", "r"

_ESCAPES = {"n": "\n", "&": ""}


class Quoted(str):
    """A string with one origin tag per character in ``origins``. Slicing and concatenation preserve the tags."""

    origins: str

    @classmethod
    def of(cls, text: str, origins: str) -> "Quoted":
        """Create a tagged string. If ``origins`` is a single tag, it applies to every character."""
        quoted = cls(text)
        quoted.origins = origins * len(text) if len(origins) == 1 else origins
        return quoted

    def __getitem__(self, key: int | slice) -> "Quoted":
        return Quoted.of(super().__getitem__(key), self.origins[key])

    def __add__(self, other: str) -> "Quoted":
        return concat_quoted([self, other])

    def __radd__(self, other: str) -> "Quoted":
        return concat_quoted([other, self])


def concat_quoted(texts: Sequence[str]) -> Quoted:
    """Concatenate ``texts``, preserving origins. Plain strings are tagged as template text."""
    origins = (
        text.origins if isinstance(text, Quoted) else TEMPLATE * len(text)
        for text in texts
    )
    return Quoted.of("".join(texts), "".join(origins))


def change_case(text: str, case_fn: Callable[[str], str]) -> str:
    """Apply ``case_fn`` to ``text``, preserving origins.

    If the length changes (e.g. German sharp s to SS), any message text in the input marks the whole result as such.
    """
    converted = case_fn(text)
    if not isinstance(text, Quoted):
        return converted
    return Quoted.of(
        converted, text.origins if len(converted) == len(text) else max(text.origins)
    )


def validate_control_strings(control_strings: Sequence[str]) -> None:
    if any(
        len(control) < 2 or "\\" in control or control[0] in _ESCAPES
        for control in control_strings
    ):
        raise ValueError(
            "a control string needs two characters and no backslash, and cannot begin with 'n' or '&'"
        )


def escape(
    text: Quoted, control_strings: Sequence[str]
) -> tuple[str, Callable[[int], int]]:
    """Escape message text so that only the template's control strings remain.

    Return the escaped text and a function that maps original offsets to escaped offsets.
    """
    raw, origins = str(text), text.origins
    replacements = {
        pos: r"\\" for pos in _find_occurrences("\\", raw) if origins[pos] != TEMPLATE
    }
    if ROLE in origins:
        replacements |= {
            pos: r"\n" for pos in _find_occurrences("\n", raw) if origins[pos] == ROLE
        }
    for control in control_strings:
        for start in _find_occurrences(control, raw):
            if not origins[start : start + len(control)].isspace():
                untrusted = [
                    pos
                    for pos in range(start, start + len(control))
                    if origins[pos] != TEMPLATE
                ]
                escapable = [
                    pos for pos in untrusted if pos > start and raw[pos] not in _ESCAPES
                ]
                pos, prefix = (
                    (escapable[0], "\\")
                    if escapable
                    else (max(untrusted[0], start + 1), r"\&")
                )
                replacements.setdefault(pos, prefix + raw[pos])

    positions = sorted(replacements)
    shifts = [0, *accumulate(len(replacements[pos]) - 1 for pos in positions)]
    segments = (
        raw[prev + 1 : pos] + replacements.get(pos, "")
        for prev, pos in pairwise([-1, *positions, len(raw)])
    )
    return (
        "".join(segments),
        lambda offset: offset + shifts[bisect_left(positions, offset)],
    )


def unescape(text: str) -> str:
    """Recover the original role or content from its escaped form in a rendered text."""
    return re.sub(r"(?s)\\(.)", lambda match: _ESCAPES.get(match[1], match[1]), text)


def _find_occurrences(substring: str, text: str) -> Iterator[int]:
    pos = -1
    while (pos := text.find(substring, pos + 1)) >= 0:
        yield pos
