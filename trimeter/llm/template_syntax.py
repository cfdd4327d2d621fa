"""Parse chat templates, written in a small subset of Jinja, into a syntax tree.

- ``{{ expression }}`` prints a value, and ``{# ... #}`` is a comment. A ``-`` inside a delimiter trims adjacent whitespace.
- ``{% if %}`` with ``elif`` and ``else``; ``{% for name in list %}``; ``{% set name = expression %}``.
- ``{% generation %} ... {% endgeneration %}`` marks the text that a model should be trained to generate.
- Expressions support strings, integers, ``true``, ``false``, ``none``, lists, ``a.b``, ``a[b]``, ``a[b:c]``,
  ``a | filter(b)``, ``a.method(b)``, ``a is defined``, ``a is not none``, ``% + - ~``, comparisons, ``in``, ``not``,
  ``and``, ``or``, ``a if b else c`` and ``raise_exception(reason)``.

Imports and macros are not supported, and filters, methods and tests come from a fixed allowlist (see
``template_values``), so a template can only access the values passed to it.
"""

import ast
import re
from collections.abc import Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not support."""


class Constant(NamedTuple):
    value: object


class Name(NamedTuple):
    name: str


class Operation(NamedTuple):
    """An operator, filter (``|name``), method (``.name``), test (``is name``) or function call (``name()``)."""

    symbol: str
    operands: tuple


class Print(NamedTuple):
    value: "Expression"


class If(NamedTuple):
    test: "Expression"
    body: tuple
    otherwise: tuple


class For(NamedTuple):
    name: str
    items: "Expression"
    body: tuple


class Set(NamedTuple):
    name: str
    value: "Expression"


class Generation(NamedTuple):
    body: tuple


Expression = Constant | Name | Operation
Statement = Print | If | For | Set | Generation

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_CODE_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_RE = re.compile(
    r"(\{\{" + _CODE_PATTERN + r"\}\}|\{%" + _CODE_PATTERN + r"%\}|\{#.*?#\})",
    re.DOTALL,
)
_TOKEN_RE = re.compile(_STRING_PATTERN + r"|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
_KEYWORD_LITERALS = {"true": True, "false": False, "none": None}

# Binary operator precedence (higher binds tighter). Unary "not" ranks between "and" and the comparisons.
_PRECEDENCE = {"or": 1, "and": 2} | dict.fromkeys(
    ["==", "!=", "<", "<=", ">", ">=", "in", "not"], 4
)
_PRECEDENCE |= {"+": 5, "-": 5, "~": 6, "%": 7}
_NOT_PRECEDENCE = 3


def parse_template(source: str) -> tuple[Statement, ...]:
    return _parse_block(_tokenize_template(source))[0]


class _TagParser:
    """A recursive descent parser for the tokens inside a single tag."""

    def __init__(self, text: str):
        self.text = text
        self._tokens = _TOKEN_RE.findall(
            text[2:-2].removeprefix("-").removesuffix("-")
        )[::-1]

    def accept(self, token: str) -> bool:
        return self._peek() == token and bool(self._tokens.pop())

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise TemplateError(f"expected {token!r} in {self.text}")

    def name(self) -> str:
        if not self._peek().isidentifier():
            raise TemplateError(f"expected a name or a value in {self.text}")
        return self._tokens.pop()

    def close(self) -> None:
        if self._tokens:
            raise TemplateError(f"unexpected {self._peek()!r} in {self.text}")

    def last_expression(self) -> Expression:
        value = self._expression()
        self.close()
        return value

    def _peek(self) -> str:
        return self._tokens[-1] if self._tokens else ""

    def _expression(self) -> Expression:
        value = self._binary(0)
        if not self.accept("if"):
            return value
        return Operation(
            "if",
            (
                self._binary(0),
                value,
                self._expression() if self.accept("else") else Constant(None),
            ),
        )

    def _binary(self, parent_precedence: int) -> Expression:
        left = (
            Operation("not", (self._binary(_NOT_PRECEDENCE),))
            if self.accept("not")
            else self._postfixed()
        )
        while (
            precedence := _PRECEDENCE.get(symbol := self._peek(), 0)
        ) > parent_precedence:
            self._tokens.pop()
            if symbol == "not":
                self.expect("in")
                left = Operation(
                    "not", (Operation("in", (left, self._binary(precedence))),)
                )
            else:
                left = Operation(symbol, (left, self._binary(precedence)))
        return left

    def _postfixed(self) -> Expression:
        value = self._atom()
        while True:
            if self.accept("."):
                name = self.name()
                is_call = self.accept("(")
                arguments = self._listed(")") if is_call else [Constant(name)]
                value = Operation(
                    f".{name}" if is_call else "item", (value, *arguments)
                )
            elif self.accept("["):
                value = self._subscript(value)
            elif self.accept("|"):
                value = Operation(
                    f"|{self.name()}",
                    (value, *(self._listed(")") if self.accept("(") else ())),
                )
            elif self.accept("is"):
                is_negated = self.accept("not")
                value = Operation(f"is {self.name()}", (value,))
                value = Operation("not", (value,)) if is_negated else value
            else:
                return value

    def _subscript(self, value: Expression) -> Expression:
        bounds = [Constant(None) if self._peek() == ":" else self._expression()]
        if self.accept(":"):
            bounds.append(Constant(None) if self._peek() == "]" else self._expression())
        self.expect("]")
        return Operation("item" if len(bounds) == 1 else "slice", (value, *bounds))

    def _atom(self) -> Expression:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Operation("list", self._listed("]"))
        if self.accept("-"):
            return Operation("-", (Constant(0), self._postfixed()))
        if self._peek().isdecimal():
            return Constant(int(self._tokens.pop()))
        if self._peek().startswith(("'", '"')):
            return Constant(self._string())
        name = self.name()
        if self.accept("("):
            return Operation(f"{name}()", self._listed(")"))
        return (
            Constant(_KEYWORD_LITERALS[name.lower()])
            if name.lower() in _KEYWORD_LITERALS
            else Name(name)
        )

    def _string(self) -> str:
        try:
            return ast.literal_eval(
                self._tokens.pop().replace("\n", r"\n").replace("\r", r"\r")
            )
        except (SyntaxError, ValueError) as error:
            raise TemplateError(f"a string is malformed in {self.text}") from error

    def _listed(self, closing_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(closing_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)


def _tokenize_template(source: str) -> Iterator[Print | _TagParser]:
    """Yield a ``Print`` node for each text literal or output expression, and a parser for each statement tag."""
    parts = ["", *_TAG_RE.split(source), ""]
    for prev_tag, text, tag in zip(parts[0::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield Print(Constant(text.rstrip() if tag[2:3] == "-" else text))
        if tag.startswith("{{"):
            yield Print(_TagParser(tag).last_expression())
        elif tag.startswith("{%"):
            yield _TagParser(tag)


def _parse_block(
    chunks: Iterator[Print | _TagParser], *end_keywords: str
) -> tuple[tuple[Statement, ...], str, _TagParser | None]:
    """Parse up to one of ``end_keywords``. Return the statements, the matched keyword and the parser for its tag."""
    body = []
    for chunk in chunks:
        if isinstance(chunk, Print):
            body.append(chunk)
        elif (keyword := chunk.name()) in end_keywords:
            if keyword != "elif":
                chunk.close()
            return tuple(body), keyword, chunk
        else:
            body.append(_parse_statement(keyword, chunk, chunks))
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]} is missing")
    return tuple(body), "", None


def _parse_statement(
    keyword: str, tag: _TagParser, chunks: Iterator[Print | _TagParser]
) -> Statement:
    if keyword == "if":
        test = tag.last_expression()
        body, end_keyword, end_tag = _parse_block(chunks, "elif", "else", "endif")
        if end_keyword == "elif":
            return If(test, body, (_parse_statement("if", end_tag, chunks),))
        return If(
            test,
            body,
            _parse_block(chunks, "endif")[0] if end_keyword == "else" else (),
        )
    if keyword == "generation":
        tag.close()
        return Generation(_parse_block(chunks, "endgeneration")[0])
    if keyword == "for":
        name = tag.name()
        tag.expect("in")
        return For(name, tag.last_expression(), _parse_block(chunks, "endfor")[0])
    if keyword == "set":
        name = tag.name()
        tag.expect("=")
        return Set(name, tag.last_expression())
    raise TemplateError(f"unknown or misplaced statement {tag.text}")
