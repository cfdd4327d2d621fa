"""Render conversations as training text with a compiled template, a loss mask, and escaping against turn injection."""

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from trimeter.llm.batches import map_slices
from trimeter.llm.conversations import TURNS_PER_PART, build_conversation_parts
from trimeter.llm.quoting import (
    CONTENT,
    ROLE,
    Quoted,
    escape,
    concat_quoted,
    validate_control_strings,
    unescape,
)
from trimeter.llm.template_compiler import Output, fold_constants, compile_renderer
from trimeter.llm.template_syntax import Constant, Name, TemplateError, parse_template
from trimeter.llm.template_values import PartialList, TemplateRaisedError

ROLES = ("system", "user", "assistant", "tool")

ChatTurn = tuple[str, str]
RenderedChat = tuple[str, list[tuple[int, int]]]


class ChatTemplate:
    """A compiled chat template (see ``template_syntax``) that prevents injection of its ``control_strings``.

    The template receives ``messages``, each with a ``role`` and ``content``. Its other variables come from
    ``constants`` and are constant-folded. The known ``roles`` may form part of a control string, as in
    ``<|{{ role }}|>``. Other roles and all content are escaped (see ``quoting``) wherever they would overlap one.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str],
        constants: Mapping[str, object] | None = None,
        roles: Sequence[str] = ROLES,
    ):
        validate_control_strings(control_strings)
        self._control_strings = list(control_strings)
        self._constants = dict(constants or {})
        self._roles = set(roles)
        bindings = {name: Constant(value) for name, value in self._constants.items()}
        self._run = compile_renderer(
            fold_constants(
                parse_template(source), bindings | {"messages": Name("messages")}
            )
        )

    def render(self, turns: Sequence[ChatTurn]) -> RenderedChat:
        """Render a conversation of (role, content) ``turns`` and return its text and loss spans."""
        text, spans, _ = self._print(tuple(map(self._message, turns)))
        return text, spans

    def render_part(
        self, turns_by_index: Mapping[int, ChatTurn], part_range: range, n_turns: int
    ) -> RenderedChat:
        """Return the portion of ``render``'s output for the turn indices in ``part_range``.

        ``turns_by_index`` holds those turns plus context turns. Output before the template's message loop belongs to
        the first turn, and output after it to the last. Empty spans are dropped. Raises an error if the template loops
        over the messages twice or reads a turn missing from ``turns_by_index``.
        """
        messages = {
            index: self._message(turn) for index, turn in turns_by_index.items()
        }
        text, spans, boundaries = self._print(
            PartialList(messages, part_range, range(n_turns))
        )
        if len(boundaries) > 2:
            raise TemplateError(
                "a conversation that is rendered in parts allows only one loop over its messages"
            )
        part_start, part_end = boundaries or (len(text), len(text))
        part_start, part_end = part_start if part_range.start else 0, (
            part_end if part_range.stop < n_turns else len(text)
        )
        clipped_spans = (
            (max(start, part_start) - part_start, min(stop, part_end) - part_start)
            for start, stop in spans
        )
        return text[part_start:part_end], [
            (start, stop) for start, stop in clipped_spans if start < stop
        ]

    def _message(self, turn: ChatTurn) -> dict:
        role, content = turn
        return {
            "role": role if role in self._roles else Quoted.of(role, ROLE),
            "content": Quoted.of(content, CONTENT),
        }

    def _print(
        self, messages: Sequence[dict]
    ) -> tuple[str, list[tuple[int, int]], list[int]]:
        output = Output()
        self._run(self._constants | {"messages": messages}, output)
        text, map_offset = escape(concat_quoted(output.parts), self._control_strings)
        return (
            text,
            [(map_offset(start), map_offset(end)) for start, end in output.spans],
            list(map(map_offset, output.own)),
        )


CHATML_SOURCE = """\
{% for message in messages %}<|im_start|>{{ message.role }}
{% if message.role in trained_roles -%}
    {% generation %}{{ message.content }}{% endgeneration %}
{%- else -%}
    {{ message.content }}
{%- endif %}<|im_end|>
{% endfor %}{% if add_generation_prompt %}<|im_start|>assistant
{% endif %}"""


def build_chatml_template(
    trained_roles: Sequence[str] = ("assistant",), add_generation_prompt: bool = False
) -> ChatTemplate:
    """Build a ChatML template whose loss spans cover the message content of ``trained_roles``."""
    constants = {
        "trained_roles": tuple(trained_roles),
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(
        CHATML_SOURCE, ["<|im_start|>", "<|im_end|>", "<|endoftext|>"], constants
    )


def parse_chatml(text: str) -> Iterator[tuple[str, str]]:
    """Parse ChatML text into unescaped (role, content) turns."""
    for role, content in re.findall(
        r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>", text
    ):
        yield unescape(role), unescape(content)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into each conversation's ``text`` and ``loss_spans``.

    Most conversations produce one row, with ``part`` 0 and ``n_parts`` 1. Very long ones are split into parts that
    concatenate to the full text. Spans are code point offsets within their part. See ``build_conversation_parts`` for
    the length limit and the handling of nulls, ties and duplicate rows. If the template calls ``raise_exception`` for a
    part, its text is null and ``refusal`` holds the error message.
    """
    return format_parts(build_conversation_parts(turns_df, turns_per_part), template)


def format_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Like ``format_conversations``, but take ``build_conversation_parts`` output. Preserves partitioning and order."""

    def render_row(part: dict) -> tuple:
        turns = list(zip(part["roles"], part["texts"]))
        try:
            if part["n_parts"] == 1:
                return *template.render(turns), None
            turns_by_index = dict(zip(part["places"], turns))
            part_range = range(part["first"], part["end"])
            return (
                *template.render_part(turns_by_index, part_range, part["n_turns"]),
                None,
            )
        except TemplateRaisedError as error:
            return None, None, str(error)

    def render_slice(batch: pa.RecordBatch) -> list:
        return [
            batch["conv_id"],
            batch["part"],
            batch["n_parts"],
            *map(list, zip(*map(render_row, batch.to_pylist()))),
        ]

    spans_ddl = "loss_spans array<struct<start: int, end: int>>"
    return map_slices(
        parts_df,
        render_slice,
        f"conv_id long, part int, n_parts int, text string, {spans_ddl}, refusal string",
    )
