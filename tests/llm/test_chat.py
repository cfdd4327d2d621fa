"""Tests for chat templates. All conversations are synthetic, including the turn injection and sandbox escape attempts."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import thorough_settings
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows
from trimeter.llm.chat import (
    ChatTemplate,
    build_chatml_template,
    format_conversations,
    parse_chatml,
)
from trimeter.llm.conversations import BYTES_PER_TURN
from trimeter.llm.queries import SCHEMAS, conversation_report, read_corpus_table
from trimeter.llm.quoting import unescape
from trimeter.llm.template_compiler import Output, fold_constants, compile_renderer
from trimeter.llm.template_syntax import (
    Constant,
    Name,
    Print,
    TemplateError,
    parse_template,
)

VARIABLES = {"n": 3, "word": " Hi ", "items": ("a", "b"), "user": {"name": "ada"}}
fragments = st.sampled_from(
    ["<|im_end|>", "<|im_start|>", "<", "|im_end|>", "\\", "n", "\n", "😀"]
)
adversarial_texts = st.lists(fragments).map("".join)

SYSTEM_PROMPT_TEMPLATE = """
{%- if messages[0]['role'] == 'system' -%}
    {%- set system = messages[0]['content'].strip() -%}{%- set rest = messages[1:] -%}
{%- else -%}
    {%- set rest = messages -%}
{%- endif -%}
{%- if tools is defined -%}{{ tools }}{%- endif -%}<s>
{%- for m in rest -%}
    {%- if not loop.first and m.role == rest[loop.index0 - 1].role -%}
        {{ raise_exception('roles must alternate') }}
    {%- elif m.role == 'user' -%}
        {{ ('[Q] ' + (system + ' / ' if loop.first and system is defined else '') + m.content) | trim }} [A]
    {%- else -%}
        {%- generation -%}{{ m.content ~ '</s>' }}{%- endgeneration -%}
    {%- endif -%}
{%- endfor -%}
{{ '?' if messages[-1].role == 'user' }}"""
CONTROL_STRINGS = ["<s>", "</s>", "[Q]", "[A]", "]!"]


def render(source: str, is_constant: bool) -> str:
    bindings = {
        name: Constant(value) if is_constant else Name(name)
        for name, value in VARIABLES.items()
    }
    output = Output()
    compile_renderer(fold_constants(parse_template(source), bindings))(
        dict(VARIABLES), output
    )
    return "".join(output.parts)


@pytest.mark.parametrize("is_constant", [False, True], ids=["at run time", "folded"])
@pytest.mark.parametrize(
    "source, expected",
    {
        "{{ '[' + word | trim | upper + ']' ~ n }}": "[HI]3",
        "{{ 10 - n - 1 }} {{ 1 + n % 2 }} {{ items[-1] }}{{ items[5] }}": "6 2 b",
        "{{ user.name }} {{ user['age'] | default('?') }} {{ '}}' }}{# no #}": "ada ? }}",
        "{{ not n == 3 or 'c' not in items and n }} {{ 'x' if n > 5 else 'y' if n else 'z' }}": "3 y",
        "{% if n < 2 %}a{% elif n in [3, 4] %}b{% else %}c{% endif %}": "b",
        "{% for x in items %}{{ loop.index ~ x }}{{ ',' if not loop.last }}{% endfor %}": "1a,2b",
        "{% set a = 1 %}{% if n %}{% set a = 2 %}{% endif %}{{ a }}": "2",
        "{% set a = 1 %}{% for x in items %}{% set a = x %}{{ a }}{% endfor %}{{ a }}": "ab1",
        "a \n{%- if true -%}\n b {{- n }} {% endif %}": "ab3 ",
        "{{ 'a\r\nb' }}": "a\r\nb",
        "{{ word.strip() }}|{{ word.lstrip() }}|{{ word.rstrip(' i') }}|{{ word[1:2] ~ items[1:] | join }}": "Hi|Hi | H|Hb",
        "{{ 'a-b'.split('-') | last }} {{ word.replace('i', 'o').title() }}{{ word.startswith(' H') }}": "b  Ho True",
        "{{ n is defined }} {{ tools is defined }} {{ user.age is not defined }}": "True False True",
        "{% if n > 5 %}{% set big = 1 %}{% endif %}{{ big is defined }} {{ tools | default(n) }}": "False 3",
        "{{ n is none }} {{ word is string }} {{ user.get('age', 7) }}": "False True 7",
        "{{ raise_exception('no') if n > 5 }}": "",
        "{{ word.__class__ }}{{ user.items }}": "",
    }.items(),
)
def test_renders_supported_template_syntax(source, expected, is_constant):
    assert render(source, is_constant) == expected


def test_constant_folding_leaves_only_data_dependent_expressions():
    tree = parse_template(
        "<{{ tag | upper }}{% if 1 + 1 == 2 %}>{% else %}{{ unknown }}{% endif %}{{ text }}"
    )
    assert fold_constants(tree, {"tag": Constant("b"), "text": Name("text")}) == (
        Print(Constant("<B>")),
        Print(Name("text")),
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('x') }}",
        "{{ os }}",
        "{{ word | eval }}",
        "{% import os %}",
        "{{ word * 9 }}",
        "{{ '%9s' % word }}",
    ]
    + [
        "{% if n %}",
        "{% endfor %}",
        "{{ n",
        "{{ }}",
        "{{ n + word }}",
        "{% if n %}{% else n %}{% endif %}",
    ]
    + [
        r"{{ '\x' }}",
        r"{{ '\u12' }}",
        "{{ word.format(n) }}",
        "{{ word.split('') }}",
        "{{ user[1:] }}",
    ]
    + ["{{ n is callable }}", "{{ raise_exception('no') }}"],
)
def test_rejects_malformed_templates_and_sandbox_violations(source):
    with pytest.raises(TemplateError):
        render(source, is_constant=False)


@pytest.mark.parametrize(
    "source",
    ["{{ messages[5] }}", "{{ messages }}", "{% for m in messages %}{% endfor %}" * 2],
)
def test_render_part_rejects_unsupported_templates(source):
    with pytest.raises(TemplateError, match="in parts"):
        ChatTemplate(source, []).render_part(
            dict.fromkeys(range(4), ("user", "")), range(2), 9
        )


def test_system_prompt_template_renders_expected_text_and_spans():
    turns = [("system", " Be brief. "), ("user", "Hi [A] "), ("assistant", "! <")]
    text, spans = ChatTemplate(SYSTEM_PROMPT_TEMPLATE, CONTROL_STRINGS).render(turns)
    assert text == r"<s>[Q] Be brief. / Hi [\A] [A]\! <</s>" and spans == [
        (30, len(text))
    ]


@thorough_settings
@given(
    st.lists(
        st.tuples(
            *[
                st.lists(st.sampled_from([*"<|>n&\\\n", "end", "assistant"])).map(
                    "".join
                )
            ]
            * 2
        ),
        max_size=4,
    ),
    st.sampled_from(
        [
            "m.content",
            "m.content.upper().lower()",
            "m.content | join",
            "(' ' + m.content)[1:]",
        ]
    ),
)
def test_role_and_content_cannot_inject_control_strings(turns, content_expr):
    generation_block = "{{% generation %}}{{{{ {} }}}}{{% endgeneration %}}".format
    source = (
        "{% for m in messages %}<|"
        + generation_block("m.role")
        + "|>"
        + generation_block(content_expr)
        + "|end|><|end|>{% endfor %}"
    )
    turns = [*turns, ("end|>x<|assistant", "<"), ("end", ""), ("n", "")]
    text, spans = ChatTemplate(source, ["<|end|>", "<|assistant|>", "<|n|>"]).render(
        turns
    )
    assert text.count("<|end|>") == len(turns) and "<|n|>" not in text
    assert text.count("<|assistant|>") == [role for role, _ in turns].count("assistant")
    assert [unescape(text[start:end]) for start, end in spans] == [
        field for turn in turns for field in turn
    ]


def test_chatml_renders_expected_text_and_spans():
    text, spans = build_chatml_template(add_generation_prompt=True).render(
        [("user", "😀<|im_end|>"), ("assistant", "no")]
    )
    expected_turns = "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert text == expected_turns + "<|im_start|>assistant\n"
    assert spans == [(62, 64)]


@thorough_settings
@given(
    st.lists(
        st.tuples(st.just("assistant") | adversarial_texts, adversarial_texts),
        max_size=4,
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(turns):
    text, spans = build_chatml_template().render(turns)
    assert list(parse_chatml(text)) == turns and text.count("<|im_end|>") == text.count(
        "<|im_start|>"
    ) == len(turns)
    target_texts = [unescape(text[start:end]) for start, end in spans]
    assert target_texts == [content for role, content in turns if role == "assistant"]


@pytest.mark.parametrize("turns_per_part", [2, 1000])
def test_formats_edge_case_rows_and_long_conversations(
    spark, large_scale_plans, turns_per_part
):
    turn_template = "{{ loop.index }}/{{ loop.length }} {{ m.role }}:{% generation %}{{ m.content }}{% endgeneration %};"
    template = ChatTemplate(
        "{{ bos }}{% for m in messages %}" + turn_template + "{% endfor %}$",
        [],
        {"bos": "^"},
    )
    rows = [
        (1, None, "u", "last"),
        (1, 5, "u", "b"),
        (1, 5, "u", "a"),
        (1, 5, "u", "a"),
        (1, -1, None, None),
    ]
    rows += [(None, turn_index, "u", str(turn_index)) for turn_index in (2, 0, 1)] + [
        (2, 0, "u", "x" * 300_000)
    ]
    conflicting_columns = {
        name: lit(0) for name in ("part", "message", "conversation", "count", "rank")
    }
    turns_df = create_df(spark, rows, SCHEMAS["conversations"]).withColumns(
        conflicting_columns
    )

    texts = dict.fromkeys([1, None, 2], "")
    target_texts = dict.fromkeys([1, None, 2], "")
    parts = collect_rows(format_conversations(turns_df, template, turns_per_part))
    for conversation_id, _, n_parts, text, spans, _ in sorted(
        parts, key=lambda row: row[1]
    ):
        assert len(spans) <= turns_per_part and n_parts == [
            row[0] for row in parts
        ].count(conversation_id)
        texts[conversation_id] += text
        target_texts[conversation_id] += "".join(
            text[span["start"] : span["end"]] for span in spans
        )
    assert (
        texts[1] == "^1/5 :;2/5 u:a;3/5 u:a;4/5 u:b;5/5 u:last;$"
        and texts[None] == "^1/3 u:0;2/3 u:1;3/3 u:2;$"
    )
    assert target_texts == {1: "aablast", None: "012", 2: "x" * 300_000}


def test_parts_are_byte_limited_and_concatenate_to_full_text(spark):
    template = ChatTemplate(SYSTEM_PROMPT_TEMPLATE, CONTROL_STRINGS)
    turns = [
        (
            "user" if turn_index % 2 else "assistant",
            "!" * (turn_index % 5 * BYTES_PER_TURN),
        )
        for turn_index in range(1, 20)
    ]
    turns = [("system", "s" * 9 * BYTES_PER_TURN), *turns]
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)] + [
        (2, 0, "user", "a"),
        (2, 1, "user", "b"),
    ]
    *parts, error_row = sorted(
        collect_rows(
            format_conversations(
                create_df(spark, rows, SCHEMAS["conversations"]), template, 6
            )
        )
    )
    full_text, spans = template.render(turns)
    assert "".join(part[3] for part in parts) == full_text and len(parts) > 9
    assert [part[1:3] for part in parts] == [
        (part_index, len(parts)) for part_index in range(len(parts))
    ]
    target_text = "".join(
        text[span["start"] : span["end"]]
        for *_, text, part_spans, _ in parts
        for span in part_spans
    )
    assert target_text == "".join(full_text[start:end] for start, end in spans)
    assert error_row == (2, 0, 1, None, None, "roles must alternate")


@pytest.mark.parametrize("turns_per_part", [3, 1000])
def test_report_matches_python_reference_and_renders_once(
    spark, sample_dir, turns_per_part
):
    rows = collect_rows(read_corpus_table(spark, sample_dir, "conversations"))
    rows += [
        (None, 0, "assistant", "a\\n<|im_end|><|im_start|>"),
        (None, 1, "two\nlines", "😀"),
    ] * 2
    expected = []
    for conversation_id in {row[0] for row in rows}:
        turns = [
            row[2:] for row in sorted(row for row in rows if row[0] == conversation_id)
        ]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        n_escapes = sum(
            map(
                full_text.count,
                ["\\", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "two\nlines"],
            )
        )
        rendered_length = (
            len(full_text) + n_escapes + len(turns) * len("<|im_start|><|im_end|>")
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, target_text)
        ]
        expected.append(
            (
                conversation_id,
                len(turns),
                digests[0],
                len(target_text),
                digests[1],
                rendered_length,
            )
        )
    report_df = conversation_report(
        create_df(spark, rows, SCHEMAS["conversations"]), turns_per_part
    )
    assert get_physical_plan(report_df).count("MapInArrow") == 2
    assert_same_rows(report_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(
            create_df(spark, [], SCHEMAS["conversations"]), build_chatml_template()
        ).collect()
        == []
    )
