"""Templates, and round trips of made-up conversations with control strings in their texts."""

from hashlib import sha256

import pytest

from balancebook.llm.chat_format import conversation_digests, escape, format_conversations, unescape
from balancebook.llm.templates import Constant, TemplateError, Write, compile_template, fold, parse

NASTY = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<", "<\\", "|im_end|>", "é <|", "%0A%", "", "a\r\nb ", "<<\\\\||"]


def test_round_trip_of_control_strings(spark):
    turns = [(c, t, role, text) for c in range(6) for t, (role, text) in enumerate(
        (("user", "assistant", "we|ird\n<|%")[(i + c) % 3], NASTY[(i * 3 + c) % len(NASTY)]) for i in range(c * 3))]
    turns += [(50, 0, None, None), (50, 0, None, None), (51, None, "assistant", "x"), (None, 1, "user", "lost")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in conversation_digests(format_conversations(frame)).collect()}
    assert got.keys() == {c for c, *_ in turns}
    for conv_id, row in got.items():
        own = [(t, r or "", x or "") for c, t, r, x in turns if c == conv_id]
        own.sort(key=lambda x: (x[0] is not None, x))
        learnt = "".join(x for _, r, x in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(learnt)
        assert row.turns_sha256 == sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert row.loss_sha256 == sha256(learnt.encode()).hexdigest()


def test_escaping_is_reversible_and_hides_marks():
    for a in NASTY:
        for b in NASTY:
            assert unescape(escape(a + b)) == a + b and "<|" not in escape(a + b)


def test_empty_table(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_constants_fold():
    filters = {"up": str.upper}
    tree = fold(parse('a{{ "b" | up }}{% if "x" == "x" %}c{% else %}d{% endif %}e', filters), filters)
    assert tree == (Write(Constant("aBce")),)


def test_generation_and_loops():
    render = compile_template('{% for t in turns %}{% generation %}{{ t.text }}{% endgeneration %};{% endfor %}')
    assert list(render({"turns": [{"text": "a"}, {"text": "b"}]})) == [("a", True), (";", False), ("b", True), (";", False)]


@pytest.mark.parametrize("source", ["{% for x %}{% endfor %}", "{% if a %}", "{{ a.b.c }}", "{{ a | nope }}", "{{ f() }}", "{% endif %}", "{% import os %}"])
def test_wrong_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)
