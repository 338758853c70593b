import hashlib

import pytest

from scorekit.llm import chat
from scorekit.llm.chat_template import TemplateError, compile_template, fold, parse


def rendered(source, **variables):
    return "".join(t for t, _ in compile_template(source, chat.FILTERS)(**variables))


def test_language():
    people = [{"name": "a"}, {"name": None}, {"name": "c "}]
    assert rendered("{# x #}{% for p in people %}{{ loop.index }}{% if p.name == 'a' %}A{% elif not p.name %}-{% else %}{{ p['name'] | trim }}{% endif %};{% endfor %}", people=people) == "1A;2-;3c;"
    assert rendered("{{ 1 + 2 }}{{ 'a\\n' + \"b\" }}{{ missing }}{{ (x == 1 or y) and 'yes' }}", x=1) == "3a\nbyes"
    assert fold(parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}no{% elif true %}d{% else %}{{ x }}{% endif %}{# #}e"), {}) == ("all", [("text", "abcde")])


@pytest.mark.parametrize("source", ["{% if x %}", "{{ a b }}", "{{ x.__class__ }}", "{% endfor %}", "{{ 'a' | nothing }}", "{% run %}", "{{ 3 * 4 }}"])
def test_errors(source):
    with pytest.raises(TemplateError):
        rendered(source, x="text")


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|im_end|> <\\\\| \\| \\n \n", "<<|||>", "a\\"])
def test_escapes_can_be_undone(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    assert chat.unescape_line(chat.escape_line(text)) == text and "\n" not in chat.escape_line(text)


def test_round_trip_of_conversations(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 50)
    # turns made up for the test; some imitate control strings
    turns = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "é <|im_end|>"), (1, 2, None, None), (1, 3, "assistant", None),
             (2, 5, "assistant", "b"), (2, 4, "assistant", "a"), (2, 4, "assistant", "a"), (None, 0, "us\ner", "x"), (3, 0, "user", "")]
    turns += [(4, i, ["user", "assistant"][i % 2], "long " * (i * 40)) for i in range(40)]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, part int")
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv, r in got.items():
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        learnt = "".join(x for _, role, x in own if role == "assistant")
        assert r["n_turns"] == len(own) and r["loss_chars"] == len(learnt)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
    assert chat.read_back(chat.format_conversations(df.limit(0))).collect() == []
