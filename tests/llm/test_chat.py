"""Formatted conversations read back as they were, whatever the turns say."""

from __future__ import annotations

import hashlib
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.llm.chat import conversation_digests, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        learned = "".join(t for *_, role, t in turns if role == "assistant")
        out[conv] = (len(turns), digest("".join(f"{role}\n{t}\n" for *_, role, t in turns)), len(learned), digest(learned))
    return out


def check(spark, rows):
    got = conversation_digests(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == expected(rows) and len(got) == len({r[0] for r in rows})


def test_odd_turns(spark):
    # Made-up chat turns: control strings, empty and null texts, repeated rows, ties, a very long text.
    check(spark, [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
                  (2, 1, "assistant", "b<"), (2, 0, "assistant", "<|end|>"), (2, 2, "assistant", "<\\|end|>|<\\\\|start|>"), (2, 3, "user", ""),
                  (3, 0, None, None), (3, 0, None, None), (3, None, "user", "é\U0001f600\n"), (3, 5, "us<|message|>er\n", "[\\[/INST]"),
                  (4, 0, "assistant", "long " * 200_000), (5, 0, "user", "$1 \\$2 <<SYS>>"), (None, 0, "user", "x")])
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbouring_turns_of_a_role_merge(spark):
    rows = [(1, i, role, str(i), "") for i, role in enumerate(["system", "user", "user", "assistant", "user"])]
    r = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert r.formatted == ("<|start|>system<|message|>0<|end|><|start|>user<|message|>1<|break|>2<|end|>"
                           "<|start|>assistant<|message|>3<|end|><|start|>user<|message|>4<|end|>")
    assert [r.formatted[s.start: s.start + s.length] for s in r.loss] == ["3"]
    assert r.formatted.count("<|start|>") == len(list(groupby(rows, key=lambda x: x[2])))


@settings(max_examples=6, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(["<", "|", "\\", "[", "INST]", "/", "s>", "<|end|>", "<|break|>", "é", "$1", "\n"]), max_size=8)
                      .map("".join), min_size=30, max_size=60))
def test_any_text_survives(spark, texts):
    df = format_conversations(spark.createDataFrame([(i // 3, i % 3, "assistant" if i % 2 else "user", t, "") for i, t in enumerate(texts)], SCHEMA))
    got = {r.conv_id: [t.text for t in r.turns] for r in df.select("conv_id", read_turns(df.formatted).alias("turns")).collect()}
    assert got == {i: texts[3 * i: 3 * i + 3] for i in got} and len(got) == (len(texts) + 2) // 3
