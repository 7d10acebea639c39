"""The whole pipeline over small tables, odd rows included."""

from __future__ import annotations

import os
import random
import tempfile

from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gone string"


def run(spark, rows):
    folder = tempfile.mkdtemp(prefix="keelson-corpus-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_odd_rows_and_copies(spark):
    draw = random.Random(4)
    common = "the of and to in is that for with on as was at by an be this have from".split()
    texts = [" ".join(draw.choice(common) if draw.random() < 0.5 else "".join(draw.choices("aeionrstl", k=5)) for _ in range(120)) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 2}", len(t), "x") for i, t in enumerate(texts)]
    # A copy, a repeated row, and made-up rows without use: null, empty, too short, one word over and over.
    rows += [(100, texts[0], "en", "s0", 1, "x"), rows[1], (101, None, None, None, None, None), (102, "", "en", "s1", 0, "x"), (103, "too short", "en", "s1", 9, "x"),
             (104, "spam " * 500, "en", "s1", 2500, "x")]
    got = run(spark, rows).collect()
    ids = {r.doc_id for r in got}
    assert ids <= set(range(40)) and len(ids) > 30 and not any(r.offset for r in got)
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in sorted(ids - {1})[:5]:
        tokens = [t for r in sorted((r for r in got if r.doc_id == i), key=lambda r: r.start) for t in r.tokens]
        assert tokens == coder.encode(texts[i], add_special_tokens=False).ids + [2]


def test_empty_table(spark):
    assert run(spark, []).count() == 0
