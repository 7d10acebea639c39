"""Fingerprints against plain Python over small and odd rows."""

from __future__ import annotations

import hashlib


from keelson.llm.spots import document_fingerprints, fingerprints, next_lower


def expected(rows):
    texts = {i: t or "" for i, t in rows}
    order = sorted(texts, reverse=True)
    out = {}
    for i, after in zip(order, order[1:] + order[:1]):
        k = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - k] + texts[after][:k]
        out[i] = (len(texts[i]), hashlib.sha256(edited.encode()).hexdigest())
    return out


def test_edited_texts_and_order(spark):
    rows = [(7, "The cat of the house and the dog é of the street"), (600, ""), (601, None), (10**15, "ab" * 50), (-5, "x"), (1200, "the cat")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints(df).collect()}
    assert {i: (r.n_chars, r.edited_sha256) for i, r in got.items()} == expected(rows)
    assert got[600].fingerprint == got[601].fingerprint
    alone = fingerprints(df.where("doc_id = 7")).first()
    assert alone.near_next == 1.0
    assert fingerprints(df.limit(0)).count() == 0
    assert fingerprints(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).count() == 1


def test_next_lower(spark):
    keys = [3, 4, 511, 512, 5000, 10**12, -9]
    got = {r.k: r.lower for r in next_lower(spark.createDataFrame([(k,) for k in keys], "k long"), "k").collect()}
    assert got == dict(zip(sorted(keys), [None, *sorted(keys)]))


def test_edited_texts_stay_nearer_than_others(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = document_fingerprints(spark, small_dir).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == expected(rows)
    near, other = (sum(r[c] for r in got) / len(got) for c in ("near_edited", "near_next"))
    assert near > 0.35 and other < near / 3
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in got)
