"""Source distances and marking terms against a plain computation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from keelson.llm import source_audit
from keelson.llm.source_audit import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string"
FOLD = {c: c + 32 for c in range(65, 91)}


def expected(rows, min_docs, top):
    uses, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        own = {s: c for (of, s), c in uses.items() if of == lang}
        whole = sum(own.values(), Counter())

        def shares_of(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        shares, usual = {s: shares_of(c) for s, c in own.items()}, shares_of(whole)
        for s in own:
            pairs = [(-sum(abs(shares[s][t] - shares[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(usual[t] - shares[s][t], t.encode()) for t in kept if own[s][t] and shares[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("stripe", [64, 3])
def test_audit_equals_plain_sums(spark, small_dir, monkeypatch, stripe):
    monkeypatch.setattr(source_audit, "STRIPE_SOURCES", stripe)
    rows = [(r.doc_id, r.text, r.lang, r.source, None) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows += [(1, None, None, None, "x"), (2, "", "en", None, "x"), (3, "Été ÉTÉ été2x\x00Z", "fr", "only", "x"), (3, "Été ÉTÉ été2x\x00Z", "fr", "only", "x"),
             (None, "no common term", "zz", "a", "x"), (5, "other words", "zz", "b", "x"), (6, "word " * 100_000, "en", "long", "x")]
    got = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=4, top_terms=7).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == expected(rows, 4, 7)
    assert {tuple(r)[3:] for r in got if r.lang == "zz"} == {("a", 0, 1), ("b", 0, 1)}


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
