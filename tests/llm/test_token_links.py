"""Token links against a plain computation over all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from keelson.llm.token_links import link_tokens, merge_runs, read_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")]


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def expected(texts):
    coder = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    # The printable stand-ins of all bytes, as byte-level vocabularies write them.
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in kept)}
    found, count = [], Counter()
    for text in texts:
        a, b = coder.encode(f" {text or ''}", add_special_tokens=False).ids, piece.encode(text or "")
        of_a = [bytes(letters[c] for c in coder.id_to_token(i)) for i in a]
        of_b = [bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(of_a) == b"".join(of_b) == f" {text}".encode():
            found.append(None)
            continue
        sa, sb = spans(of_a), spans(of_b)
        links = [(i, j) for i, (s, e) in zip(a, sa) for j, (t, f) in zip(b, sb) if s < f and t < e]
        cuts = sorted({e for _, e in sa} & {e for _, e in sb})
        groups = [(",".join(str(i) for i, (_, e) in zip(a, sa) if lo < e <= hi), ",".join(str(j) for j, (_, e) in zip(b, sb) if lo < e <= hi))
                  for lo, hi in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), len(cuts), links, hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()))
        count.update(set(links))
    top = defaultdict(int)
    for (i, _), n in count.items():
        top[i] = max(top[i], n)
    rows = [(0, 0, 0, 0, 0, 0, "") if f is None else (*f[:3], len(f[3]), sum(count[p] == top[p[0]] for p in f[3]), sum(count[p] for p in f[3]), f[4])
            for f in found]
    return rows, count, top


def test_links_equal_all_pairs(spark, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect() if len(r.text or "") < 2500][:120]
    texts += [None, "", " ", "▁", "a▁b", "<|endoftext|></s><0x41>", "é\x00\U0001f600\r\n", "ＡＢ", "same text", "same text", "\t  x " * 300]
    rows, count, top = expected(texts)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, part long").repartition(5)
    got, totals = link_tokens(docs, *PATHS)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == dict(enumerate(rows))
    pairs = {(r.a, r.b): (r.documents, r.best) for r in read_counts(totals).collect()}
    assert pairs == {p: (n, n == top[p[0]]) for p, n in count.items()}


def test_long_and_empty(spark):
    docs = spark.createDataFrame([(1, "a" * 300_000), (2, " " * 300_000), (None, "word " * 300_000), (2, "x")], "doc_id long, text string")
    got = link_tokens(docs, *PATHS)[0].collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 1, 2, 2] and all(r.n_links == r.n_a + r.n_b - r.n_groups > 0 for r in got)
    assert link_tokens(docs.limit(0), *PATHS)[0].count() == 0
    assert link_tokens(docs.limit(0).union(spark.createDataFrame([(7, "")], docs.schema)), *PATHS)[0].first().n_links == 0


@pytest.mark.parametrize("block", [1, 7, 1 << 14])
def test_merging_sums_and_keeps_each_id_together(monkeypatch, block):
    monkeypatch.setattr("keelson.llm.token_links.BLOCK", block)
    draw = np.random.default_rng(block)
    runs, want = [], Counter()
    for _ in range(40):
        keys = np.unique(draw.integers(0, 60, 50) << 20 | draw.integers(0, 5, 50))
        counts = draw.integers(1, 9, len(keys))
        runs.append((keys, counts))
        want.update(dict(zip(keys.tolist(), counts.tolist())))
    stretches = list(merge_runs(runs))
    keys = np.concatenate([k for k, _ in stretches])
    assert dict(zip(keys.tolist(), np.concatenate([n for _, n in stretches]).tolist())) == want and (np.diff(keys) > 0).all()
    ids = [set((k >> 20).tolist()) for k, _ in stretches]
    assert sum(map(len, ids)) == len(set().union(*ids))
