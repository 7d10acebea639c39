"""The n-gram join against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from keelson.llm.graph import connected_components
from keelson.llm.ngram_join import ngram_components, near_duplicate_groups

SCHEMA = "doc_id long, text string, id string, n int"


def sets_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Smallest id of each component, by comparing every pair."""
    sets = {i: sets_of(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_corpus(seed, families=12, members=14):
    """Texts made up for the test: families that drift apart edit by edit, shared boilerplate, and
    odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    boilerplate = [rng.choice(vocabulary) for _ in range(25)]
    texts = []
    for _ in range(families):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([4, 6, 30, 80, 200]))]
        for _ in range(members):
            texts.append(" ".join(words + (boilerplate if rng.random() < 0.4 else [])))
            words = list(words)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    # Texts that share a long passage without being near copies.
    passage = [rng.choice(vocabulary) for _ in range(60)]
    texts += [" ".join([rng.choice(vocabulary) for _ in range(rng.choice([14, 20]))] + passage) for _ in range(30)]
    texts += [None, "", " \n\t", "one", "ONE", "a b c d", "a b c d ", "É é", "é é"] + [" ".join(boilerplate)] * 3
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_all_pairs(spark, seed):
    rows = made_up_corpus(seed)
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(df).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c", "x", 0), (3, "a b c", "x", 0), (3, "a b c", "x", 0), (9, "A b c", "x", 0)], SCHEMA)
    got = sorted(ngram_components(df).collect(), key=str)
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 1, 0), (3, 1, 3), (3, 1, 3), (9, 1, 3)]
    assert ngram_components(df.limit(0)).count() == 0


def test_small_table_equals_all_pairs(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark, small_dir).collect()}
    assert got == brute_force(rows)


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}
