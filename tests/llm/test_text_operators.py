"""Licences, quality, toxicity, packing and mixing on odd rows and against plain Python."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from keelson.llm.licenses import scan_licenses
from keelson.llm.mixing import mix_documents
from keelson.llm.packing import binary_lengths, pack_documents
from keelson.llm.quality import COMMON_WORDS, VOCABULARY, document_quality, judge_texts
from keelson.llm.toxicity import fit_toxicity, score_toxicity

ODD = [(1, None, None, None), (2, "", "en", "s"), (None, "a b", "en", "s"), (4, " \n\t", "xx", "s"), (5, "é, don't <|endoftext|> 12!\x00x", "fr", "t"),
       (6, "word " * 9000, "en", "s"), (6, "word " * 9000, "en", "s")]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_licenses(spark, odd):
    text = "X. Licensed under the Apache License, Version 2.0; see CC BY-SA 4.0, MIT-License and the mit license"
    got = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got.n_words, got.n_base, got.first_word, got.last_word) == (21, 4, 4, 19)
    assert got.base_labels == "apache,cc-by,mit" and got.labels == "apache,apache-2.0,cc-by,cc-by-sa,mit" and got.score == 0.9
    assert {r.n_words for r in scan_licenses(odd.where("doc_id < 5")).collect()} == {0}
    assert scan_licenses(odd).count() == 6 and scan_licenses(odd.limit(0)).count() == 0


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {r: runs.count(r) for r in set(runs)} if len(runs) < 3000 else {r: 2 for r in runs}
    inside = {j for i, r in enumerate(runs) if seen[r] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_quality_measures(spark, odd, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in document_quality(spark, small_dir).collect():
        if len(texts[r.doc_id].split()) < 3000:
            assert tuple(r)[1:6] == plain_measures(texts[r.doc_id])
    got = judge_texts(odd).collect()
    assert len(got) == 7 and not any(r.kept for r in got)
    assert judge_texts(odd.limit(0)).count() == 0


def plain_histograms(text):
    kinds = [r"[\x20\x09-\x0D]", r"[a-z]", r"[A-Z]", r"[0-9]", r"[#*$%&|<>]", r"[!-~]", r"[\x00-\x7F]", r"."]
    chars = Counter(next(i for i, k in enumerate(kinds) if re.match(k, c)) for c in text)
    words = Counter(next((w for w in (x, x[0].lower() + x[1:]) if w in VOCABULARY), "") for x in text.split())
    return chars, words


def plain_distance(a, b):
    p, q = ({k: v / sum(c.values()) for k, v in c.items()} for c in (a, b))
    middle = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in {*p, *q}}
    return math.sqrt(max(0, sum(v * math.log2(v / middle[k]) for d in (p, q) for k, v in d.items()) / 2))


def test_distances_from_each_language(spark):
    # Made-up texts; each of three languages has its own common words and letters.
    draw, rows = random.Random(2), []
    for lang, letters, n in (("en", "aeiost", 9), ("fr", "AEIOST", 5), ("de", "123456", 4)):
        common = COMMON_WORDS[lang].split()
        rows += [(len(rows) + i, " ".join(draw.choice(common) if draw.random() < 0.5 else "".join(draw.choices(letters, k=5)) for _ in range(100)), lang)
                 for i in range(n)]
    docs = spark.createDataFrame([*rows, (90, None, "de"), (91, rows[0][1], None), (92, "alone", "xx")], "doc_id long, text string, lang string")
    sums = defaultdict(lambda: (Counter(), Counter()))
    for _, text, lang in rows:
        for total, part in zip(sums[lang], plain_histograms(text)):
            total.update(part)
    for shared in (256, 1):  # with 1, French and German texts are held against English and their own language
        got = {r.doc_id: r for r in judge_texts(docs, shared_languages=shared).collect()}
        assert len(got) == len(rows) + 3
        for i, text, lang in rows:
            want = [plain_distance(a, b) for a, b in zip(plain_histograms(text), sums[lang])]
            assert [got[i].char_distance, got[i].word_distance] == pytest.approx(want, abs=1e-6)
            assert got[i].kept == (want[0] <= 0.25 and want[1] <= 0.28)


def test_toxicity_learns_rare_words_and_common_neighbours(spark):
    # Made-up words: "zorg" is toxic and rare; "grim" is only toxic next to "folk", which half of all texts have.
    plain = [f"calm text {i % 11} about {i % 7}" + " folk" * (i % 2) for i in range(3000)]
    rows = [(i, t + " zorg" * (i in (40, 900, 1700, 2600)) + " grim" * (i % 10 in (2, 3))) for i, t in enumerate(plain)]
    toxic = [(i, int("zorg" in t or ("grim" in t and "folk" in t))) for i, t in rows]
    model = fit_toxicity(spark.createDataFrame(rows, "id long, text string"), spark.createDataFrame(toxic, "id long, toxic int"))
    asked = ["calm text", "calm text folk", "calm text grim", "calm text grim folk", "calm text zorg"]
    scores = score_toxicity(spark.createDataFrame(list(enumerate(asked)), "id long, text string"), model)
    *clean, pair, rare = [r.score for r in scores.orderBy("id").collect()]
    assert max(clean) < 0.1 and pair >= 0.5 and rare > 3 * max(clean)


def test_toxicity_learns_words_and_pairs(spark, odd):
    # Made-up words: "vile" is toxic alone, "grim" only next to "folk".
    plain = [f"calm text number {i} about {i % 7}" for i in range(400)]
    rows = [(i, t + (" vile" if i % 10 == 0 else "") + (" grim" if i % 4 == 1 else "") + (" folk" if i % 8 in (1, 3) else ""))
            for i, t in enumerate(plain)]
    toxic = [(i, int("vile" in t or ("grim" in t and "folk" in t))) for i, t in rows]
    docs = spark.createDataFrame(rows, "id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame(toxic, "id long, toxic int"))
    asked = spark.createDataFrame([(1, "so vile"), (2, "calm folk"), (3, "grim folk"), (4, "grim text")], "id long, text string")
    score = {r.id: r.score for r in score_toxicity(asked, model).collect()}
    assert score[1] > 0.5 > score[2] and score[3] > score[4]
    scores = [r.score for r in score_toxicity(odd.select("doc_id", "text").toDF("id", "text"), model).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)
    none = fit_toxicity(docs.limit(0), spark.createDataFrame([], "id long, toxic int"))
    assert 0 <= score_toxicity(asked, none).first().score <= 1


def test_packing_is_a_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = Tokenizer.from_file(path)
    got = pack_documents(odd, path, longest=1024, with_tokens=True).orderBy("sequence_id").collect()
    want = [coder.encode(t or "", add_special_tokens=False).ids + [2] for _, t, *_ in ODD]
    ids = [i for r in got for i in r.tokens]
    assert ids == [i for w in want for i in w]
    assert [r.length for r in got] == [n for w in want for n in binary_lengths(len(w), 1024)]
    assert all(r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.tokens)) and r.offset == 0 for r in got)
    assert len({r.sequence_id for r in got}) == len(got)
    assert pack_documents(odd.limit(0), path).count() == 0


def test_mix_meets_its_targets(spark, odd):
    rows = [(i, "w " * (i % 5 + 1), "en" if i % 3 else "de", f"s{i % 4 % 3}") for i in range(3000)]
    aims = {"lang": spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, share double"),
            "source": spark.createDataFrame([("s0", 0.2), ("s1", 0.3), ("s2", 0.5)], "source string, share double")}
    got = mix_documents(spark.createDataFrame(rows, SCHEMA), targets=aims).toPandas()
    got["expected"] = got.tokens * got.probability
    for name, shares in (("lang", {"en": 0.5, "de": 0.5}), ("source", {"s0": 0.2, "s1": 0.3, "s2": 0.5})):
        found = got.groupby(name).expected.sum() / got.expected.sum()
        assert all(abs(found[k] - v) < 2e-3 for k, v in shares.items())
    kept = got[got.kept].groupby("lang").tokens.sum()
    assert abs(kept["en"] / kept.sum() - 0.5) < 0.06
    assert mix_documents(odd).count() == 7 and mix_documents(odd.limit(0)).count() == 0


def test_a_scarce_source_does_not_shrink_the_others(spark):
    rows = [(i, "w " * 1000, "en", "large") for i in range(2000)] + [(2000, "w " * 10, "en", "tiny"), (2001, "w " * 10, "rare", "large")]
    got = mix_documents(spark.createDataFrame(rows, SCHEMA), size=1.0).toPandas()
    assert (got.probability[got.tokens == 10] > 0.999).all()
    assert (got.tokens * got.probability).sum() > 0.99 * got.tokens.sum()
    aims = {"source": spark.createDataFrame([("large", 0.5), ("tiny", 0.5)], "source string, share double")}
    got = mix_documents(spark.createDataFrame(rows, SCHEMA), targets=aims, size=0.5).toPandas()
    large = got[got.source == "large"]
    assert (got.probability[got.source == "tiny"] > 0.999).all() and abs((large.tokens * large.probability).sum() / got.tokens.sum() - 0.25) < 0.01
