"""Line classes against all pairs of lines."""

from __future__ import annotations

import random

from keelson.llm.line_dedup import drop_repeated_lines, line_classes


def made_up_line(rng, size):
    return "".join(rng.choice("abcdé ") for _ in range(size - 1)) + "x"


def edited(rng, line, edits):
    out = list(line)
    for _ in range(edits):
        at = rng.randrange(len(out))
        if rng.random() < 0.4:
            out[at] = rng.choice("abcdé")
        elif rng.random() < 0.5 and len(out) > 8:
            del out[at]
        else:
            out.insert(at, rng.choice("abcdé"))
    return "".join(out)


def near(a, b):
    if a == b or min(len(a), len(b)) < 24 or abs(len(a) - len(b)) > 2:
        return a == b
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] <= 2


def classes_by_all_pairs(texts):
    """The first place of every line's class, from comparing every two lines."""
    places = [((i, n), line) for i, t in enumerate(texts) if t for n, line in enumerate(t.split("\n")) if line.strip()]
    first = {p: p for p, _ in places}
    for a, (p, x) in enumerate(places):
        for q, y in places[a + 1:]:
            if first[p] != first[q] and near(x, y):
                low, high = sorted((first[p], first[q]))
                first = {k: low if v == high else v for k, v in first.items()}
    return first


def classes(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no) for r in line_classes(df).collect()}


def test_classes_equal_all_pairs(spark):
    rng = random.Random(5)
    families = [made_up_line(rng, rng.randint(24, 90)) for _ in range(25)]
    texts = []
    for i in range(40):
        lines = [edited(rng, rng.choice(families), rng.choice([0, 0, 1, 2, 3])) for _ in range(4)]
        texts.append("\n".join(lines + [rng.choice(["", "short", "Short", " \t "])]))
    texts += [None, "", "\n\n"]
    assert classes(spark, texts) == classes_by_all_pairs(texts)


def test_variants_of_one_line(spark):
    # Made-up lines that share most of their text: some words replaced, then up to two edits.
    rng = random.Random(11)
    texts = []
    for base in (made_up_line(rng, 170), "ab " * 50, "a" * 120):
        variants = [base]
        for _ in range(14):
            line = base
            for _ in range(rng.choice([1, 1, 2])):
                at = rng.randrange(len(line) - 6)
                line = line[:at] + "".join(rng.choice("uvwé") for _ in range(rng.choice([3, 5, 6]))) + line[at + rng.choice([4, 5, 6]):]
            variants.append(line)
        texts += [edited(rng, v, rng.choice([0, 1, 1, 2])) for v in variants for _ in range(3)]
    assert classes(spark, texts) == classes_by_all_pairs(texts)


def test_repeated_lines_go_and_columns_stay(spark):
    line = "this made-up line stands in two documents"
    rows = [(1, line + "\nown words of the first, long enough", "en"), (2, "ok\n" + line + "!", "en"), (3, line, "de"), (4, None, None), (None, "", "fr")]
    df = spark.createDataFrame(rows, "doc_id long, text string, line string")
    for name in ("line", "_id", "_gone", "doc", "of", "gone"):  # columns may have any names
        got = {r.doc_id: (r.text, r[name]) for r in drop_repeated_lines(df.withColumnRenamed("line", name)).collect()}
        assert got == {1: (rows[0][1], "en"), 2: ("ok", "en"), 4: (None, None), None: ("", "fr")}
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_lines_far_from_every_kept_line_stay(spark):
    # Made-up log lines that link by one digit at a time, from the first to the last.
    numbers = ["000000", "000001", "000011", "000111", "001111", "011111", "111111", "111112", "111122", "111222", "111222"]
    lines = [f"made-up entry of unit {n} is complete" for n in numbers]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.first_doc_id for r in line_classes(df).collect()} == {0}
    kept = {r.doc_id: r.text for r in drop_repeated_lines(df).collect()}
    assert 0 in kept and len(set(kept.values())) == len(kept) < 8
    assert all(any(near(line, k) for k in kept.values()) for line in lines)


def test_line_numbers_are_not_sent_to_every_worker(spark):
    df = spark.createDataFrame([(i, "this made-up line stands in all documents") for i in range(3)] + [(None, "short")], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = drop_repeated_lines(df)
        assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id for r in got.collect()} == {0, None}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
