"""Similarity join of documents on their word n-grams.

The documents are the rows of a sparse 0/1 matrix whose columns are hashed n-grams. Multiplying the
matrix by its transpose counts how many n-grams two documents share, and pairs with enough shared
n-grams for their sizes are links. Three things keep the product small without losing a link:

* **Size bounds.** Two sets with Jaccard similarity ``t`` share at least ``t`` times the larger
  size. So in one common order of the columns they share at least ``e`` of the first
  ``n - ceil(t n) + e`` columns of each row, for any ``e``; here ``e`` is a fortieth of the smaller
  size. The product runs over those columns only, and pairs of too different sizes or too small
  counts are dropped, as are those that cannot reach the bound with what their sets have left. What
  survives gets its exact overlap from the full texts.
* **Rare columns first.** A counting sketch of fixed size over all documents puts n-grams that very
  many documents share at the end of the order. It changes the amount of work, never the result.
* **Blocks by component.** The first product pairs each row of a column only with the column's
  smallest row. Documents that this links already belong together, so the second product takes only
  pairs from different components. A group of thousands of near copies thus costs a few pairs each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.graph import connected_components
from keelson.llm.scratch import cut, small, text_table
from keelson.llm.words import distinct, ngrams_by_text, pieces, read_words, FOLDED_VALUES, SPACED, signed

SKETCH_BITS = 18
SKETCH_BLOCKS = 64
SPARE = 40  # a larger part of each row, 1 / SPARE more, in return for as many shared columns per pair


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of every text of a batch (id, text)."""
    for piece in pieces(batch.column(1)):
        found = read_words(piece, SPACED, FOLDED_VALUES)
        for i, grams in enumerate(ngrams_by_text(found, words)):
            yield piece.first + i, distinct(grams)


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """A row per document ``(id, n, a, b)`` with its set size and a 128-bit signature of the set, and
    per task ``SKETCH_BLOCKS`` rows ``(block, counts)`` of the counting sketch."""
    cells = 1 << SKETCH_BITS

    def run(batches):
        sketch = np.zeros(cells, dtype=np.int64)
        for batch in batches:
            n = np.zeros(batch.num_rows, dtype=np.int64)
            a, b = n.view(np.uint64).copy(), n.view(np.uint64).copy()
            held = []
            for row, grams in _sets(batch, words):
                n[row] = len(grams)
                a[row] = grams.sum(dtype=np.uint64)
                b[row] = np.bitwise_xor.reduce(grams * grams, initial=0)
                held.append(grams >> np.uint64(64 - SKETCH_BITS))
                if len(held) == 512:
                    sketch += np.bincount(np.concatenate(held).view(np.int64), minlength=cells)
                    held = []
            if held:
                sketch += np.bincount(np.concatenate(held).view(np.int64), minlength=cells)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(signed(a)), pa.array(signed(b)),
                 pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())], ["id", "n", "a", "b", "block", "counts"])
        none = pa.nulls(SKETCH_BLOCKS, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(range(SKETCH_BLOCKS), pa.int32()),
             pa.array([x.tobytes() for x in np.split(sketch, SKETCH_BLOCKS)], pa.binary())],
            ["id", "n", "a", "b", "block", "counts"])

    return docs.mapInArrow(run, "id long, n long, a long, b long, block int, counts binary")


def _crowded(summaries: DataFrame) -> np.ndarray:
    """Counts of the sketch cells that stand out from the mean, 0 for all others. The sketch has a
    fixed size, so this is all that the driver gets."""

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(counts.as_buffer(), dtype=np.int64)
                total[block] = total[block] + part if block in total else part.copy()
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                         ["block", "counts"])

    rows = (summaries.where("block is not null").select("block", "counts")
            .repartition(8, "block").mapInArrow(add, "block int, counts binary").collect())
    sketch = np.concatenate([np.frombuffer(r.counts, dtype=np.int64) for r in sorted(rows, key=lambda r: r.block)]
                            or [np.zeros(1 << SKETCH_BITS, dtype=np.int64)])
    usual = np.median(sketch)
    return np.where(sketch > usual + 6 * np.sqrt(usual) + 16, sketch, 0).astype(np.int64)


def _leading_columns(docs: DataFrame, words: int, percent: int, crowded) -> DataFrame:
    """``(gram, id, n, at, hot)``: the columns of each row that its size bound asks for, and their place in
    its order. ``hot`` marks
    columns that the sketch holds for crowded."""

    def run(batches):
        names = ["gram", "id", "n", "at", "hot"]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            out: list[tuple] = []
            for row, grams in _sets(batch, words):
                n = len(grams)
                if not n:
                    continue
                take = n - (percent * n + 99) // 100 + 1 + n // SPARE
                load = crowded.value[(grams >> np.uint64(64 - SKETCH_BITS)).view(np.int64)]
                if load.any():
                    order = np.lexsort((grams, load))[:take]
                    grams, load = grams[order], load[order]
                out.append((grams[:take], load[:take] > 0, ids[row], n))
            if out:
                sizes = [len(x[0]) for x in out]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(np.concatenate([x[0] for x in out]))), pa.array(np.repeat([x[2] for x in out], sizes)),
                     pa.array(np.repeat([x[3] for x in out], sizes), pa.int32()),
                     pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in sizes])),
                     pa.array(np.concatenate([x[1] for x in out]))], names)

    return docs.mapInArrow(run, "gram long, id long, n int, at int, hot boolean")


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the materialised ``pairs`` (x, y) whose full sets are similar enough."""
    ids = cut(pairs.select(F.col("x").alias("id")).union(pairs.select("y")).distinct())
    texts = docs.join(small(ids), "id", "left_semi")

    def compare(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            left, right = (_sets(batch.select(["x", c]), words) for c in ("p", "q"))
            for (row, p), (_, q) in zip(left, right):
                at = np.searchsorted(q, p)
                at[at == len(q)] = 0
                shared = int((q[at] == p).sum()) if len(q) else 0
                keep[row] = 100 * shared >= percent * (len(p) + len(q) - shared) and shared > 0
            yield batch.select(["x", "y"]).filter(pa.array(keep))

    full = (pairs.join(texts.select(F.col("id").alias("x"), F.col("text").alias("p")), "x")
            .join(texts.select(F.col("id").alias("y"), F.col("text").alias("q")), "y").select("x", "y", "p", "q"))
    return cut(full.mapInArrow(compare, "x long, y long"))


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    A document's set holds its distinct runs of ``words`` words (white space parts words, A-Z reads
    as a-z); a shorter text is one run. Two documents link when ``100 * intersection >= percent *
    union``. ``component_id`` is the smallest id that links reach, the document's own included.

    Texts that are null or hold no word have size 0 and link with nothing. Rows with a null id are
    sized but link with nothing, and their component is null. Repeated rows each give a row; rows
    that share an id share its links. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    summaries = cut(_summaries(docs, words))
    rows = summaries.where("block is null").select("id", "n", "a", "b")
    crowded = docs.sparkSession.sparkContext.broadcast(_crowded(summaries))

    # Equal sets are one row of the matrix, that of their smallest id.
    classes = rows.where("n > 0 and id is not null").groupBy("n", "a", "b").agg(
        F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    copies = cut(rows.join(classes, ["n", "a", "b"]).where("id > first").select("id", "first").distinct())
    single = docs.where("id is not null").join(small(copies.select("id")), "id", "left_anti")

    columns = _leading_columns(single, words, percent, crowded)
    rare = (columns.where("not hot").withColumn("rows", F.count("*").over(Window.partitionBy("gram")))
            .where("rows > 1").drop("rows"))
    shared = cut(rare.unionByName(columns.where("hot")).drop("hot"))

    near = F.expr(f"100L * least(n, m) >= {percent}L * greatest(n, m)")
    lead = shared.groupBy("gram").agg(F.min(F.struct("id", "n")).alias("low")).select(
        "gram", F.col("low.id").alias("x"), F.col("low.n").alias("m"))
    enough = f"overlap > least(n, m) div {SPARE}"
    first = cut(shared.join(lead, "gram").where(near).where("id > x").select("x", F.col("id").alias("y")).distinct())
    links = _linked(first, single, words, percent)
    groups = connected_components(links)

    # What is left: columns whose rows are not yet all in one component.
    placed = (shared.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    placed = cut(placed.join(mixed.select("gram"), "gram", "left_semi"))
    other = placed.select("gram", F.col("id").alias("y"), F.col("n").alias("m"), F.col("at").alias("at_y"),
                          F.col("component").alias("component_y"))
    # After their last shared column the two sets have this many more in common at most.
    reach = f"{100 + percent}L * (overlap + least(n - at, m - at_y) - 1) >= {percent}L * (n + m)"
    # The first shared columns of a pair come before most of what it shares, so they stand early in both rows.
    early = f"{100 + percent}L * (least(n, m) div {SPARE} + least(n - at, m - at_y)) >= {percent}L * (n + m)"
    rest = cut(placed.join(other, "gram").where("id < y and component <> component_y").where(near).where(early)
               .groupBy(F.col("id").alias("x"), "y", "n", "m")
               .agg(F.count("*").alias("overlap"), F.max("at").alias("at"), F.max("at_y").alias("at_y"))
               .where(enough).where(reach)
               .select("x", "y").join(first, ["x", "y"], "left_anti"))
    more = _linked(rest, single, words, percent)
    edges = links.union(more).union(copies.select("first", "id"))
    groups = connected_components(edges).withColumnRenamed("node", "id")
    return (rows.join(groups, "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 80 % of their five-word runs."""
    return ngram_components(text_table(spark, tables_dir, "documents"))
