"""How far the sources of a corpus differ in their use of words, language by language.

Every source gets a smoothed share for each common term of its language. Two sources are as far apart as their
shares differ, summed over all terms. A share depends only on how often the source has the term, its level, so
it is enough to know how many terms stand at each pair of levels. For a block of terms an indicator matrix has a
row per term and a column per (source, level), with a one where the source has the term that often. The
matrix times its transpose holds the joint level tables of all pairs of sources at once, and pricing every
entry with the difference of the two shares gives the distances. All arithmetic is on whole numbers: the
products are exact, as no count reaches 2**24.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.scratch import stored, text_table
from keelson.llm.words import FOLDED_VALUES, mix, pieces, read_words

LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
_fold = np.arange(256, dtype=np.uint8)
_fold[65:91] += 32
_APART = np.uint64(0x9E3779B97F4A7C15)

BLOCK_TERMS = 256
STRIPE_SOURCES = 64
UNIT = 10**9


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, count, docs)`` of ``docs`` (lang, source, text) without nulls: how often each
    source has a term and in how many documents. Terms are runs of ASCII letters and characters beyond ASCII,
    A-Z read as a-z."""
    def run(batches):
        for batch in batches:
            lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
            group = lang.indices.to_numpy().astype(np.uint64) * np.uint64(len(source.dictionary)) + source.indices.to_numpy().astype(np.uint64)
            for piece in pieces(batch.column(2), 4 << 20):
                words = read_words(piece, LETTERS, FOLDED_VALUES)
                doc = np.repeat(np.arange(piece.first, piece.first + len(piece.bounds) - 1), np.diff(words.of))
                # First one entry per document and term, then one per source and term.
                _, at, times = np.unique(mix(words.hash + doc.astype(np.uint64) * _APART), return_index=True, return_counts=True)
                _, first, of = np.unique(mix(words.hash[at] + group[doc[at]] * _APART), return_index=True, return_inverse=True)
                at, raw = at[first], _fold[piece.data].tobytes()
                terms = [raw[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc[at])), batch.column(1).take(pa.array(doc[at])), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array(np.bincount(of, times, len(at)).astype(np.int64)), pa.array(np.bincount(of, minlength=len(at)))],
                    ["lang", "source", "term", "count", "docs"])

    found = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column) -> Column:
    """The smoothed share in billionths, rounded down, and one more. Decimals keep large corpora exact."""
    return F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)"), total.cast("decimal(20,0)")) + 1


def price_levels(table: pa.Table) -> pa.Table:
    """Distances between sources over one block of terms. Rows (lang, block, one, other, stripe, source, term,
    share, n_block): without a term, the share that a source has where it lacks one, and the block's size."""
    source, term, value = table["source"].to_pylist(), table["term"].combine_chunks(), table["share"].to_numpy()
    frame = term.is_null().to_numpy(zero_copy_only=False)
    stripe = table["stripe"].to_numpy()[frame]
    names = [s for s, f in zip(source, frame.tolist()) if f]
    place = {s: i for i, s in enumerate(names)}
    column = np.array([place[s] for s in source], dtype=np.int64)
    terms = term.filter(pa.array(~frame)).dictionary_encode()
    shares = np.tile(value[frame], (len(terms.dictionary), 1))
    shares[terms.indices.to_numpy(), column[~frame]] = value[~frame]

    sums = np.zeros((len(names), len(names)), dtype=np.int64)
    if len(shares):
        levels, at = zip(*(np.unique(c, return_inverse=True) for c in shares.T))
        bounds = np.cumsum([0, *map(len, levels)])
        price = np.concatenate(levels)
        ones = np.zeros((len(shares), len(price)), dtype=np.float32)
        for i, where in enumerate(at):
            ones[np.arange(len(shares)), bounds[i] + where] = 1
        for i in range(len(names)):
            own = slice(bounds[i], bounds[i + 1])
            joint = (ones[:, own].T @ ones).astype(np.int64)
            sums[i] = np.add.reduceat((joint * np.abs(price[own, None] - price)).sum(axis=0), bounds[:-1])
    # Terms that none of these sources has.
    absent = table["n_block"].drop_null()[0].as_py() - len(shares)
    sums += absent * np.abs(value[frame][:, None] - value[frame])
    # A pair of sources within one stripe belongs to the task that has the stripe alone.
    one, other = table["one"][0].as_py(), table["other"][0].as_py()
    left, right = np.nonzero((stripe[:, None] != stripe) | (one == other))
    left, right = left[left != right], right[left != right]
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(left), pa.string()), "source": pa.array([names[i] for i in left.tolist()], pa.string()),
                     "item": pa.array([names[i] for i in right.tolist()], pa.string()), "value": sums[left, right]})


def source_distances(counts: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for every two sources of a language. ``counts`` has (lang, source, term,
    share), ``groups`` every (lang, source, share, n_terms, n_sources) with the share where a term is absent,
    ``terms`` each (lang, term) once.

    Terms are dealt to blocks and sources to stripes; a task has one block of terms for two stripes."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_terms") / BLOCK_TERMS)).cast("long")
    stripes = F.ceil(F.col("n_sources") / STRIPE_SOURCES).cast("long")
    groups = groups.select("lang", "source", "share", blocks.alias("blocks"), stripes.alias("stripes"), F.pmod(F.xxhash64("source"), stripes).alias("stripe"))
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    sizes = terms.join(groups.select("lang", "blocks").distinct(), "lang").groupBy("lang", block).agg(F.count("*").alias("n_block"))
    frames = (groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .join(sizes, ["lang", "block"], "left").fillna(0, ["n_block"]))
    found = counts.join(groups.drop("share"), ["lang", "source"]).withColumn("block", block)
    rows = (frames.unionByName(found, allowMissingColumns=True).withColumn("mate", F.explode(F.sequence(F.lit(0).cast("long"), F.col("stripes") - 1)))
            .select("lang", "block", F.least("stripe", "mate").alias("one"), F.greatest("stripe", "mate").alias("other"), "stripe", "source", "term", "share", "n_block"))
    return (rows.groupBy("lang", "block", "one", "other").applyInArrow(price_levels, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: for each source of each language its distance to every other
    source (part ``pair``), and the ``top_terms`` terms that it has more of than its language (part ``term``).

    Only terms in at least ``min_docs`` documents of the language count. Values are in billionths of all term
    uses; ranks run from the largest, ties in the order of the item's bytes. Null texts, languages and
    sources are empty strings. A language without such terms has distances of 0. Repeated rows count each;
    an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = stored(count_terms(docs), "term-counts")
    common = stored(counts.groupBy("lang", "term").agg(F.sum("count").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs), "terms")
    langs = common.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("all").alias("lang_total"))
    kept = stored(counts.select("lang", "source", "term", "count").join(common.select("lang", "term", "all"), ["lang", "term"]), "kept-terms")
    groups = (docs.groupBy("lang", "source").agg(F.count("*").alias("rows")).drop("rows")
              .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "n_terms", "lang_total"]))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
    smoothed = F.greatest(F.col("total") + 5 * F.col("n_terms"), F.lit(1))
    groups = stored(groups.join(sizes, "lang").withColumn("smoothed", smoothed).withColumn("share", share(F.lit(0), F.col("smoothed"))), "sources")

    priced = kept.join(groups.select("lang", "source", "smoothed", "n_terms", "lang_total"), ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("count"), F.col("smoothed")).alias("share"),
        share(F.col("all"), F.col("lang_total") + 5 * F.col("n_terms")).alias("usual"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (source_distances(priced.drop("usual"), groups.select("lang", "source", "share", "n_terms", "n_sources"), common)
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))
    terms = (priced.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
             .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
    return pairs.unionByName(terms)


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of all documents, and the terms that mark each source."""
    return audit_sources(text_table(spark, tables_dir, "documents"))
