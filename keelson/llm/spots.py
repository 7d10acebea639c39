"""Document fingerprints from spots: content words that follow common words, with column functions only.

Running text is full of small common words, menus and lists are not. Each common word is an anchor, and
the anchor with the next content words makes a spot. The set of hashed spots is the fingerprint: it
follows the prose of a text and ignores what stands around it. Fingerprints are compared by Jaccard
similarity. Sets of very different sizes cannot be alike, so their elements are not compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.scratch import cut, small, text_table

# The commonest words of English, French, German and Spanish.
ANCHORS = "the of and to in is that for le la les de et des un que der die und den ein mit zu ist el los en y del una por se"
CHAIN = 2
NEIGHBOURS = 512


def spots(text: Column, chain: int = CHAIN) -> Column:
    """Sorted distinct hashes of the text's spots: an anchor and the ``chain`` content words after it,
    anchors between them skipped. A text without any spot has one, the hash of its words."""
    anchor = f"(?:{'|'.join(ANCHORS.split())}) "
    word = r"[^ ]++"
    pattern = rf"(?<![^ ])(?=({anchor}(?:{anchor})*+{word}" + rf" (?:{anchor})*+{word}" * (chain - 1) + "))"
    line = F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    found = F.array_distinct(F.regexp_extract_all(line, F.lit(pattern), F.lit(1)))
    hashed = F.transform(found, lambda s: F.crc32(s.cast("binary")))
    return F.sort_array(F.array_distinct(F.when(F.size(found) > 0, hashed).otherwise(F.array(F.crc32(line.cast("binary"))))))


def likeness(a: Column, b: Column, least: float = 0.02) -> Column:
    """Jaccard similarity of two spot sets, 0 where their sizes alone keep it under ``least``."""
    shared = F.size(F.array_intersect(a, b))
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    return F.when(bound < least, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def next_lower(keys: DataFrame, key: str) -> DataFrame:
    """``(key, lower)``: for each of the distinct whole numbers in ``keys`` the next lower one, null for the
    lowest. Works in runs of ``NEIGHBOURS`` numbers, then on the runs in the same way, so no task sees
    more than one run."""
    block = F.expr(f"{key} div {NEIGHBOURS}")
    rows = keys.select(key, block.alias("block"))
    near = rows.withColumn("lower", F.lead(key).over(Window.partitionBy("block").orderBy(F.desc(key))))
    blocks = cut(rows.groupBy("block").agg(F.max(key).alias("top")))
    if blocks.count() <= 1:
        return near.select(key, "lower")
    above = next_lower(blocks.select(F.col("block").alias("number")), "number")
    tops = above.join(blocks.select(F.col("block").alias("lower"), "top"), "lower").select(F.col("number").alias("block"), "top")
    return near.join(tops, "block", "left").select(key, F.coalesce("lower", "top").alias("lower"))


def with_next(docs: DataFrame, measure) -> DataFrame:
    """``docs`` (doc_id, text) with ``measure(text)`` as ``own``, and text and measure of the row with the
    next lower id as ``next_text`` and ``next``; the lowest id is followed by the highest. Texts move once.
    Rows with a null id are followed by an empty text."""
    docs = docs.withColumn("run", F.expr(f"doc_id div {NEIGHBOURS}"))
    runs = cut(docs.where("run is not null").groupBy("run").agg(F.max("doc_id").alias("top")))
    tops = runs.select(F.col("run").alias("lower"), F.col("top").alias("next_id"))
    # What follows the last row of each run: the first row of the next lower run, or of the highest.
    highest = runs.agg(F.max("run")).first()[0]
    follows = next_lower(runs.select("run"), "run").withColumn("lower", F.coalesce("lower", F.lit(highest).cast("long")))
    follows = cut(follows.join(tops, "lower").select("run", "next_id"))
    heads = (docs.select(F.col("doc_id").alias("next_id"), F.col("text").alias("head_text"))
             .join(small(follows), "next_id").groupBy("run").agg(F.min("head_text").alias("head_text")))
    heads = heads.withColumn("head", measure(F.col("head_text")))

    order = Window.partitionBy("run").orderBy(F.desc("doc_id"), "text")
    rows = (docs.where("run is not null").repartition("run").withColumn("own", measure(F.col("text")))
            .withColumns({"next_text": F.lead("text").over(order), "next": F.lead("own").over(order)})
            .join(heads, "run", "left")
            .select("doc_id", "text", "own", F.coalesce("next_text", "head_text").alias("next_text"), F.coalesce("next", "head").alias("next")))
    lone = docs.where("run is null").select("doc_id", "text", measure(F.col("text")).alias("own"), F.lit("").alias("next_text"),
                                            measure(F.lit("")).alias("next"))
    return rows.unionByName(lone)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``.

    The edited text shows how a fingerprint bears change: the last third of the text gives way to as many
    first characters of the next document, by descending id. ``near_edited`` and ``near_next`` are the
    likeness of the text's fingerprint to that of the edited text and of the next document. Null texts
    count as empty. Each of several rows with one id is followed by the next in order of text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    rows = (with_next(texts, spots).withColumn("edited", edited).withColumn("changed", spots(F.col("edited"))))
    return rows.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join(F.col("own").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("changed").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprints(text_table(spark, tables_dir, "documents"))
