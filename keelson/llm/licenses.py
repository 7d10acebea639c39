"""Licence scan: ordered signature rules over whole texts, with column functions only.

A text's words choose the rules worth trying: each rule names a keyword, and a hash join on the keywords
found replaces trying every pattern on every text. Where detections overlap, one that lies inside another
of the same or a stronger tier is suppressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.license_rules import license_rules
from keelson.llm.scratch import text_table

# How sure each tier makes us.
TIER_SCORES = {1: 1.0, 2: 0.9, 3: 0.7, 4: 0.5}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``.

    Words are runs of a-z, 0-9 and characters beyond ASCII, after A-Z became a-z. ``n_base`` counts all
    places of the base phrases, ``first_word`` and ``last_word`` are the smallest and largest word
    number where one starts, ``labels`` holds the labels of all detections that stand, and ``score`` is
    that of the strongest tier among them. Without detections, labels are empty, positions null and the
    score 0. Null texts count as empty. Rows equal in id and text give one row.
    """
    spark = docs.sparkSession
    rules = license_rules()
    table = spark.createDataFrame(rules, "rule int, tier int, base boolean, label string, keyword string, pattern string")
    keywords = F.array(*(F.lit(k) for k in sorted({r[4] for r in rules})))

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Lower case is right for ASCII at once; elsewhere it could change characters beyond ASCII.
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                         F.trim(F.regexp_replace(folded, BETWEEN_WORDS, " ")).alias("line"))
             .withColumn("words", F.split("line", " "))
             .select("doc_id", "text_hash", "line", F.when(F.col("line") == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
                     F.array_intersect(keywords, "words").alias("found")))
    # The empty keyword belongs to no rule and keeps a row for every text.
    tried = (texts.select("doc_id", "text_hash", "line", "n_words", F.explode(F.concat(F.array(F.lit("")), "found")).alias("keyword"))
             .join(F.broadcast(table), "keyword", "left")
             .where("rule is null or line rlike pattern"))
    # Matches are fenced with two control characters, which no word holds, and read off by word number.
    fenced = F.split(F.regexp_replace(F.col("line"), F.col("pattern"), F.lit("\x01$0\x02")), " ")
    numbered = F.transform("fenced", lambda w, i: F.struct(w.alias("w"), i.cast("long").alias("i")))
    spans = F.arrays_zip(
        F.transform(F.filter(numbered, lambda x: x.w.startswith("\x01")), lambda x: x.i).alias("start"),
        F.transform(F.filter(numbered, lambda x: x.w.endswith("\x02")), lambda x: x.i).alias("end"))
    places = (tried.withColumn("fenced", F.when(F.col("rule").isNotNull(), fenced))
              .select("doc_id", "text_hash", "n_words", "rule", "tier", "base", "label", F.explode_outer(spans).alias("span"))
              .select("doc_id", "text_hash", "n_words", "rule", "tier", "base", "label", "span.start", "span.end").distinct())

    # In this order everything that can contain a detection comes before it.
    before = (Window.partitionBy("doc_id", "text_hash").orderBy("start", F.desc("end"), "tier", "rule")
              .rowsBetween(Window.unboundedPreceding, -1))
    reach = {t: F.max(F.when(F.col("tier") <= t, F.col("end"))).over(before) for t in TIER_SCORES}
    covered = F.coalesce(*(F.when(F.col("tier") == t, reach[t]) for t in TIER_SCORES)) >= F.col("end")
    stands = F.col("rule").isNotNull() & ~F.coalesce("covered", F.lit(False))
    score = F.coalesce(*(F.when(F.col("tier") == t, F.lit(s)) for t, s in TIER_SCORES.items()))

    def listed(which):
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    return (places.withColumn("covered", covered).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(F.col("base"), 1)).alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
        listed(F.col("base")).alias("base_labels"), listed(F.col("base") | stands).alias("labels"),
        F.coalesce(F.max(F.when(stands, score)), F.lit(0.0)).alias("score")).drop("text_hash"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(text_table(spark, tables_dir, "documents"))
