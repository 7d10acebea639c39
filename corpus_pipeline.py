"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: texts that fail the quality rules go, then lines that stand
elsewhere already, then near copies of other documents; of the rest a sample with the wanted mix of sources,
languages and topics is packed into token sequences. Every stage's result is written as Parquet in the
session's shared folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import line_dedup, mixing, ngram_join, packing, quality
from keelson.llm.scratch import cut, small, text_table
from keelson.session import fresh_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for the ids in the one column of ``ids``; rows with a null id stay."""
    return docs.join(small(cut(ids.toDF("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _without(docs, quality.judge_texts(docs).where("not kept").select("doc_id"))


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier place has, up to two edits."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return _without(docs, ngram_join.ngram_components(docs).where("doc_id > component_id").select("doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample towards the target shares of sources, languages and topics, as large as they allow."""
    return _without(docs, mixing.mix_documents(docs, size=1.0).where("not kept").select("doc_id"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of the sample."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_tokens=True)


STAGES = [("quality", good_texts), ("lines", new_lines), ("near_copies", one_of_each), ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed sequences."""
    docs, folder = text_table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
