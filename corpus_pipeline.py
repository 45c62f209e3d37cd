"""Raw documents to a sharded training mix, stage by stage.

Each stage takes ``(spark, docs, data_dir)``. Its result is written to the
cluster's shared folder and read again by the next stage, so a lost executor
never costs more than the stage it was working on. The last stage adds the
shard number; all others return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.llm import decontamination, language_id, mixing, near_duplicates, sharding
from webmart.llm.tables import free_name, hint_small, store
from webmart.session import read_table

SHARDS = 8


def _row_key(docs: DataFrame) -> Column:
    """What tells rows apart: doc_id and text. It is never NULL, and rows that have a doc_id sort first."""
    return F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts, with the row key in place of doc_id."""
    return docs.select(_row_key(docs).alias("doc_id"), "text")


def _join_rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The documents whose row key is (``left_semi``) or isn't (``left_anti``) a doc_id of the stored ``keys``."""
    keys = hint_small(keys.select(F.col("doc_id").alias("row_key")))
    return docs.join(keys, _row_key(docs) == keys["row_key"], how)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told.

    NULL texts and those without a letter go; equal rows go or stay together.
    """
    column = free_name(docs, "language")
    found = language_id.identify_languages(docs, language_id.fit_languages(docs), column)
    return found.where(~F.col(column)["rejected"]).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, and one of rows that repeat doc_id and text.

    Of repeated rows, the one whose columns come first in order stays. Texts
    without words are near-duplicates of nothing.
    """
    groups = near_duplicates.near_duplicates(_by_row(docs)).groupBy("doc_id").agg(F.first("kept").alias("kept"), F.count("*").alias("rows"))
    groups = store(groups.where("NOT kept OR rows > 1"), "unwanted")
    single = _join_rows(docs, groups, "left_anti")
    repeated = groups.where("kept")
    if repeated.isEmpty():
        return single
    key = free_name(docs, "row_key")
    again = _join_rows(docs, repeated, "left_semi")
    first = again.groupBy(_row_key(again).alias(key)).agg(F.min_by(F.struct(*again.columns), F.to_json(F.struct(*again.columns))).alias("row"))
    return single.union(first.select("row.*"))


def no_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; NULL and empty texts hold none and stay."""
    items = decontamination.split_answer(read_table(spark, data_dir, "benchmark"))
    leaks = decontamination.find_leaks(_by_row(docs), items).select("doc_id").distinct()
    return _join_rows(docs, store(leaks, "leaks"), "left_anti")


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights.

    Long documents are favoured a little. NULL is a source like any other; rows
    equal in doc_id and text are taken alike.
    """
    return mixing.mix_sources(docs, weight=mixing.by_length())


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document, in a column ``shard`` or, if the documents have one, ``shard_``.

    Rows without a doc_id share a shard.
    """
    return sharding.assign_shards(docs, SHARDS, column=free_name(docs, "shard"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", no_test_items),
    ("mix", target_mix),
    ("shards", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
