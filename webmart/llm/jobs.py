"""Jobs over the tables of a corpus: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding) as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.llm import decontamination, language_id, mixing, near_duplicates, neighbours, periodic_runs, personal_data, phrases, quality, sharding, token_counts, toxicity
from webmart.session import read_table

SHARDS = 8
TOKEN_LIMIT = 4096
NEIGHBOURS = 5
QUERY_STEP = 50


def _fold(folds: int) -> Column:
    """A stable fold number, from 0, for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a test item of the benchmark, with the item and the overlaps."""
    items = decontamination.split_answer(read_table(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), items)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of five is never trained on and marked ``held_out``."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there, and where it would go with one more shard."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"), F.lit("key").alias("law"))
    rows = sharding.assign_shards(rows, SHARDS)
    return sharding.number_slots(sharding.assign_shards(rows, SHARDS + 1, column="grown_shard")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with the size and target of its source."""
    docs = read_table(spark, data_dir, "documents")
    weight = mixing.by_length()
    mixed = mixing.count_copies(docs, mixing.plan_mix(docs, weight=weight), weight=weight)
    return mixed.select("doc_id", mixing.count_words().alias("size"), "mix.*").select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one fold of three is never trained on and marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_languages(docs.where(_fold(3) != 1))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "language.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 4,096 tokens.

    The model ``piece_bpe_32k.model`` is read from the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), model).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document by its text, by its page and by both."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of the pattern finds, and all spans as text."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_consistency(docs))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """For each of ``docs``, its runs of repeated words: their number, the strongest one, and digests of all and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs).withColumn("best", periodic_runs.strongest_run())
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))
