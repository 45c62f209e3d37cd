"""Bounded, repeatable samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.llm.tables import hint_small, store


def hash_share(*columns: str, seed: int = 0) -> Column:
    """A number from 0 to 1 that depends on the values of a row alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def sample_labels(rows: DataFrame, label: str, most: int, key: str = "doc_id", labels: int = 1000) -> DataFrame:
    """About ``most`` rows of each of the ``labels`` most common labels, the same ones in every run.

    A label with fewer rows keeps them all.
    """
    counts = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(labels).collect()
    shares = [F.when(F.col(label) == r[label], F.lit(most / r["count"])) for r in counts]
    return rows.where(hash_share(key) < F.coalesce(*shares, F.lit(0.0)))


def sample_every_label(rows: DataFrame, label: str, most: int, keys: list[str]) -> DataFrame:
    """As ``sample_labels``, for any number of labels. ``keys`` tell rows apart."""
    counts = store(rows.groupBy(F.col(label).alias("sampled_label")).agg(F.count("*").alias("label_rows")), "labels")
    known = rows.join(hint_small(counts), F.col(label) == F.col("sampled_label"))
    return known.where(hash_share(*keys) * F.col("label_rows") < most).select(rows.columns)
