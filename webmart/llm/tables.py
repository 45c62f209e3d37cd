"""Stored intermediate results and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.session import new_workspace

# Rows of a few short columns that a broadcast may hold: under 100 MB.
BROADCAST_ROWS = 1_000_000


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then neither repeat the work nor depend on executors that
    may be lost.
    """
    path = f"{new_workspace(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hint_small(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Ask for a broadcast if the stored, narrow table has at most ``rows`` rows.

    A larger table is left as it is, and the join shuffles both sides.
    """
    return F.broadcast(stored) if stored.limit(rows + 1).count() <= rows else stored


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
