"""People behind browsers: browser ids linked by the accounts they logged in to."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.session import ensure_checkpoint_dir

# So few links (two ids each) are joined up by one task; more are first merged in rounds.
LAST_LINKS = 100_000


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label every id in the links of one task with one id that it reaches."""
    parent: dict[str, str] = {}

    def top(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    if parent:
        yield pa.RecordBatch.from_pydict({"id": list(parent), "label": [top(node) for node in parent]})


def _groups(links: DataFrame, last_links: int) -> DataFrame:
    """Give all ids that ``links`` (columns ``a``, ``b``) connect a common label.

    Returns (id, label) for every linked id. In each round every id joins the
    neighbour that a fresh hash puts first, and the links move along. That leaves
    about half of the ids, in long chains too, so the number of rounds grows with
    the logarithm of the longest chain. Once at most ``last_links`` links are left,
    one task joins them up. What each round joined is kept, and looked up backwards
    at the end.
    """
    rounds: list[DataFrame] = []
    while True:
        links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
        if links.limit(last_links + 1).count() <= last_links:
            break
        place = [F.struct(F.xxhash64(F.lit(len(rounds)), c).alias("place"), F.col(c).alias("id")) for c in ("a", "b")]
        ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.least(*place).alias("first"))
        joined = ends.groupBy("id").agg(F.min("first")["id"].alias("label")).checkpoint()
        rounds.append(joined)
        links = links.join(joined.toDF("a", "a_label"), "a").join(joined.toDF("b", "b_label"), "b").select(F.col("a_label").alias("a"), F.col("b_label").alias("b"))
    labels = links.coalesce(1).mapInArrow(_join_up, "id string, label string")
    for joined in reversed(rounds):
        labels = joined.join(labels.toDF("label", "last"), "label", "left").select("id", F.coalesce("last", "label").alias("label"))
    return labels


def stitch_users(events: DataFrame, logins: DataFrame, last_links: int = LAST_LINKS) -> DataFrame:
    """One row per browser with the person it belongs to.

    Browsers that used the same account belong to one person, also over chains of
    shared accounts and browsers. The person is named by its smallest browser id.
    Failed logins (no account) link nothing. A browser without a login is a person
    of its own, with no account. Ids are compared exactly.
    """
    ensure_checkpoint_dir(events.sparkSession)
    used = logins.where("user_pseudo_id IS NOT NULL AND account_id IS NOT NULL").select("user_pseudo_id", "account_id").distinct().checkpoint()
    # Each account is a star around one of its browsers, so many browsers make no more links than logins.
    accounts = used.groupBy("account_id").agg(F.min("user_pseudo_id").alias("centre")).checkpoint()
    labels = _groups(used.join(accounts, "account_id").select(F.col("user_pseudo_id").alias("a"), F.col("centre").alias("b")), last_links).checkpoint()
    browsers = events.select("user_pseudo_id").union(logins.select("user_pseudo_id")).where("user_pseudo_id IS NOT NULL").distinct()
    label = F.coalesce("label", "user_pseudo_id").alias("label")
    rows = browsers.join(labels.withColumnRenamed("id", "user_pseudo_id"), "user_pseudo_id", "left").select("user_pseudo_id", label)
    owned = accounts.join(labels.withColumnRenamed("id", "user_pseudo_id"), F.col("centre") == F.col("user_pseudo_id"), "left")
    owned = owned.groupBy(F.coalesce("label", "centre").alias("label")).agg(F.count("*").alias("accounts"))
    people = labels.groupBy("label").agg(F.min("id").alias("person_id"), F.count("*").alias("browsers"))
    return rows.join(people, "label", "left").join(owned, "label", "left").select(
        "user_pseudo_id",
        F.coalesce("person_id", "user_pseudo_id").alias("person_id"),
        F.coalesce("browsers", F.lit(1)).cast("bigint").alias("browsers"),
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
    )


STITCH_USERS_SQL = """
WITH RECURSIVE used AS (SELECT DISTINCT user_pseudo_id AS u, account_id AS a FROM logins WHERE user_pseudo_id IS NOT NULL AND account_id IS NOT NULL),
linked AS (SELECT DISTINCT x.u AS u, y.u AS v FROM used x JOIN used y USING (a)),
reached AS (SELECT u, v FROM linked UNION SELECT r.u, l.v FROM reached r JOIN linked l ON r.v = l.u),
people AS (SELECT r.u, min(r.v) AS person_id, count(DISTINCT r.v) AS browsers, count(DISTINCT used.a) AS accounts FROM reached r JOIN used ON r.v = used.u GROUP BY 1)
SELECT user_pseudo_id, coalesce(person_id, user_pseudo_id) AS person_id, coalesce(browsers, 1) AS browsers, coalesce(accounts, 0) AS accounts
FROM (SELECT user_pseudo_id FROM landed_events UNION SELECT user_pseudo_id FROM logins) LEFT JOIN people ON u = user_pseudo_id
WHERE user_pseudo_id IS NOT NULL"""
