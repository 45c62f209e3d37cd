"""Learned models on Spark ML: bot detection, purchase propensity, session
segments and a daily revenue forecast.

Features are built with DataFrame aggregations (partial-aggregated per
session, then per user), and models are Spark ML estimators, so training
and scoring run distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions import columns as C
from webmart.operators import models as M
from webmart.operators.ordered import with_previous, with_running_totals
from webmart.session import ensure_checkpoint_dir

FOLDS = 5
SEED = 42


def _scored(model_frame: DataFrame, features: list[str], train: DataFrame, label: str, weight: str | None = None):
    """Fit a scaled logistic regression on ``train`` and score ``model_frame``."""
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    if weight:
        lr = lr.setWeightCol(weight)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    return model.transform(model_frame).withColumn("score", vector_to_array("probability")[1])


def _forest_scored(model_frame: DataFrame, features: list[str], train: DataFrame, label: str, weight: str):
    """Fit a weighted random forest on ``train`` and score ``model_frame``.

    Tree splits keep users far beyond every training example (a crawler
    with extreme rates) on the side of the most extreme labelled users.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol=label, weightCol=weight, numTrees=60, maxDepth=5, seed=SEED
    )
    model = Pipeline(stages=[assembler, forest]).fit(train)
    return model.transform(model_frame).withColumn("score", vector_to_array("probability")[1])


# --- bots -------------------------------------------------------------------

BOT_FEATURES = [
    "log_events", "log_sessions", "log_events_per_session", "log_rate", "blank_share",
    "direct_share", "view_share", "cart_share", "purchase_share", "log_dates", "engaged_share",
]


def user_features(raw: DataFrame) -> DataFrame:
    """Per-user behaviour features from raw rows (sessions first, then users)."""
    rows = raw.where(F.col("user_pseudo_id").isNotNull())
    blank = F.coalesce(F.col("traffic_source_source"), F.lit("")) == F.lit("")
    name = F.col("event_name")
    per_session = rows.groupBy("user_pseudo_id", "ga_session_id", "event_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_timestamp").alias("t0"),
        F.max("event_timestamp").alias("t1"),
        F.count_if(blank).alias("blank"),
        F.count_if(C.normalized_source() == F.lit("(direct)")).alias("direct"),
        F.count_if(name == F.lit("page_view")).alias("views"),
        F.count_if(name == F.lit("add_to_cart")).alias("carts"),
        F.count_if(name == F.lit("purchase")).alias("buys"),
        F.count_if(F.col("session_engaged") == 1).alias("engaged"),
    )
    per_user = per_session.groupBy("user_pseudo_id").agg(
        F.sum("n").alias("events"),
        F.count_distinct("ga_session_id").alias("sessions"),
        F.count_distinct("event_date").alias("dates"),
        F.sum(F.coalesce(F.col("t1") - F.col("t0"), F.lit(0))).alias("active_us"),
        *[F.sum(c).alias(c) for c in ["blank", "direct", "views", "carts", "buys", "engaged"]],
    )
    e = F.col("events")
    return per_user.select(
        "user_pseudo_id",
        F.log1p(e).alias("log_events"),
        F.log1p("sessions").alias("log_sessions"),
        F.log1p(e / F.greatest(F.col("sessions"), F.lit(1))).alias("log_events_per_session"),
        F.log1p(e / (F.col("active_us") / F.lit(60e6) + F.lit(1.0))).alias("log_rate"),
        (F.col("blank") / e).alias("blank_share"),
        (F.col("direct") / e).alias("direct_share"),
        (F.col("views") / e).alias("view_share"),
        (F.col("carts") / e).alias("cart_share"),
        (F.col("buys") / e).alias("purchase_share"),
        F.log1p("dates").alias("log_dates"),
        (F.col("engaged") / e).alias("engaged_share"),
    )


def bot_user_classifier(raw: DataFrame, labels: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Bot score for every user, learned from reviewed labels.

    Labelled users are scored by a model trained on the other folds (so
    their score never comes from a model that saw them); every other user
    is scored by a model trained on all labels. Classes are weighted to
    balance the few bots against the many humans.
    """
    # Six fits read the features; build them once in the shared folder.
    ensure_checkpoint_dir(raw.sparkSession)
    feats = user_features(raw).checkpoint()
    lab = labels.select("user_pseudo_id", F.col("is_bot").cast("double").alias("label"))
    labelled = feats.join(lab, "user_pseudo_id", "inner").withColumn(
        "fold", F.pmod(F.xxhash64("user_pseudo_id"), F.lit(folds))
    )
    share = labelled.agg(F.avg("label")).collect()[0][0] or 0.5
    labelled = labelled.withColumn(
        "w", F.when(F.col("label") == 1.0, F.lit(0.5 / max(share, 1e-6))).otherwise(F.lit(0.5 / max(1 - share, 1e-6)))
    ).cache()
    parts = []
    for f in range(folds):
        held = labelled.where(F.col("fold") == f)
        train = labelled.where(F.col("fold") != f)
        parts.append(_forest_scored(held, BOT_FEATURES, train, "label", "w").select("user_pseudo_id", "score"))
    others = feats.join(lab, "user_pseudo_id", "left_anti")
    parts.append(_forest_scored(others, BOT_FEATURES, labelled, "label", "w").select("user_pseudo_id", "score"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return scored.select(
        "user_pseudo_id",
        F.col("score").alias("bot_score"),
        (F.col("score") >= 0.5).cast("bigint").alias("is_bot_predicted"),
    )


# --- purchase propensity ----------------------------------------------------

PROPENSITY_FEATURES = [
    "first_is_view", "first_is_start", "first_is_cart", "first_is_checkout", "first_is_purchase",
    "paid", "organic", "email", "social", "direct", "mobile", "first_on_product", "first_on_cart",
    "hour_sin", "hour_cos", "log_prior_sessions", "log_prior_purchases", "prior_buyer_share",
    "back_within_minutes", "back_within_hour", "back_within_day",
]


def propensity_features(stg: DataFrame) -> DataFrame:
    """Session-start features: the earliest row and the user's earlier sessions."""
    keyed = stg.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    ts = F.col("event_timestamp")
    first = F.when(
        ts.isNotNull(),
        F.struct(
            ts.alias("t"), F.col("event_name").alias("name"), F.col("source"), F.col("medium"),
            F.col("device_category").alias("device"), F.col("page_location").alias("page"),
        ),
    )
    s = keyed.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min(first).alias("first"), F.count_if(C.is_purchase()).alias("purchases")
    )
    s = s.select(
        "user_pseudo_id", "ga_session_id", "first",
        F.coalesce(F.col("first.t"), F.lit(0)).alias("start_us"),
        (F.col("purchases") > 0).cast("double").alias("label"),
    )
    # A session without a start is earlier than none.
    started = F.col("first").isNotNull()
    s = with_running_totals(
        s, ["user_pseudo_id"], "start_us",
        {"prior_sessions": started.cast("int"), "prior_purchases": F.when(started, F.col("label")).otherwise(0.0)},
    )
    s = with_previous(s, ["user_pseudo_id"], "start_us", ["start_us", "ga_session_id"], ["start_us"])
    away = F.when(F.col("prev_start_us") > 0, (F.col("start_us") - F.col("prev_start_us")) / C.MICROS_PER_SECOND)
    name = F.col("first.name")
    channel = C.channel_group("first.source", "first.medium")
    page = F.coalesce(F.col("first.page"), F.lit(""))
    hour = F.pmod(F.floor(F.col("start_us") / F.lit(3_600_000_000)), F.lit(24)).cast("double")
    return s.select(
        C.session_key().alias("session_key"),
        "label",
        flag(name == "page_view").alias("first_is_view"),
        flag(name == "session_start").alias("first_is_start"),
        flag(name == "add_to_cart").alias("first_is_cart"),
        flag(name == "begin_checkout").alias("first_is_checkout"),
        flag(name == "purchase").alias("first_is_purchase"),
        flag(channel == "paid search").alias("paid"),
        flag(channel == "organic search").alias("organic"),
        flag(channel == "email").alias("email"),
        flag(channel == "social").alias("social"),
        flag(channel == "direct").alias("direct"),
        flag(F.col("first.device") == "mobile").alias("mobile"),
        flag(page.contains("/product")).alias("first_on_product"),
        flag(page.contains("/cart") | page.contains("/checkout")).alias("first_on_cart"),
        F.sin(hour * F.lit(6.283185307179586 / 24)).alias("hour_sin"),
        F.cos(hour * F.lit(6.283185307179586 / 24)).alias("hour_cos"),
        F.log1p("prior_sessions").alias("log_prior_sessions"),
        F.log1p("prior_purchases").alias("log_prior_purchases"),
        (F.col("prior_purchases") / F.greatest(F.col("prior_sessions"), F.lit(1))).alias("prior_buyer_share"),
        flag(away < 600).alias("back_within_minutes"),
        flag(away < 3600).alias("back_within_hour"),
        flag(away < 86_400).alias("back_within_day"),
    )


def flag(c):
    """A boolean condition as 0.0 / 1.0, NULL counting as false."""
    return F.coalesce(c, F.lit(False)).cast("double")


def is_holdout(key: str = "session_key"):
    """Sessions whose key starts with 0, 1 or 2 are held out of training."""
    return F.substring(F.col(key), 1, 1).isin("0", "1", "2")


def purchase_propensity(stg: DataFrame) -> DataFrame:
    """Probability, at session start, that the session ends with a purchase."""
    feats = propensity_features(stg).cache()
    train = feats.where(~is_holdout())
    scored = _scored(feats, PROPENSITY_FEATURES, train, "label")
    return scored.select("session_key", F.col("score").alias("purchase_score"))


# --- session segments ---------------------------------------------------------

CLUSTER_FEATURES = ["log_events", "log_duration", "log_purchases", "log_revenue", "engaged"]
CLUSTERS = 5


def session_clusters(sessions: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Behavioural segments of sessions by k-means on scaled session features."""
    duration = (C.to_event_timestamp("session_end_at") - C.to_event_timestamp("session_start_at")) / F.lit(1e6)
    feats = sessions.select(
        "session_key", "user_pseudo_id", "ga_session_id", "event_count", "purchases", "revenue",
        F.log1p("event_count").alias("log_events"),
        F.log1p(F.coalesce(duration, F.lit(0.0))).alias("log_duration"),
        F.log1p("purchases").alias("log_purchases"),
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("log_revenue"),
        F.coalesce(F.col("is_engaged"), F.lit(0)).cast("double").alias("engaged"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "session_key", "user_pseudo_id", "ga_session_id", F.col("cluster").cast("int").alias("cluster"),
        "event_count", "purchases", "revenue",
    )


# --- revenue forecast ---------------------------------------------------------

HORIZON_DAYS = 7
LEVEL_DAYS = 14


def daily_revenue_forecast(sessions: DataFrame, dim: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Next ``horizon`` days of revenue per channel: recent level times weekday shape.

    Daily revenue per channel (session date, zero-filled) gives a level
    (mean of the last ``LEVEL_DAYS`` days) and a weekday factor (that
    weekday's mean over the channel's mean). Everything is an aggregation
    over (channel, day) rows.
    """
    daily = (
        M.sessions_with_channel(sessions, dim)
        .groupBy("channel_group", "session_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    ensure_checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint()
    bounds = daily.agg(F.min("session_date").alias("lo"), F.max("session_date").alias("hi")).collect()[0]
    lo, hi = bounds["lo"], bounds["hi"]
    grid = daily.select("channel_group").distinct().select(
        "channel_group", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("session_date")
    )
    filled = grid.join(daily, ["channel_group", "session_date"], "left").select(
        "channel_group", "session_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    recent_from = hi - dt.timedelta(days=LEVEL_DAYS - 1)
    stats = filled.groupBy("channel_group").agg(
        F.avg("revenue").alias("mean"),
        F.avg(F.when(F.col("session_date") >= F.lit(recent_from), F.col("revenue"))).alias("level"),
    )
    shape = filled.groupBy("channel_group", F.dayofweek("session_date").alias("dow")).agg(F.avg("revenue").alias("dow_mean"))
    future = stats.select(
        "channel_group", "mean", "level",
        F.explode(F.sequence(F.lit(hi + dt.timedelta(days=1)), F.lit(hi + dt.timedelta(days=horizon)))).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    factor = F.when(F.col("mean") > 0, F.col("dow_mean") / F.col("mean")).otherwise(F.lit(1.0))
    return future.join(shape, ["channel_group", "dow"], "left").select(
        "channel_group",
        "forecast_date",
        F.round(F.col("level") * F.coalesce(factor, F.lit(1.0)), 2).alias("revenue_forecast"),
    )

