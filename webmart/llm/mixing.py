"""Mix sources to target weights by Pareto order sampling.

A document's weight and its source's target say how often it should appear. One
that should appear 1.4 times is taken once for certain and a second time with
probability 0.4. The uncertain copies are drawn by rank: random odds divided by
inclusion odds, lowest first, until the source's target is reached. The cut
between taken and left documents is one number for each source, so texts are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.llm.tables import free_name, hint_small, store

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
# Ranks are summed in this many bins for each source; only the bin of the cut is sorted.
RANK_BINS = 4096
SEED = 17


def count_words(text: str = "text") -> Column:
    """Number of words (runs without ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, in code-point order with NULL last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Split ``share`` of all words over the sources (source, weight, source_size) by weight.

    No source gets more than ``most`` times its size; what that leaves over goes
    to the others by weight. There is one row for each source, so the running
    sums here are short. Adds ``target``.
    """
    everything = Window.partitionBy()
    cap = most * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    wanted = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(order), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    levels = sizes.withColumn("level", wanted / weight_left).withColumn("full_at", cap / F.col("weight"))
    open_level = F.min_by("level", F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(everything)
    target = F.least(cap.cast("double"), F.coalesce(open_level * F.col("weight"), cap.cast("double")))
    return levels.withColumn("target", target).drop("level", "full_at")


def _rank(docs: DataFrame, seed: int) -> Column:
    """The random odds of a row; they depend on its doc_id and text alone."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 12) + F.lit(0.5)) / float(1 << 52)
    return chance / (1 - chance)


def by_length() -> Column:
    """Weights that favour long documents a little: one more each time the text is twice as long."""
    return F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 2.0)


def _expected(level: Column, weight: Column, most: Column) -> Column:
    """How often a document should appear."""
    return F.least(most.cast("double"), level * weight)


def _drawn_rank(odds: Column, expected: Column) -> Column:
    """Random odds by inclusion odds of a document's uncertain copy; NULL if it has none."""
    inclusion = expected - F.floor(expected)
    return F.when(inclusion > 0, odds / (inclusion / (1 - inclusion)))


def _levels(rows: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """The factor from weight to expected copies of each source.

    No document may appear more than ``most`` times; what the heaviest leave over
    goes to the others. Weights are summed in steps of a sixteenth of a doubling.
    """
    steps = rows.groupBy("source", F.floor(16 * F.log2("own_weight")).alias("step")).agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("own_weight")).alias("weighted"), F.max("own_weight").alias("top")
    )
    steps = steps.alias("s").join(hint_small(targets).alias("t"), F.expr("s.source <=> t.source")).select("s.*", "target")
    down = Window.partitionBy("source").orderBy(F.desc("step"))
    full = F.coalesce(F.sum("words").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weighted").over(down.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(rest > 0, (F.col("target") - most * full) / rest)
    fits = steps.withColumn("level", level).where(F.col("level") * F.col("top") <= most)
    return fits.groupBy("source").agg(F.max_by("level", "step").alias("level"))


def plan_mix(
    docs: DataFrame, weights: DataFrame | None = None, share: float = SHARE, most: int = MOST_COPIES, seed: int = SEED, weight: Column | None = None
) -> DataFrame:
    """What the mix takes from each source.

    ``weights`` has (source, weight); by default sources weigh 3, 1, 2 in turn.
    ``weight`` is a positive expression over ``docs``: within a source, documents
    are expected in proportion to it, by default all alike. Returns one row for
    each source: source, weight, source_size, target (in words), most, level
    (expected copies by weight) and cut (an uncertain copy is taken if its rank
    is at most this). Sources are planned in one task, which is meant for up to
    some hundred thousand of them.
    """
    own = F.lit(1.0) if weight is None else weight
    rows = store(docs.select("source", count_words().alias("size"), _rank(docs, seed).alias("odds"), own.cast("double").alias("own_weight")), "ranks")
    sizes = store(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    weights = repeating_weights(sizes) if weights is None else weights
    targets = source_targets(sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source")).select("s.source", "weight", "source_size"), share, most)
    targets = store(targets, "targets")
    levels = _levels(rows, targets, most).alias("l")
    # Without a level that fits, all documents are taken as often as they may be.
    level = F.when(F.col("target") > 0, F.coalesce("level", F.lit(float("inf")))).otherwise(0.0)
    targets = store(targets.alias("t").join(levels, F.expr("t.source <=> l.source"), "left").select("t.*", F.lit(most).alias("most"), level.alias("level")), "levels")

    expected = _expected(F.col("level"), F.col("own_weight"), F.col("most"))
    drawn = rows.alias("r").join(hint_small(targets).alias("t"), F.expr("r.source <=> t.source")).select("t.source", "size", "odds", "target", expected.alias("expected"))
    drawn = drawn.withColumn("rank", _drawn_rank(F.col("odds"), F.col("expected")))
    # Certain copies come before all ranks.
    drawn = drawn.withColumn("bin", F.floor(RANK_BINS * F.col("rank") / (1 + F.col("rank")))).withColumn("certain", F.col("size") * F.floor("expected"))
    bins = store(drawn.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.sum("certain").alias("certain"), F.first("target").alias("target")), "bins")
    missing = F.col("target") - F.sum("certain").over(Window.partitionBy("source"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    last = bins.withColumn("missing", missing).where("bin IS NOT NULL").withColumn("before", upto - F.col("words"))
    last = store(last.where("before < missing AND before + words >= missing").select("source", "bin", "missing", "before"), "cut_bins")
    edge = drawn.alias("d").join(hint_small(last).alias("l"), F.expr("d.source <=> l.source AND d.bin = l.bin")).select("d.source", "size", "rank", "missing", "before")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    near = edge.withColumn("middle", upto - F.col("size") / 2).groupBy("source").agg(
        F.max(F.when(F.col("middle") <= F.col("missing"), F.col("rank"))).alias("cut"), F.min("rank").alias("lowest")
    )
    cuts = near.select("source", F.coalesce("cut", F.col("lowest") * (1 - 1e-15)).alias("cut"))
    # Without a bin that reaches the target, rounding has left all uncertain copies in, or there are none.
    cut = F.coalesce("cut", F.lit(float("inf")))
    return store(targets.alias("t").join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left").select("t.*", cut.alias("cut")), "mix_plan")


def count_copies(docs: DataFrame, plan: DataFrame, seed: int = SEED, column: str = "mix", weight: Column | None = None) -> DataFrame:
    """``docs`` with a struct column: source_size, target and copies, how often the mix takes the row.

    ``weight`` is the one that the plan was made with. Rows equal in doc_id and
    text are taken alike. A source that the plan lacks gets 0 copies. Other
    columns stay as they are.
    """
    own, share = free_name(docs, "plan"), free_name(docs, "own_weight")
    docs_with = docs.withColumn(share, (F.lit(1.0) if weight is None else weight).cast("double"))
    plan = hint_small(plan).select(F.struct(*plan.columns).alias(own))
    part = plan[own]
    expected = _expected(part["level"], docs_with[share], part["most"])
    more = F.when(_drawn_rank(_rank(docs_with, seed), expected) <= part["cut"], 1).otherwise(0)
    copies = F.coalesce(F.floor(expected) + more, F.lit(0)).cast("int")
    mix = F.struct(part["source_size"].alias("source_size"), part["target"].alias("target"), copies.alias("copies"))
    return docs_with.join(plan, docs_with["source"].eqNullSafe(part["source"]), "left").select(*(docs_with[c] for c in docs.columns), mix.alias(column))


def mix_sources(docs: DataFrame, plan: DataFrame | None = None, weight: Column | None = None) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the plan takes it."""
    column = free_name(docs, "mix")
    counted = count_copies(docs, plan_mix(docs, weight=weight) if plan is None else plan, column=column, weight=weight)
    copies = F.col(column)["copies"]
    return counted.where(copies > 0).withColumn(column, F.explode(F.sequence(F.lit(1), copies))).drop(column)
