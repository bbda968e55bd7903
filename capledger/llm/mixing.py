"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words. A source whose target exceeds its
size gives every document whole copies first. For the words still missing,
documents are ranked by random odds over inclusion odds and taken in that
order until the words are reached: a sample of fixed size in which a
document's chance follows its preference. A document longer than what is
still missing is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capledger.llm.common import lookup, saved

#: Ranks are cut into so many ranges; only the range in which a source's words run out is sorted.
RANGES = 4096


def source_targets(sources: DataFrame, share: float, max_copies: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with its ``target`` words.

    The targets sum to ``share`` times all sizes. They are in proportion to
    the weights, but none exceeds ``max_copies`` times its source's size; what
    is above goes to the others by weight. A source of size 0 gets 0.
    """
    everything = Window.partitionBy()
    cap = max_copies * F.col("source_size")
    level = cap / F.col("weight")
    # In the order in which sources reach their caps as all targets rise together.
    so_far = Window.orderBy("level", "weight", "source").rowsBetween(Window.unboundedPreceding, 0)
    return (sources.withColumn("cap", cap).withColumn("level", level)
            .withColumn("total", share * F.sum("source_size").over(everything))
            .withColumn("rising", F.sum("weight").over(everything) - F.sum("weight").over(so_far))
            .withColumn("full", F.sum("cap").over(so_far) + F.col("level") * F.col("rising") <= F.col("total"))
            .withColumn("left", F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(everything))
            .withColumn("open", F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything))
            .select("source", "source_size", "weight",
                    F.when(F.col("full"), F.col("cap")).otherwise(F.col("left") * F.col("weight") / F.col("open"))
                    .cast("double").alias("target")))


def _next_step(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` after each open source has taken what fits, in rank order, up to the first document that does not.

    ``state`` has for each source (``of``) the words still missing (``gap``),
    the rank ``after`` which it goes on, its ``usual`` document size, whether
    it is ``open``, and its ``steps``: each took the documents of up to
    ``limit`` words with ranks above ``after`` and up to ``upto``.
    """
    fits = (rows.join(state.where("open").select("of", "gap", "after"), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.col("rank") > F.col("after"))))
    # The range in which each source's words run out, and the words before it; the last range if they do not.
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (fits.groupBy("source", "range").agg(
        F.sum("size").alias("words"), F.max("rank").alias("top"), F.first("gap").alias("gap"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .withColumn("top", F.max("top").over(before)).where(F.col("before") <= F.col("gap")))
    ends = lookup(ranges.groupBy(F.col("source").alias("end_of")).agg(
        F.max(F.struct("range", "before", "top")).alias("end")), 64)
    in_order = Window.partitionBy("source").orderBy("rank", "id", "size")
    edge = (fits.join(ends, F.col("source").eqNullSafe(F.col("end_of")) & (F.col("range") == F.col("end.range")))
            .withColumn("taken", F.col("end.before") + F.sum("size").over(in_order) <= F.col("gap")))
    found = edge.groupBy(F.col("source").alias("found_of")).agg(
        F.greatest(F.first("end.top"), F.max(F.when(F.col("taken"), F.col("rank")))).alias("upto"),
        F.min(F.when(~F.col("taken"), F.col("rank"))).alias("next"),
        (F.first("end.before") + F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))).alias("words"))
    left = F.col("gap") - F.coalesce("words", F.lit(0))
    taken = F.struct("after", "upto", F.col("gap").alias("limit"))
    return (state.join(found, F.col("of").eqNullSafe(F.col("found_of")), "left")
            .select("of", "usual", left.alias("gap"), F.coalesce("next", "after").alias("after"),
                    (F.col("next").isNotNull() & (left >= F.col("usual"))).alias("open"),
                    F.when(F.col("upto").isNotNull(), F.array_append("steps", taken)).otherwise(F.col("steps"))
                    .alias("steps")))


def pareto_mix(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", size_col: str = "size",
               source_col: str = "source", preference_col: str | None = None, seed: int = 0) -> DataFrame:
    """``(id, source, size, source_size, target, copies)``: how often the mix takes each document.

    ``targets`` comes from :func:`source_targets`. ``preference_col`` holds
    positive numbers; a document with twice the preference has about twice the
    chance to be in its source's sample (null: 1). Once less than a document of mean size is
    missing, a source's sample is closed with the one document left that
    brings it closest to its target. Rows without an id or
    source take part like others; equal rows are taken equally often; rows of
    size 0 get whole copies only. Draws depend on ``seed``, id and size alone,
    so reruns agree. An empty table gives an empty result.
    """
    preference = F.coalesce(F.col(preference_col).cast("double"), F.lit(1.0)) if preference_col else F.lit(1.0)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(size_col)), 11) + 0.5) / 2.0**53
    goals = (targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                .otherwise(0.0))
             .withColumn("whole", F.floor("rate").cast("int"))
             .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
             .withColumn("chance", F.col("rate") - F.col("whole")))
    goals = lookup(goals.select(F.col("source").alias("of"), "source_size", "target", "whole", "missing", "chance"), 100)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(size_col).alias("size"),
                       draw.alias("draw"), preference.alias("preference"))
    usual = lookup(rows.where("size > 0").groupBy(F.col("source").alias("usual_of")).agg(
        F.avg("size").alias("usual"), F.avg("preference").alias("usual_preference")), 64)
    # Odds of the draw over odds of inclusion; the source's mean odds are the same for all its rows and only
    # spread the ranks over 0 to 1.
    own = F.least(F.lit(0.999999), F.greatest(F.lit(1e-12), F.col("chance") * F.col("preference")
                                              / F.coalesce("usual_preference", F.lit(1.0))))
    mean = F.least(F.lit(0.999999), F.greatest(F.lit(1e-12), F.col("chance")))
    odds = F.col("draw") / (1 - F.col("draw")) * (mean / (1 - mean)) / (own / (1 - own))
    rows = saved(rows.join(goals, F.col("source").eqNullSafe(F.col("of")))
                 .join(usual, F.col("source").eqNullSafe(F.col("usual_of")), "left")
                 .withColumn("rank", odds / (1 + odds))
                 .withColumn("range", F.least(F.floor(F.col("rank") * RANGES), F.lit(RANGES - 1)).cast("int"))
                 .select("id", "source", "size", "source_size", "target", "whole", "rank", "range"))
    state = lookup(usual.join(goals.select("of", F.col("missing").alias("gap")), F.col("of").eqNullSafe(F.col("usual_of")))
                   .select("of", "usual", "gap", F.lit(-1.0).alias("after"), (F.col("gap") > 0).alias("open"),
                           F.array().cast("array<struct<after: double, upto: double, limit: double>>").alias("steps")), 200)
    while not state.where("open").isEmpty():
        state = lookup(_next_step(rows, state), 200)
    step = F.exists("steps", lambda s: (F.col("rank") > s["after"]) & (F.col("rank") <= s["upto"])
                    & (F.col("size") <= s["limit"]))
    sampled = (rows.join(state.select("of", "gap", "steps"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
               .withColumn("sampled", (F.col("size") > 0) & F.coalesce(step, F.lit(False))))
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (sampled.where(~F.col("sampled") & (F.col("size") > 0) & (off < F.col("gap")))
               .groupBy("source").agg(F.min(F.struct(off.alias("off"), "rank", "id")).alias("closing")))
    closing = lookup(closing.withColumnRenamed("source", "of"), 64)
    closes = F.coalesce((F.col("rank") == F.col("closing.rank")) & F.col("id").eqNullSafe(F.col("closing.id")),
                        F.lit(False))
    return (sampled.join(closing, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                    (F.col("whole") + (F.col("sampled") | closes).cast("int")).alias("copies")))
