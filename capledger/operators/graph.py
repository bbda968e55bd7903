"""Iterative graph jobs written as rounds of joins.

Both jobs run a loop on the driver that launches one distributed join per
round and stops when a count says nothing changed, the usual shape of
iterative graph algorithms on Spark. The input and every round's table are
checkpointed to the session's shared checkpoint folder, so the upstream
plan runs once, the plan and the recovery lineage stay short, and an
executor lost mid-round only recomputes that round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.sources.storage import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's table in the shared checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph: ``(node, component)``.

    ``component`` is the smallest node of the component. Labels spread with
    alternating "large star" and "small star" rounds, which converge in a
    logarithmic number of rounds on long chains instead of one round per hop;
    the loop ends when a round leaves the edges as they were. A node's
    smallest neighbour is saved before it is joined back, so that both sides
    of the join are plain shuffles and adaptive execution can split the
    edges of a hub over many tasks.
    """
    raw = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
               .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    nodes = raw.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Undirected, no self loops, each pair once: a > b after orientation.
    e = _cut(raw.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where(F.col("a") != F.col("b")).distinct())
    state = _fingerprint(e)
    while state[0]:
        # Large star: connect every larger neighbour of a node to the node's smallest neighbour (itself included).
        both = e.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("e")).select("e.*")
        m = _cut(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        large = _cut(both.join(m, "a").where(F.col("b") > F.col("a"))
                     .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Small star: connect every node and its smaller neighbours to the smallest of them.
        m = _cut(large.groupBy("a").agg(F.min("b").alias("m")))
        e = _cut(large.join(m, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(m.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, _fingerprint(e)
        if state == before:
            break
    labels = e.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and two sums over their hashes: equal only for equal edge sets."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(20,0)")),
                           F.sum(F.xxhash64("b", "a", F.lit(1)).cast("decimal(20,0)"))).first())


def resolve_chains(edges: DataFrame, group: Sequence[str], src: str, dst: str) -> DataFrame:
    """Follow ``src -> dst`` edges within each group to the end of the chain.

    Returns one row per edge source: ``final`` (the number with no outgoing
    edge), ``hops`` (edges followed), ``ambiguous`` (some number on the way
    has several different outgoing edges) and ``cyclic`` (the chain comes
    back to a number already visited). ``final`` and ``hops`` are null when
    either flag is set.

    Pointer jumping: each round every unresolved number jumps to where its
    current target points, doubling the distance covered, so a chain of
    length L resolves in about log2(L) rounds. A number still unresolved
    after its jumps have covered more steps than there are numbers in its
    group sits on or leads into a cycle.
    """
    group = list(group)
    e = _cut(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(*group, src, dst).distinct())
    out = e.groupBy(*group, src).agg(F.count(F.lit(1)).alias("__deg"), F.min(dst).alias("__next"))
    # status: P pending, F final, A ambiguous.
    state = out.select(*group, F.col(src).alias("node"),
                       F.when(F.col("__deg") > 1, F.lit(None)).otherwise(F.col("__next")).alias("ptr"),
                       F.when(F.col("__deg") > 1, F.lit(None)).otherwise(F.lit(1)).alias("hops"),
                       F.when(F.col("__deg") > 1, F.lit("A")).otherwise(F.lit("P")).alias("status"))
    ends = (e.select(*group, F.col(dst).alias("node")).distinct()
            .join(out.select(*group, F.col(src).alias("node")), [*group, "node"], "left_anti")
            .select(*group, "node", F.col("node").alias("ptr"), F.lit(0).alias("hops"), F.lit("F").alias("status")))
    state = _cut(state.unionByName(ends))
    sizes = state.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    while True:
        t = state.select(*group, F.col("node").alias("ptr"), F.col("ptr").alias("t_ptr"),
                         F.col("hops").alias("t_hops"), F.col("status").alias("t_status"))
        j = state.join(t, [*group, "ptr"], "left")
        pending = F.col("status") == "P"
        state = j.select(
            *group, "node",
            F.when(pending & (F.col("t_status") == "A"), F.lit(None))
             .when(pending, F.col("t_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(pending & (F.col("t_status") == "A"), F.lit(None))
             .when(pending, F.col("hops") + F.col("t_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(pending, F.col("t_status")).otherwise(F.col("status")).alias("status"))
        state = _cut(state)
        still = state.where(F.col("status") == "P").join(sizes, group).where(F.col("hops") <= F.col("__n"))
        if still.limit(1).count() == 0:
            break
    result = state.join(out.select(*group, F.col(src).alias("node")), [*group, "node"], "left_semi")
    final = F.col("status") == "F"
    return result.select(
        *group, F.col("node").alias(src),
        F.when(final, F.col("ptr")).alias("final"),
        F.when(final, F.col("hops")).cast("int").alias("hops"),
        (F.col("status") == "A").alias("ambiguous"),
        (F.col("status") == "P").alias("cyclic"))
