"""Link structure in the hand-kept keys and the contract codes.

* :func:`key_remap_chains` resolves project-number corrections that point at
  numbers which are themselves corrected in the same fiscal year.
* :func:`contract_project_groups` groups projects that share contract codes,
  directly or through other projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.operators.graph import connected_components, resolve_chains


def key_remap_chains(key_fixes: DataFrame) -> DataFrame:
    """Each corrected number's final replacement within its fiscal year, with ambiguity and cycle flags."""
    edges = key_fixes.where(F.col("cip_number_updated").isNotNull()).select(
        "fiscal_year", "cip_number", "cip_number_updated")
    r = resolve_chains(edges, ["fiscal_year"], "cip_number", "cip_number_updated")
    return r.select("fiscal_year", "cip_number", F.col("final").alias("final_number"), "hops", "ambiguous", "cyclic")


def contract_project_groups(contract_ids: DataFrame) -> DataFrame:
    """Connected groups of projects linked by a shared contract code in any year.

    The graph is bipartite (project - code); its components are found with
    :func:`connected_components`, and each group is named by its smallest
    project number.
    """
    codes = (contract_ids.select("cip_number", F.explode("contract_ids").alias("code"))
             .where(F.col("cip_number").isNotNull()).distinct())
    edges = codes.select(F.concat(F.lit("P\u0000"), "cip_number").alias("src"),
                         F.concat(F.lit("C\u0000"), "code").alias("dst"))
    comp = connected_components(edges)
    projects = (comp.where(F.col("node").startswith("P\u0000"))
                .select(F.substring("node", 3, 1 << 20).alias("cip_number"), "component"))
    groups = projects.groupBy("component").agg(F.min("cip_number").alias("group_id"),
                                               F.count(F.lit(1)).alias("group_size"))
    n_codes = codes.groupBy("cip_number").agg(F.count(F.lit(1)).alias("n_codes"))
    return (projects.join(groups, "component").join(n_codes, "cip_number")
            .select("cip_number", "group_id", "group_size", "n_codes"))
