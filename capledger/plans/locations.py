"""Location jobs: exported map layers with drifting attribute names to one feature table.

Layers name the same attribute differently (``CIP__``, ``CIPNo``, ``CIPno``);
properties therefore stay in a case-sensitive map until the aliases are
resolved. Geometry stays GeoJSON text, projected to Web Mercator with
higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.functions.geo import (
    from_web_mercator,
    geometry_type,
    geometry_type_rank,
    is_valid_geometry,
    positions,
    to_web_mercator,
)
from capledger.functions.keys import PROJECT_NUMBER_PATTERN, composite_key
from capledger.functions.text import blank_to_null, squish
from capledger.operators.columns import with_stored
from capledger.operators.joins import join_many_to_one
from capledger.operators.quantiles import group_median
from capledger.sources.storage import computed_once

# Harmonised column -> property names that carry it, first non-empty wins.
ALIASES: dict[str, list[str]] = {
    "cip_number": ["CIP__", "CIPNo", "CIPno"],
    "project_title_map": ["Name", "Project_Ti", "Project_Title"],
    "location_map": ["Location"],
    "cip_year_id": ["Unique_Ide", "Unique_Identifier"],
    "new_request_flag": ["New_or_Exi", "New_or_Existing"],
    "general_funds": ["City_Gener", "General_Fu", "City_General_Funds"],
    "bond_funds": ["City_Bond_", "City_Bond_Funds"],
    "utility_funds": ["Utility_Fu", "Utility_Funds"],
    "county_grant_funds": ["County_Gra", "County_Grants"],
    "state_funds": ["State_Fund", "State_Funds"],
    "federal_funds": ["Federal_Fu", "Federal_Funds"],
}
FUND_COLUMNS = ["general_funds", "bond_funds", "utility_funds", "county_grant_funds", "state_funds", "federal_funds"]
YEAR_PROPERTY = "FY"
# The multi-year layer repeats the first single-year layer's year; its rows for that year are dropped.
MULTI_YEAR_LAYER = "FY14-21 Capital Improvement Projects"
MULTI_YEAR_OVERLAP = "2021"
# Request-flag spellings that mean a new request.
NEW_FLAG_SPELLINGS = ["new?", "new"]
# Layer-name prefixes that give the fiscal year when neither FY nor the id does.
LAYER_YEAR_PREFIXES = [("FY24", 2024), ("FY23", 2023)]

HARMONIZED_COLUMNS = ["feature_no", "layer_no", "layer_name", "cip_number", "project_title_map", "location_map",
                      "cip_year_id", "new_request_flag", "FY", *FUND_COLUMNS, "geom_type", "geometry"]
CLEAN_COLUMNS = ["feature_no", "cip_number", "fiscal_year", "project_title_map", "cip_year_id", "location_map",
                 "new_request_flag", "layer_name", "geom_type", "geometry"]


def distinct_features(features: DataFrame) -> DataFrame:
    """Features with repeated exports counted once (copies share their feature_no)."""
    return features.dropDuplicates(["feature_no"])


def _prop(name: str):
    return F.try_element_at(F.col("properties"), F.lit(name))


def locations_harmonized(features: DataFrame) -> DataFrame:
    """One feature table: aliases resolved, blanks nulled, geometry in Web Mercator, overlap dropped."""
    f = distinct_features(features).withColumns({
        "properties": F.transform_values("properties", lambda k, v: blank_to_null(squish(v))),
        "layer_name": blank_to_null(squish(F.col("layer_name"))),
    })
    cols = {name: F.coalesce(*[_prop(a) for a in aliases]) for name, aliases in ALIASES.items()}
    for c in FUND_COLUMNS:
        cols[c] = cols[c].try_cast("long")
    cols[YEAR_PROPERTY] = _prop(YEAR_PROPERTY)
    cols["geom_type"] = geometry_type(F.col("geometry"))
    cols["geometry"] = to_web_mercator(F.col("geometry"))
    f = f.withColumns(cols)
    overlap = F.col("layer_name").contains(MULTI_YEAR_LAYER) & (
        (F.col(YEAR_PROPERTY) == MULTI_YEAR_OVERLAP) | F.col(YEAR_PROPERTY).isNull())
    return f.where(~F.coalesce(overlap, F.lit(False))).select(*HARMONIZED_COLUMNS)


def locations_clean(harmonized: DataFrame, key_fixes: DataFrame, sort: bool = True,
                    keep_funds: bool = False) -> DataFrame:
    """Fiscal year and project-year id per feature, corrected project numbers, narrow columns.

    Corrections apply one hop per (fiscal_year, cip_number); the id keeps the
    number it was built from. With ``keep_funds`` each feature keeps its own
    six fund amounts.
    """
    flag = F.col("new_request_flag")
    id_tail = F.substring(F.col("cip_year_id"), -4, 4)
    year = (F.when(F.col("FY").isNotNull(), F.col("FY").try_cast("int"))
            .when(F.col("cip_year_id").isNotNull(), F.when(id_tail.rlike(r"^\d{4}$"), id_tail.try_cast("int"))))
    for prefix, y in LAYER_YEAR_PREFIXES:
        year = year.when(F.col("layer_name").startswith(prefix), F.lit(y))
    c = harmonized.withColumns({
        "new_request_flag": F.when(flag.isin(NEW_FLAG_SPELLINGS), F.lit("New")).otherwise(flag),
        "fiscal_year": year,
    }).withColumn("cip_year_id", F.coalesce(F.col("cip_year_id"),
                                            composite_key(F.col("cip_number"), F.col("fiscal_year"))))
    fixes = (key_fixes.where(F.col("cip_number_updated").isNotNull())
             .groupBy("fiscal_year", "cip_number").agg(F.min("cip_number_updated").alias("__updated")))
    c = c.join(fixes, on=["fiscal_year", "cip_number"], how="left") \
        .withColumn("cip_number", F.coalesce(F.col("__updated"), F.col("cip_number")))
    at = CLEAN_COLUMNS.index("layer_name")
    c = c.select(*CLEAN_COLUMNS[:at], *(FUND_COLUMNS if keep_funds else []), *CLEAN_COLUMNS[at:])
    if sort:
        c = c.orderBy(F.desc_nulls_last("fiscal_year"), F.asc_nulls_last("cip_number"),
                      F.desc_nulls_last(geometry_type_rank(F.col("geom_type"))), "feature_no")
    return c


def locations_with_budget(clean: DataFrame, enriched: DataFrame) -> DataFrame:
    """Each feature with its grid-era Total row for the same fiscal year and project (many-to-one)."""
    totals = enriched.where(F.col("amt_type") == "Total").select(
        "fiscal_year", "cip_number", "project_title", "bureau_name", "appropriated_amt", "agency_amt",
        "planning_amt", "bof_amt", "boe_amt", "budget_amt", "total_amt")
    j = join_many_to_one(clean.select("feature_no", "fiscal_year", "cip_number", "cip_year_id", "layer_name",
                                      "geom_type"), totals, ["fiscal_year", "cip_number"], "budget totals")
    return j.select("feature_no", "fiscal_year", "cip_number", "cip_year_id", "layer_name", "geom_type",
                    "project_title", "bureau_name", "appropriated_amt", "agency_amt", "planning_amt", "bof_amt",
                    "boe_amt", "budget_amt", "total_amt")


def locations_geojson(clean: DataFrame) -> DataFrame:
    """One GeoJSON Feature per cleaned location, geometry back in degrees, nulls written as JSON null."""
    props = F.to_json(F.struct(*[F.col(c) for c in CLEAN_COLUMNS if c != "geometry"]),
                      {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","geometry":'),
                       F.coalesce(from_web_mercator(F.col("geometry")), F.lit("null")),
                       F.lit(',"properties":'), props, F.lit("}"))
    return clean.select("feature_no", feature.alias("feature"))


def layer_schema_drift(features: DataFrame) -> DataFrame:
    """Per layer and property name: features carrying it, features filling it, and the column it feeds."""
    f = distinct_features(features)
    layer_size = f.groupBy("layer_no", "layer_name").agg(F.count(F.lit(1)).alias("n_features"))
    props = f.select("layer_no", "layer_name", F.explode("properties").alias("property", "value"))
    stats = props.groupBy("layer_no", "layer_name", "property").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(F.coalesce(squish(F.col("value")) != "", F.lit(False))).alias("n_filled"))
    feeds = None
    for col_name, aliases in ALIASES.items():
        cond = F.col("property").isin(aliases)
        feeds = F.when(cond, F.lit(col_name)) if feeds is None else feeds.when(cond, F.lit(col_name))
    feeds = feeds.when(F.col("property") == YEAR_PROPERTY, F.lit(YEAR_PROPERTY))
    out = stats.join(layer_size, on=["layer_no", "layer_name"], how="left")
    return out.select("layer_no", "layer_name", "property", "n_features", "n_present", "n_filled",
                      feeds.alias("feeds"))


def feature_counts_by_type(clean: DataFrame) -> DataFrame:
    """Features, distinct projects and new requests per fiscal year, layer and geometry type."""
    return clean.groupBy("fiscal_year", "layer_name", "geom_type").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_distinct("cip_number").alias("n_projects"),
        F.count_if(F.col("new_request_flag") == "New").alias("n_new"))


def _feature_bounds(clean: DataFrame) -> DataFrame:
    f = clean.where(F.col("cip_number").isNotNull() & F.col("fiscal_year").isNotNull())
    # A feature without a geometry has no positions either.
    f = with_stored(f, __pos=positions(F.col("geometry"))).where(F.size("__pos") > 0)
    xs = F.transform("__pos", lambda p: p[0])
    ys = F.transform("__pos", lambda p: p[1])
    return f.select("feature_no", "fiscal_year", "cip_number", "layer_name",
                    F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
                    F.size("__pos").alias("n_vertices"),
                    (F.aggregate(xs, F.lit(0.0), lambda a, b: a + b) / F.size("__pos")).alias("cx"),
                    (F.aggregate(ys, F.lit(0.0), lambda a, b: a + b) / F.size("__pos")).alias("cy"))


def project_extents(clean: DataFrame) -> DataFrame:
    """Bounding box in Web Mercator metres of each project-year's mapped features."""
    b = _feature_bounds(clean)
    return b.groupBy("fiscal_year", "cip_number").agg(
        F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
        F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"),
        F.count(F.lit(1)).alias("n_features"), F.sum("n_vertices").cast("long").alias("n_vertices"))


# Finest grid cell side in metres; level L cells are BASE_CELL_M * 2**L wide.
BASE_CELL_M = 64.0
MAX_LEVEL = 30


def co_located_projects(extents: DataFrame) -> DataFrame:
    """Pairs of different projects in one fiscal year whose extents intersect (touching counts).

    Candidate pairs come from a multi-level grid rather than from all pairs of
    a year: each box sits at the coarsest-needed level where it covers at most
    2x2 cells, and probes the cells it covers at its own and every coarser
    level that holds boxes of its year. Two intersecting boxes always meet in the cell of the coarser one's
    level that holds the lower-left corner of their intersection, which is
    where the pair is reported, so each pair is found exactly once.
    """
    size = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"), F.lit(BASE_CELL_M))
    boxes = extents.select("fiscal_year", "cip_number", "min_x", "min_y", "max_x", "max_y",
                           F.least(F.ceil(F.log2(size / F.lit(BASE_CELL_M))), F.lit(MAX_LEVEL)).cast("int")
                           .alias("level"))

    def cells(df, level_col):
        side = F.lit(BASE_CELL_M) * F.pow(F.lit(2.0), F.col(level_col))
        return (df.withColumn("cx", F.explode(F.sequence(F.floor(F.col("min_x") / side).cast("long"),
                                                         F.floor(F.col("max_x") / side).cast("long"))))
                .withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_y") / side).cast("long"),
                                                       F.floor(F.col("max_y") / side).cast("long")))))

    placed = cells(boxes.withColumnRenamed("level", "cell_level"), "cell_level").select(
        "fiscal_year", "cell_level", "cx", "cy", *[F.col(c).alias(f"b_{c}") for c in
                                                   ("cip_number", "min_x", "min_y", "max_x", "max_y")])
    in_use = boxes.groupBy("fiscal_year").agg(F.collect_set("level").alias("levels"))
    probes = boxes.join(in_use, "fiscal_year").withColumn(
        "cell_level", F.explode(F.filter("levels", lambda level: level >= F.col("level"))))
    probes = cells(probes, "cell_level").select(
        "fiscal_year", "cell_level", "cx", "cy", "level",
        *[F.col(c).alias(f"a_{c}") for c in ("cip_number", "min_x", "min_y", "max_x", "max_y")])
    j = probes.join(placed, on=["fiscal_year", "cell_level", "cx", "cy"])
    side = F.lit(BASE_CELL_M) * F.pow(F.lit(2.0), F.col("cell_level"))
    rx = F.greatest("a_min_x", "b_min_x")
    ry = F.greatest("a_min_y", "b_min_y")
    hit = ((F.col("a_min_x") <= F.col("b_max_x")) & (F.col("b_min_x") <= F.col("a_max_x"))
           & (F.col("a_min_y") <= F.col("b_max_y")) & (F.col("b_min_y") <= F.col("a_max_y"))
           & (F.col("a_cip_number") != F.col("b_cip_number"))
           & ((F.col("level") < F.col("cell_level")) | (F.col("a_cip_number") < F.col("b_cip_number")))
           & (F.floor(rx / side).cast("long") == F.col("cx")) & (F.floor(ry / side).cast("long") == F.col("cy")))
    j = j.where(hit)
    w = F.least("a_max_x", "b_max_x") - rx
    h = F.least("a_max_y", "b_max_y") - ry
    return j.select("fiscal_year",
                    F.least("a_cip_number", "b_cip_number").alias("cip_a"),
                    F.greatest("a_cip_number", "b_cip_number").alias("cip_b"),
                    (w * h).alias("overlap_area"))


def budget_by_map_square(clean: DataFrame, totals: DataFrame, side_m: float = 1000.0) -> DataFrame:
    """Adopted budget per map square, each project-year's budget shared evenly by its mapped features.

    ``totals`` has one row per (fiscal_year, cip_number) with its
    ``budget_amt``; project-years without one are left out. A feature lies
    where the centre of its bounding box lies.
    """
    key = ["fiscal_year", "cip_number"]
    b = _feature_bounds(clean).select(
        *key, F.floor((F.col("min_x") + F.col("max_x")) / 2 / side_m).cast("int").alias("square_x"),
        F.floor((F.col("min_y") + F.col("max_y")) / 2 / side_m).cast("int").alias("square_y"))
    # A project's features are counted per square first, so that a project with very many is no hot key.
    squares = computed_once(b.groupBy(*key, "square_x", "square_y").agg(F.count(F.lit(1)).alias("__here")))
    sizes = squares.groupBy(*key).agg(F.sum("__here").alias("__all"))
    shares = squares.join(sizes.join(totals.where(F.col("budget_amt").isNotNull()).select(*key, "budget_amt"), key), key)
    return shares.groupBy("fiscal_year", "square_x", "square_y").agg(
        F.sum("__here").alias("n_features"), F.count(F.lit(1)).alias("n_projects"),
        F.sum(F.col("budget_amt") * F.col("__here") / F.col("__all")).alias("budget_amt"))


def feature_location_outliers(clean: DataFrame, max_distance_m: float = 5000.0,
                              min_group: int = 3) -> DataFrame:
    """Features whose centre lies far from the median centre of their project-year."""
    b = computed_once(_feature_bounds(clean))
    key = ["fiscal_year", "cip_number"]
    sizes = b.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_group)
    axes = b.select(*key, F.explode(F.array(
        F.struct(F.lit("x").alias("axis"), F.col("cx").alias("c")),
        F.struct(F.lit("y").alias("axis"), F.col("cy").alias("c")))).alias("__a")).select(*key, "__a.*")
    med = group_median(axes, [*key, "axis"], "c", "m").groupBy(*key).agg(
        F.max(F.when(F.col("axis") == "x", F.col("m"))).alias("mx"),
        F.max(F.when(F.col("axis") == "y", F.col("m"))).alias("my"))
    centre = sizes.join(med, key)
    j = b.join(centre, key)
    dist = F.sqrt(F.pow(F.col("cx") - F.col("mx"), 2) + F.pow(F.col("cy") - F.col("my"), 2))
    return j.withColumn("distance_m", dist).where(F.col("distance_m") > max_distance_m) \
        .select("feature_no", "fiscal_year", "cip_number", "layer_name", "distance_m")


def feature_quality_check(harmonized: DataFrame) -> DataFrame:
    """Features with unusable geometry, missing or malformed project numbers, or inconsistent years."""
    h = harmonized
    tail = F.substring(F.col("cip_year_id"), -4, 4)
    checks = [
        ("no_geometry", ~is_valid_geometry(F.col("geometry")), F.lit(None).cast("string")),
        ("no_project", F.col("cip_number").isNull(), F.lit(None).cast("string")),
        ("bad_project", F.col("cip_number").isNotNull() & ~F.col("cip_number").rlike(
            "^" + PROJECT_NUMBER_PATTERN + "$"), F.col("cip_number")),
        ("id_year_mismatch", F.col("FY").isNotNull() & F.col("cip_year_id").isNotNull() & (tail != F.col("FY")),
         F.col("cip_year_id")),
        ("bad_id", F.col("cip_year_id").isNotNull() & ~F.col("cip_year_id").rlike(r"\d{4}$"), F.col("cip_year_id")),
    ]
    arr = F.array(*[F.struct(F.lit(name).alias("problem"), F.coalesce(cond, F.lit(False)).alias("hit"),
                             detail.alias("detail")) for name, cond, detail in checks])
    long = h.select("feature_no", "layer_name", F.explode(arr).alias("__c"))
    return long.where(F.col("__c.hit")).select("feature_no", "layer_name", "__c.problem", "__c.detail")


# DataSketches HLL precision: 2**16 buckets give about 0.4% relative error, and the
# sketch counts exactly while a group holds only a few hundred distinct values.
HLL_LG_K = 16


def approx_distinct_projects(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct projects per layer and fiscal year, with the exact feature count.

    Each group keeps a mergeable HLL sketch, so partial sketches combine
    before the shuffle and the result can be rolled up further without
    re-reading features.
    """
    f = clean.where(F.col("cip_number").isNotNull())
    return f.groupBy("layer_name", "fiscal_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cip_number", lg_k)).alias("approx_projects"),
        F.count(F.lit(1)).alias("n_features"))


def feature_review_sample(features: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of features per layer for manual review.

    A feature is drawn when a hash of (seed, feature_no) falls below
    ``fraction``, so the draw depends on nothing but the seed and the
    feature, whatever the partitioning. A layer with no drawn feature
    contributes its smallest feature_no, so every layer is reviewed.
    """
    f = features.select("feature_no", "layer_no", "layer_name").dropDuplicates(["feature_no"])
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("feature_no")), 11) / F.lit(float(2 ** 53))
    f = f.withColumn("__drawn", u < F.lit(fraction))
    per_layer = f.groupBy("layer_no").agg(F.max("__drawn").alias("__any"),
                                          F.min_by(F.struct("feature_no", "layer_name"), F.col("feature_no")).alias("__min"))
    fallback = per_layer.where(~F.col("__any")).select(
        F.col("__min.feature_no").alias("feature_no"), "layer_no", F.col("__min.layer_name").alias("layer_name"))
    return f.where("__drawn").select("feature_no", "layer_no", "layer_name").unionByName(fallback)
