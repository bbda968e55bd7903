"""Learned estimates over the grid-era tables, trained and applied with Spark aggregates.

* :func:`bureau_from_project_text` predicts the bureau of projects whose
  program code has no bureau from the words of their titles and
  descriptions, with a multinomial naive Bayes model. Training is a word
  count per (bureau, word); scoring is a join of a project's words with
  those counts, so both scale with the text and never gather a project's
  words or a bureau's vocabulary in one place.
* :func:`next_year_budget_forecast` extends each active project's adopted
  budget one year ahead with a least-squares trend over its request years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.plans.budget_reports import first_totals

# Words are runs of letters, lower-cased; shorter runs carry little signal.
WORD_PATTERN = r"(?U)\p{L}{3,}"


def project_words(py: DataFrame) -> DataFrame:
    """(cip_number, word, n) from the case-folded titles and descriptions of a project's years."""
    text = F.lower(F.concat_ws(" ", F.col("project_title"), F.col("project_desc")))
    words = py.select("cip_number", F.explode(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)).alias("word"))
    return words.groupBy("cip_number", "word").agg(F.count(F.lit(1)).alias("n"))


def labelled_projects(enriched: DataFrame) -> DataFrame:
    """Project-years with a known bureau: the training examples."""
    return first_totals(enriched).where(F.col("bureau_name").isNotNull())


def train_bureau_model(labelled: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes tables: per-bureau word log-weights and per-bureau base terms.

    ``weights``: (word, bureau_name, w) with w = log(count + alpha) for every
    word seen with a bureau. ``bureaus``: (bureau_name, log_prior, log_norm)
    where log_norm = log(words of the bureau + alpha * vocabulary size).
    A project's score for a bureau is log_prior + sum(n * w) - N * log_norm,
    where unseen words contribute log(alpha).
    """
    py = labelled.select("cip_number", "bureau_name", "project_title", "project_desc")
    words = project_words(py).join(py.select("cip_number", "bureau_name").distinct(), "cip_number")
    counts = words.groupBy("word", "bureau_name").agg(F.sum("n").alias("c"))
    vocab = counts.select(F.count_distinct("word")).scalar()
    totals = counts.groupBy("bureau_name").agg(F.sum("c").alias("__words"))
    projects = py.select("cip_number", "bureau_name").distinct()
    n_projects = projects.select(F.count(F.lit(1))).scalar()
    priors = projects.groupBy("bureau_name").agg(F.count(F.lit(1)).alias("__n"))
    bureaus = priors.join(totals, "bureau_name", "left").select(
        "bureau_name", F.log(F.col("__n") / n_projects).alias("log_prior"),
        F.log(F.coalesce(F.col("__words"), F.lit(0)) + F.lit(alpha) * vocab).alias("log_norm"))
    weights = counts.select("word", "bureau_name", (F.log(F.col("c") + F.lit(alpha)) - F.log(F.lit(alpha))).alias("w"))
    return weights, bureaus


def predict_bureau(weights: DataFrame, bureaus: DataFrame, py: DataFrame, alpha: float = 1.0) -> DataFrame:
    """(cip_number, predicted_bureau, confidence) for the projects of ``py``.

    Word evidence comes from a join of the projects' words with the weights,
    summed per (project, bureau). Bureaus sharing no word with a project
    still compete on their base term, so the short list of known bureaus
    (one row per city agency in the crosswalk) is read once as a scalar
    subquery and every project is scored against it with array functions;
    confidence is the softmax of the scores.
    """
    words = project_words(py.select("cip_number", "project_title", "project_desc"))
    n_words = words.groupBy("cip_number").agg(F.sum("n").alias("__N"))
    shared = words.join(weights, "word").groupBy("cip_number", "bureau_name").agg(
        F.sum(F.col("n") * F.col("w")).alias("__s"))
    evidence = shared.groupBy("cip_number").agg(
        F.map_from_entries(F.collect_list(F.struct("bureau_name", "__s"))).alias("__ev"))
    known = bureaus.select(F.array_sort(F.collect_list(F.struct("bureau_name", "log_prior", "log_norm")))).scalar()
    p = (py.select("cip_number").distinct().join(n_words, "cip_number", "left")
         .join(evidence, "cip_number", "left")
         .withColumns({"__N": F.coalesce(F.col("__N"), F.lit(0)), "__known": known}))
    log_alpha = F.log(F.lit(alpha))
    scores = F.transform("__known", lambda b: F.struct(
        b["bureau_name"].alias("bureau_name"),
        (b["log_prior"] + F.coalesce(F.try_element_at(F.col("__ev"), b["bureau_name"]), F.lit(0.0))
         + F.col("__N") * (log_alpha - b["log_norm"])).alias("score")))
    p = p.withColumn("__scores", scores)
    top = F.array_max(F.transform("__scores", lambda s: s["score"]))
    p = p.withColumn("__top", top)
    denom = F.aggregate(F.col("__scores"), F.lit(0.0), lambda acc, s: acc + F.exp(s["score"] - F.col("__top")))
    best = F.filter("__scores", lambda s: s["score"] == F.col("__top"))[0]
    return p.select("cip_number", best["bureau_name"].alias("predicted_bureau"),
                    (F.lit(1.0) / denom).alias("confidence"))


def bureau_from_project_text(enriched: DataFrame) -> DataFrame:
    """Predicted bureau for every project whose rows all lack a bureau name."""
    py = first_totals(enriched)
    unknown = py.groupBy("cip_number").agg(F.max(F.col("bureau_name").isNotNull().cast("int")).alias("__known")) \
        .where(F.col("__known") == 0).select("cip_number")
    targets = py.join(unknown, "cip_number", "left_semi")
    weights, bureaus = train_bureau_model(labelled_projects(enriched))
    return predict_bureau(weights, bureaus, targets)


def holdout_accuracy(enriched: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Accuracy on held-out projects (all years of a project on one side) and the majority-class share."""
    labelled = labelled_projects(enriched)
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("cip_number")), 11) / F.lit(float(2 ** 53))
    labelled = labelled.withColumn("__test", u < F.lit(test_share))
    train, test = labelled.where(~F.col("__test")), labelled.where(F.col("__test"))
    weights, bureaus = train_bureau_model(train)
    pred = predict_bureau(weights, bureaus, test)
    truth = test.groupBy("cip_number").agg(F.max_by("bureau_name", "fiscal_year").alias("bureau_name"))
    j = truth.join(pred, "cip_number")
    majority = train.groupBy("bureau_name").count().select(F.max("count")).scalar() / train.select(
        F.count(F.lit(1))).scalar()
    return j.agg(F.avg((F.col("predicted_bureau") == F.col("bureau_name")).cast("double")).alias("accuracy"),
                 F.count(F.lit(1)).alias("n_test")).withColumn("majority_share", majority)


def next_year_budget_forecast(all_years: DataFrame) -> DataFrame:
    """Next fiscal year's adopted budget for every project requested in the latest year, in dollars.

    The forecast is the least-squares straight line through the project's
    known amounts, read at the next year. Years without a request or with a
    null amount are left out; 0 is a known amount. One known amount repeats,
    none gives null, and anything below a cent becomes 0.
    """
    py = first_totals(all_years).select("cip_number", "fiscal_year", "budget_amt")
    py = py.withColumn("__latest", py.select(F.max("fiscal_year")).scalar())
    # Years count back from the forecast year, so the line's intercept is the forecast.
    y, x = F.col("budget_amt").cast("double"), (F.col("fiscal_year") - F.col("__latest") - 1).cast("double")
    known_year = F.when(F.col("budget_amt").isNotNull(), F.col("fiscal_year"))
    agg = py.withColumns({"__y": y, "__x": x}).groupBy("cip_number").agg(
        F.max("fiscal_year").alias("__last"), F.first("__latest").alias("__latest"),
        F.count("budget_amt").cast("int").alias("n_years"),
        F.max_by("budget_amt", known_year).alias("last_budget_amt"),
        F.regr_intercept("__y", "__x").alias("__trend"))
    forecast = F.when(F.col("n_years") >= 2, F.col("__trend")).otherwise(F.col("last_budget_amt").cast("double"))
    return agg.where(F.col("__last") == F.col("__latest")).select(
        "cip_number", (F.col("__latest") + 1).alias("forecast_year"), "n_years", "last_budget_amt",
        F.when(forecast < 0.01, F.lit(0.0)).otherwise(forecast).alias("forecast_amt"))
