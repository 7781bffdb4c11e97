"""Learned and statistical scores built with Spark ML and aggregations.

* ``default_propensity`` - logistic regression (Spark ML) that predicts from
  application fields whether an approved loan goes more than 30 days past
  due, trained on some ids and scoring held-out ones.
* ``anomaly_scores`` - robust z-scores of each application against the
  medians of its installation type, for entry errors no rule names.
* ``installer_segments`` - k-means (Spark ML) over installer profiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.columns import VALID_INSTALLATION_TYPES, nan_to_null, risk_category
from loanflow.operators.components import staged
from loanflow.session import work_dir

# Application fields that feed the default model: the credit score (missing
# values imputed, with an indicator) and the loan-to-income ratio. Amount,
# income, size, term and type were tried and added only noise on held-out ids.
PROPENSITY_FEATURES = ("credit_score", "loan_to_income")


def propensity_examples(apps: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per approved application id that has servicing updates.

    ``label`` is 1 when any update of the id is more than 30 days past due.
    Features come from the id's last delivered application row.
    """
    approved_ids = (apps.filter(F.col("application_id").isNotNull())
                    .groupBy("application_id")
                    .agg(F.max(F.col("status") == F.lit("approved")).alias("_ever_approved"),
                         F.max_by(F.struct(*[F.col(c) for c in (
                             "credit_score", "loan_amount_eur", "annual_income_eur", "system_size_kwp",
                             "loan_term_months", "installation_type")]), F.col("row_seq")).alias("_last"))
                    .filter(F.col("_ever_approved")))
    labels = (updates.filter(F.col("application_id").isNotNull())
              .groupBy("application_id")
              .agg(F.max(F.coalesce(nan_to_null(F.col("days_past_due")) > 30, F.lit(False)))
                   .cast("int").alias("label")))
    joined = approved_ids.join(labels, "application_id")
    amount = nan_to_null(F.col("_last.loan_amount_eur"))
    income = nan_to_null(F.col("_last.annual_income_eur"))
    cols = {
        "credit_score": nan_to_null(F.col("_last.credit_score")),
        "log_amount": F.when(amount > 0, F.log1p(amount)),
        "log_income": F.when(income > 0, F.log1p(income)),
        "loan_to_income": F.when((income > 0) & amount.isNotNull(), amount / income),
        "system_size_kwp": nan_to_null(F.col("_last.system_size_kwp")),
        "loan_term_months": F.col("_last.loan_term_months").cast("double"),
    }
    type_flags = {f"is_{t}": (F.col("_last.installation_type") == t).cast("double")
                  for t in VALID_INSTALLATION_TYPES}
    return joined.select("application_id", "label",
                         *[c.cast("double").alias(n) for n, c in cols.items()],
                         *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in type_flags.items()],
                         cols["credit_score"].isNull().cast("double").alias("score_missing"))


def default_propensity(apps: DataFrame, updates: DataFrame,
                       holdout_digits: Sequence[str] = ("0", "1"), seed: int = 7) -> DataFrame:
    """Train on ids whose last digit is not in ``holdout_digits``; score the rest.

    Returns application_id, label and score (probability of the positive class).
    """
    examples = propensity_examples(apps, updates)
    held = F.regexp_extract("application_id", "([0-9])[^0-9]*$", 1).isin(*holdout_digits)
    train = examples.filter(~held)
    test = examples.filter(held)
    numeric = list(PROPENSITY_FEATURES)
    imputed = [f"{c}_filled" for c in numeric]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed + ["score_missing"], outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    return (model.transform(test)
            .select("application_id", F.col("label").cast("int").alias("label"),
                    vector_to_array("probability")[1].alias("score")))


# Fields compared within an installation type by the anomaly score.
ANOMALY_FEATURES = ("log_amount", "log_income", "system_size_kwp", "amount_per_kwp", "credit_score")


def anomaly_scores(apps: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per application row: the largest robust z-score of its fields within its type.

    For each installation type the median and the median absolute deviation
    (MAD) of every field come from ``percentile_approx`` (partial aggregation,
    so a dominant type is no bottleneck). The score of a row is the largest
    |x - median| / (1.4826 x MAD) over its non-null fields; ``top_feature``
    names the field that gave it. Null when no field can be scored.
    """
    amount = nan_to_null(F.col("loan_amount_eur"))
    income = nan_to_null(F.col("annual_income_eur"))
    size = nan_to_null(F.col("system_size_kwp"))
    feats = apps.select(
        "row_seq", "application_id", "installation_type",
        F.when(amount > 0, F.log1p(amount)).alias("log_amount"),
        F.when(income > 0, F.log1p(income)).alias("log_income"),
        size.alias("system_size_kwp"),
        F.when((size > 0) & amount.isNotNull(), amount / size).alias("amount_per_kwp"),
        nan_to_null(F.col("credit_score")).alias("credit_score"))
    medians = feats.groupBy("installation_type").agg(
        *[F.percentile_approx(f, 0.5, accuracy).alias(f"{f}_med") for f in ANOMALY_FEATURES])
    with_med = feats.join(medians, feats["installation_type"].eqNullSafe(medians["installation_type"]), "left") \
        .drop(medians["installation_type"])
    mads = with_med.groupBy("installation_type").agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.col(f"{f}_med")), 0.5, accuracy).alias(f"{f}_mad")
          for f in ANOMALY_FEATURES])
    scored = with_med.join(mads, with_med["installation_type"].eqNullSafe(mads["installation_type"]), "left") \
        .drop(mads["installation_type"])
    zs = [F.struct(
        F.when(F.col(f"{f}_mad") > 0,
               F.abs(F.col(f) - F.col(f"{f}_med")) / (F.lit(1.4826) * F.col(f"{f}_mad"))).alias("z"),
        F.lit(f).alias("feature")) for f in ANOMALY_FEATURES]
    best = F.array_max(F.filter(F.array(*zs), lambda s: s["z"].isNotNull()))
    return scored.select("row_seq", "application_id", "installation_type",
                         best["z"].alias("anomaly_score"), best["feature"].alias("top_feature"),
                         risk_category("credit_score").alias("risk_category"))


# Installer profile fields used for segmentation.
SEGMENT_FEATURES = ("log_applications", "approval_rate", "flagged_share", "log_funded", "delinquency_rate")


def installer_segments(scorecard: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster installer profiles (one row each) into ``k`` segments with k-means."""
    prof = scorecard.select(
        "installer_partner_id", "applications", "loans",
        F.log1p(F.col("applications").cast("double")).alias("log_applications"),
        F.coalesce(F.col("approval_rate"), F.lit(0.0)).alias("approval_rate"),
        F.coalesce(F.col("flagged_share"), F.lit(0.0)).alias("flagged_share"),
        F.log1p(F.greatest(F.coalesce(F.col("funded_amount"), F.lit(0.0)), F.lit(0.0))).alias("log_funded"),
        F.coalesce(F.col("delinquency_rate"), F.lit(0.0)).alias("delinquency_rate"))
    # Fitting reads the profiles several times, and each reading would compute the scorecard again.
    prof = staged(prof, work_dir(prof.sparkSession, "installer-segments"), "profiles")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(prof)
    return model.transform(prof).select(
        "installer_partner_id", F.col("segment").cast("int").alias("segment"), "applications", "loans",
        *[F.col(f) for f in SEGMENT_FEATURES if f not in ("log_applications",)])
