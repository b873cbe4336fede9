"""Product weight imputation: learn weight from size and category instead of filling zero.

Model: ``log(weight) = a[category] + b * log(length * height * width)``. The shared slope
``b`` is the pooled within-category least-squares slope and each category's intercept is
the median residual of its training products (robust to the far-off weights the catalogue
holds); a product without dimensions gets its category's median weight. Fitting is a few
grouped aggregations, so it scales with the number of categories, not products. Products
whose id ends in hex digit 0, 1 or 2 are held out to report the error of the model and of
the category-median baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.operators.dedup import dedup_first

HOLDOUT_DIGITS = ("0", "1", "2")
MEDIAN_ACCURACY = 100_000


def _features(first: DataFrame) -> DataFrame:
    dims = [F.col(c) for c in ("product_length_cm", "product_height_cm", "product_width_cm")]
    positive = dims[0].isNotNull() & (dims[0] > 0) & (dims[1] > 0) & (dims[2] > 0)
    return first.select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit("")).alias("_cat"),
        F.col("product_weight_g").alias("_w"),
        F.when(positive, F.log(dims[0] * dims[1] * dims[2])).alias("_x"),
        F.lower(F.substring("product_id", -1, 1)).isin(*HOLDOUT_DIGITS).alias("_holdout"),
    )


def _median(c: str) -> F.Column:
    return F.percentile_approx(c, 0.5, MEDIAN_ACCURACY)


def fit_weight_model(train: DataFrame) -> dict[str, DataFrame | float]:
    """Slope, per-category intercepts and per-category median weights from training rows."""
    t = train.withColumn("_y", F.log("_w"))
    with_x = t.where(F.col("_x").isNotNull())
    means = with_x.groupBy("_cat").agg(F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"))
    pooled = (
        with_x.join(means, "_cat")
        .agg(
            F.sum((F.col("_x") - F.col("_mx")) * (F.col("_y") - F.col("_my"))).alias("sxy"),
            F.sum((F.col("_x") - F.col("_mx")) ** 2).alias("sxx"),
        )
        .collect()[0]
    )
    slope = float(pooled["sxy"] / pooled["sxx"]) if pooled["sxx"] else 0.0
    resid = with_x.withColumn("_r", F.col("_y") - F.lit(slope) * F.col("_x"))
    intercepts = resid.groupBy("_cat").agg(_median("_r").alias("_a"))
    overall_intercept = resid.agg(_median("_r")).collect()[0][0]
    medians = t.groupBy("_cat").agg(_median("_w").alias("_cat_median"))
    overall_median = t.agg(_median("_w")).collect()[0][0]
    return {
        "slope": slope,
        "intercepts": intercepts,
        "overall_intercept": float(overall_intercept if overall_intercept is not None else 0.0),
        "medians": medians,
        "overall_median": float(overall_median if overall_median is not None else 1.0),
    }


def predict_weight(df: DataFrame, model: dict) -> DataFrame:
    """Add ``_pred`` (model) and ``_base`` (category median) to feature rows."""
    a = F.coalesce(F.col("_a"), F.lit(model["overall_intercept"]))
    # Products without a category are compared with the median of all.
    own = F.when(F.col("_cat") != "", F.col("_cat_median"))
    base = F.coalesce(own, F.lit(model["overall_median"]))
    pred = F.when(F.col("_x").isNotNull(), F.exp(a + F.lit(model["slope"]) * F.col("_x"))).otherwise(base)
    # One row per category: adaptive execution broadcasts these tables when they are small.
    return (
        df.join(model["intercepts"], "_cat", "left")
        .join(model["medians"], "_cat", "left")
        .withColumn("_pred", pred)
        .withColumn("_base", base)
    )


def holdout_errors(scored: DataFrame) -> DataFrame:
    """Median relative error of the model and of the baseline on held-out products."""
    def rel(c: str) -> F.Column:
        return F.abs(F.col(c) - F.col("_w")) / F.col("_w")

    return scored.agg(
        F.count(F.lit(1)).alias("holdout_products"),
        F.percentile_approx(rel("_pred"), 0.5, MEDIAN_ACCURACY).alias("model_median_rel_error"),
        F.percentile_approx(rel("_base"), 0.5, MEDIAN_ACCURACY).alias("baseline_median_rel_error"),
    )


def impute_weights(staged_products: DataFrame, metrics_path: str) -> DataFrame:
    """Predicted weight for every product whose first row lacks a weight; writes hold-out errors."""
    feats = _features(dedup_first(staged_products, ["product_id"]))
    labelled = feats.where(F.col("_w") > 0)
    model = fit_weight_model(labelled.where(~F.col("_holdout")))
    holdout_errors(predict_weight(labelled.where("_holdout"), model)).write.mode("overwrite").parquet(
        metrics_path
    )
    missing = feats.where(F.col("_w").isNull())
    return predict_weight(missing, model).select(
        "product_id", F.col("_pred").cast("double").alias("predicted_weight_g")
    )


def impute_product_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weights predicted for products whose first catalogue row has none."""
    from tidyload.plans.jobs import daily_run

    etl = daily_run(spark, source_dir, "impute", staging="view")
    return impute_weights(etl.staged("src_products"), f"{etl.workspace}/metrics/weight_model")
