"""Predictive jobs: return risk of order lines and monthly demand per category.

Both train and score on Spark. The return model is a Spark ML pipeline (indexed categorical
features, an imputed and bucketed discount, gradient-boosted trees) fitted on lines ordered before
a cutoff and applied to lines on or after it; the trees capture interactions such as a high
discount on standard shipping that a linear model misses. The demand forecast is a robust level model: each
category's forecast is the median of its last twelve monthly totals before the horizon, which
ignores one-off spikes from very large orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import utc_month_start
from starforge.operators.dedupe import latest_copies
from starforge.sources.tables import materialize

RISK_CATEGORICAL = ["ship_mode", "segment", "region", "category", "sub_category", "discount_band"]
RISK_NUMERIC = ["discount", "quantity"]


def _risk_features(lines: DataFrame) -> DataFrame:
    d = F.col("discount")
    band = F.when(d.isNull(), "unknown").otherwise(F.format_number(F.round(d * 10) / 10, 1))
    out = lines.withColumn("discount_band", band)
    for c in RISK_CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("(null)")))
    for c in RISK_NUMERIC:
        out = out.withColumn(c, F.col(c).cast("double"))
    return out


def return_risk_scores(lines: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """p_return for every counted line ordered on or after ``cutoff``, learned from earlier lines.

    Training uses labeled lines (returned 'Yes' or 'No') ordered before the cutoff; the labels of
    scored lines are never read.
    """
    c = materialize(_risk_features(latest_copies(lines)))
    at = F.lit(dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=dt.timezone.utc))
    train = c.where((F.col("order_date") < at) & F.col("returned").isin("Yes", "No")).withColumn(
        "label", (F.col("returned") == "Yes").cast("double")
    )
    score = c.where(F.col("order_date") >= at)
    indexer = StringIndexer(inputCols=RISK_CATEGORICAL, outputCols=[f"{x}_ix" for x in RISK_CATEGORICAL], handleInvalid="keep").fit(train)
    bins = max(32, *(len(labels) + 1 for labels in indexer.labelsArray))  # trees need one for each category
    imputer = Imputer(inputCols=RISK_NUMERIC, outputCols=[f"{x}_imp" for x in RISK_NUMERIC], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{x}_ix" for x in RISK_CATEGORICAL] + [f"{x}_imp" for x in RISK_NUMERIC], outputCol="features"
    )
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=3, maxIter=30, maxBins=bins, seed=1)
    model = Pipeline(stages=[indexer, imputer, assembler, trees]).fit(train)
    scored = model.transform(score.drop("returned"))
    return scored.select("file_id", "row_id", vector_to_array("probability")[1].alias("p_return"))


def category_demand_forecast(
    lines: DataFrame, horizon_start: dt.date = dt.date(2026, 1, 1), horizon_end: dt.date = dt.date(2026, 10, 1),
    half_life: float = 6.0,
) -> DataFrame:
    """Forecast monthly units per category from horizon_start to horizon_end (month starts).

    Only lines ordered before horizon_start are read. A category's forecast is the mean of its
    monthly units over the whole history, in which a month counts half as much as one ``half_life``
    months later (months without sales count as 0).
    """
    start = F.lit(dt.datetime(horizon_start.year, horizon_start.month, 1, tzinfo=dt.timezone.utc))
    c = latest_copies(lines).where(F.col("order_date") < start).where(F.col("category").isNotNull())
    monthly = c.groupBy("category", utc_month_start("order_date").alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    age = F.months_between(F.lit(horizon_start), F.col("month"))
    weight = F.pow(F.lit(0.5), age / half_life)
    oldest = monthly.agg(F.max(age).alias("oldest"))
    # All months since the first sale weigh 0.5^(1/h) + ... + 0.5^(oldest/h), a geometric series.
    step = 0.5 ** (1 / half_life)
    total = F.lit(step) * (1 - F.pow(F.lit(step), F.col("oldest"))) / (1 - step)
    level = monthly.groupBy("category").agg(F.sum(F.col("units") * weight).alias("units")).join(F.broadcast(oldest)).select(
        "category", (F.col("units") / total).alias("level")
    )
    months = F.sequence(F.lit(horizon_start), F.lit(horizon_end), F.expr("interval 1 month"))
    return level.select(
        "category", F.explode(months).alias("month"), F.greatest(F.col("level"), F.lit(0.0)).cast("double").alias("forecast_units")
    )
