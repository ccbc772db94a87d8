"""Next-month forecast of each group's 5-day response rate.

A linear model over the group-month panel: for every (group, month) with a
known next observed value, the features are the group's last three observed
monthly means, their mean, the gaps in months between them, and the calendar
month. Features come from window functions partitioned by group (a group's
history is bounded by the calendar), training and scoring run in Spark ML,
so nothing leaves the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["lag0", "lag1", "lag2", "recent_mean", "gap1", "gap2", "month_sin", "month_cos"]


def panel_features(means: DataFrame, value: str = "ida_mensal_medio") -> DataFrame:
    """Per (group, month): features from the group's observed history and the
    next observed value (``target``, null for the group's last month)."""
    w = Window.partitionBy("grupo_economico").orderBy("mes")
    lag1 = F.lag(value, 1).over(w)
    lag2 = F.lag(value, 2).over(w)
    prev_mes = F.lag("mes", 1).over(w)
    prev2_mes = F.lag("mes", 2).over(w)
    month = F.month("mes").cast("double")
    angle = month * F.lit(2 * 3.141592653589793 / 12)
    out = means.select(
        "grupo_economico",
        "mes",
        F.col(value).alias("lag0"),
        F.coalesce(lag1, F.col(value)).alias("lag1"),
        F.coalesce(lag2, lag1, F.col(value)).alias("lag2"),
        F.coalesce(F.months_between("mes", prev_mes), F.lit(1.0)).alias("gap1"),
        F.coalesce(F.months_between(prev_mes, prev2_mes), F.lit(1.0)).alias("gap2"),
        F.sin(angle).alias("month_sin"),
        F.cos(angle).alias("month_cos"),
        F.lead(value, 1).over(w).alias("target"),
        F.lead("mes", 1).over(w).alias("target_mes"),
    )
    return out.withColumn("recent_mean", (F.col("lag0") + F.col("lag1") + F.col("lag2")) / 3)


@dataclass
class Forecaster:
    model: LinearRegressionModel
    assembler: VectorAssembler

    def predict(self, features: DataFrame) -> DataFrame:
        return self.model.transform(self.assembler.transform(features))


def fit(features: DataFrame) -> Forecaster:
    """Fit the linear model on rows with a known next value."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    train = assembler.transform(features.where(F.col("target").isNotNull()))
    model = LinearRegression(
        featuresCol="features", labelCol="target", regParam=0.01, elasticNetParam=0.0
    ).fit(train)
    return Forecaster(model, assembler)


def forecast_next_month(means: DataFrame) -> DataFrame:
    """Each group's forecast for the month after its last observed month.

    Returns ``grupo_economico, mes`` (last observed month), ``forecast_mes``
    and ``forecast``.
    """
    feats = panel_features(means)
    forecaster = fit(feats)
    last = feats.where(F.col("target_mes").isNull())
    scored = forecaster.predict(last)
    return scored.select(
        "grupo_economico",
        "mes",
        F.add_months("mes", 1).alias("forecast_mes"),
        F.col("prediction").alias("forecast"),
    )


def holdout_errors(means: DataFrame, split_mes: str) -> DataFrame:
    """Root mean squared error of the model and of the last-value baseline on
    targets after ``split_mes``, training only on targets up to it."""
    feats = panel_features(means).where(F.col("target").isNotNull())
    train = feats.where(F.col("target_mes") <= F.lit(split_mes).cast("date"))
    test = feats.where(F.col("target_mes") > F.lit(split_mes).cast("date"))
    scored = fit(train).predict(test)
    return scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("target")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("lag0") - F.col("target")) ** 2)).alias("last_value_rmse"),
        F.count(F.lit(1)).alias("rows"),
    )
