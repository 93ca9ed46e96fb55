"""Fitting and evaluating regression models with Spark MLlib.

Training and scoring are distributed: features are assembled by DataFrame
expressions, the estimators aggregate over partitions, and evaluation is a
grouped aggregate of prediction errors.  Nothing is collected but the
fitted coefficients and a handful of metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def regression_pipeline(categorical: Sequence[str], numeric: Sequence[str], label: str,
                        kind: str = "linear") -> Pipeline:
    """One-hot encoded categorical ids plus numeric features into a linear
    model (default) or gradient-boosted trees.  Unseen categories at scoring
    time fall into an extra 'other' slot.

    The linear model is solved from the normal equations: one distributed
    pass sums the feature cross-products (a few hundred features), and only
    that small matrix is solved on the driver.
    """
    encoded = [f"{c}_vec" for c in categorical]
    stages = [OneHotEncoder(inputCols=list(categorical), outputCols=encoded, handleInvalid="keep")]
    stages.append(VectorAssembler(inputCols=encoded + list(numeric), outputCol="features",
                                  handleInvalid="error"))
    if kind == "gbt":
        stages.append(GBTRegressor(featuresCol="features", labelCol=label, maxDepth=5, maxIter=30, seed=7))
    else:
        stages.append(LinearRegression(featuresCol="features", labelCol=label, regParam=0.01,
                                       elasticNetParam=0.0, solver="normal"))
    return Pipeline(stages=stages)


def regression_metrics(scored: DataFrame, label: str, baseline: float,
                       prediction: str = "prediction") -> DataFrame:
    """Rows, RMSE, MAE and R² of predictions, with the RMSE of always
    predicting ``baseline`` (the training mean) for comparison."""
    err = F.col(prediction) - F.col(label)
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg((F.col(label) - F.lit(baseline)) ** 2)).alias("baseline_rmse"),
        F.var_pop(label).alias("_var"))
    return stats.select("rows", "rmse", "mae",
                        (F.lit(1.0) - (F.col("rmse") ** 2) / F.col("_var")).alias("r2"),
                        "baseline_rmse")


def fit_and_evaluate(data: DataFrame, pipeline: Pipeline, label: str, model_name: str,
                     test_fraction: float = 0.2, seed: int = 42,
                     save_to: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Split rows by a hash of their columns into training and held-out parts,
    fit on the training part and report metrics on both parts.  Copies of a row
    fall on one side, so held-out metrics are about rows never seen."""
    held_out = F.pmod(F.xxhash64(F.lit(seed), *data.columns), F.lit(10_000)) < int(10_000 * test_fraction)
    train, test = data.where(~held_out), data.where(held_out)
    mean = train.agg(F.avg(label)).first()[0] or 0.0
    model = pipeline.fit(train)
    if save_to:
        model.write().overwrite().save(save_to)
    reports = []
    for split, part in (("train", train), ("test", test)):
        m = regression_metrics(model.transform(part), label, mean)
        reports.append(m.select(F.lit(model_name).alias("model"), F.lit(split).alias("split"), "*"))
    return model, reports[0].unionByName(reports[1])
