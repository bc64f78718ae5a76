"""Baseline text-to-price regressor on padded id sequences (Spark MLlib)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_terms(dataset: DataFrame) -> DataFrame:
    """Non-padding ids as string terms, the input of the bag-of-ids features."""
    return dataset.withColumn("terms", F.array_remove("ids", 0).cast("array<string>"))


def price_pipeline(max_id: int, reg_param: float = 0.1, max_iter: int = 100) -> Pipeline:
    """Bag of vocabulary ids, 1 to ``max_id`` -> ridge regression on price; fitting is distributed.

    The ids are known, so the training set isn't read to find them.
    """
    return Pipeline(stages=[
        CountVectorizerModel.from_vocabulary([str(i) for i in range(1, max_id + 1)], inputCol="terms", outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                         regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter),
    ])


def fit(train: DataFrame, max_id: int, **kwargs) -> PipelineModel:
    data = id_terms(train).withColumn("label", F.col("product_price").cast("double"))
    return price_pipeline(max_id, **kwargs).fit(data)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(id_terms(rows)).drop("terms", "features")


def test_metrics(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """rmse and mae of the model, rmse of predicting the train mean, and the test row count, as (metric, value)."""
    mean_train = train.agg(F.avg(F.col("product_price").cast("double"))).first()[0]
    y = F.col("product_price").cast("double")
    baseline = F.lit(mean_train).cast("double")
    agg = predictions.agg(F.sqrt(F.avg((F.col("prediction") - y) ** 2)).alias("rmse"),
                  F.avg(F.abs(F.col("prediction") - y)).alias("mae"),
                  F.sqrt(F.avg((baseline - y) ** 2)).alias("baseline_rmse"),
                  F.count(F.lit(1)).cast("double").alias("n_test"))
    return agg.select(F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value"))
                                          for c in ["rmse", "mae", "baseline_rmse", "n_test"]])).alias("m")) \
        .select("m.metric", "m.value")
