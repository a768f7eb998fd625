"""Tests for linear and logistic regression fitting, using MLlib as the reference."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from dockwatch.models.linear import fit_and_save, linear_score


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_fit_from_column_aggregates_matches_mllib(spark, tmp_path, monkeypatch, family):
    features = [F.col("a"), F.col("b")]
    features_df = spark.range(2000, numPartitions=2).select(
        (9 * F.rand(1)).alias("a"), F.randn(2).alias("b")
    )
    train_df = features_df.withColumn(
        "label", (F.col("a") - 2 * F.col("b") + 2 * F.randn(3) > 6).cast("double")
    )
    vectors_df = train_df.withColumn("features", array_to_vector(F.array(*features)))
    estimator = GeneralizedLinearRegression(
        family=family, regParam=1e-5, tol=1e-3, linkPredictionCol="expected"
    )
    scored_df = estimator.fit(vectors_df).transform(vectors_df)

    monkeypatch.setattr(
        GeneralizedLinearRegression,
        "fit",
        lambda *_: pytest.fail("made a vector of every row"),
    )
    fit_and_save(train_df, features, F.col("label"), family, f"{tmp_path}/model")
    error = F.abs(linear_score(f"{tmp_path}/model", features) - F.col("expected"))
    assert scored_df.agg(F.max(error)).first()[0] < 1e-9


def test_fit_raises_on_empty_training_set(spark, tmp_path):
    with pytest.raises(ValueError, match="no examples"):
        fit_and_save(
            spark.range(0), [F.col("id")], F.col("id"), "gaussian", f"{tmp_path}/model"
        )
