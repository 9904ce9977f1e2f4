"""Generalised linear models over named feature columns. Training takes a few passes and no shuffle."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.scratch import temporary_table
from tillsight.sources.warehouse import StoredModel

log = logging.getLogger(__name__)


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble the feature columns into the ``features`` vector that Spark ML expects."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_and_predict(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    family: str,
    model_store: StoredModel,
) -> DataFrame:
    """Train on ``label``, save the model, and add the saved model's ``prediction`` to ``scoring_df``.

    If the label is constant, the saved model always predicts that value, or null if there are no labels.
    Training reads scalar columns from Parquet, one split per task, as cached vectors would be several times larger.
    """
    with temporary_table(
        train_df.sparkSession, train_df.select(*feature_cols, "label")
    ) as examples:
        min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            log.warning(
                "%s: nothing to learn from, so the model always predicts %s",
                model_store.path,
                min_label,
            )
            constant = "NULL" if min_label is None else min_label
            model = SQLTransformer(
                statement=f"SELECT *, double({constant}) AS prediction FROM __THIS__"
            )
        else:
            regression = GeneralizedLinearRegression(
                family=family, regParam=1e-3, tol=1e-4
            )
            model = regression.fit(with_features(examples, feature_cols))
    saved_model = model_store.save(PipelineModel([model])).load(PipelineModel)
    return saved_model.transform(with_features(scoring_df, feature_cols)).drop(
        "features"
    )
