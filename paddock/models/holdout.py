"""Time-based train/holdout split and fitting helpers shared by the predictive models."""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

HOLDOUT_START_DATE = dt.date(2024, 1, 1)


def split(df: DataFrame, holdout_from: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets by `race_day` to prevent leakage of future data."""
    return df.filter(col("race_day") < holdout_from), df.filter(
        col("race_day") >= holdout_from
    )


def fit(pipeline: Pipeline, train_df: DataFrame) -> PipelineModel:
    if train_df.isEmpty():
        raise ValueError("there are no results before the holdout day to learn from")
    return pipeline.fit(train_df)


def fit_classifier(pipeline: Pipeline, train_df: DataFrame) -> PipelineModel:
    """Fit a classifier to a 0/1 `label`. If a class is missing, the model predicts the smoothed positive rate."""
    n_rows, n_positive = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < n_positive < n_rows:
        return pipeline.fit(train_df)
    positive_rate = (n_positive + 1) / (n_rows + 2)
    constant_model = SQLTransformer(
        statement=f"SELECT *, {1 - positive_rate}D AS chance_0, {positive_rate}D AS chance_1 FROM __THIS__"
    )
    return PipelineModel(
        [
            constant_model,
            VectorAssembler(
                inputCols=["chance_0", "chance_1"], outputCol="probability"
            ),
        ]
    )


def positive_probability() -> Column:
    """Extract the positive-class probability from a classifier's output."""
    return vector_to_array(col("probability"))[1]
