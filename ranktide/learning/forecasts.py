"""Forecast whether a listed title will remain on the list and where it will rank.

Both models are trained on the history before a cutoff and score listings from the cutoff onward. Neither uses
sampling, so forecasts are deterministic for a given history.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, rint, when

from ranktide.functions.times import HOUR
from ranktide.learning.examples import LAGS, split_examples
from ranktide.operators.listings import OFF_LIST_RANK, clamp_rank
from ranktide.schemas import RUN_KEY
from ranktide.sources.workspace import cached

_RIDGE = 1e-4


def predict_survival(
    history: DataFrame, cutoff: datetime, horizon: timedelta = HOUR
) -> DataFrame:
    """Predict the ``probability`` that each listing from ``cutoff`` onward is still listed ``horizon`` later.

    The actual outcome is returned as ``survived``. The model is a logistic regression on a few low-cardinality
    integer features. The training set is aggregated to one weighted row per feature combination, so the cost of
    a solver iteration does not grow with the history.
    """
    lags = [col(f"lag_{lag}") for lag in LAGS]
    last_hour_ranks = [coalesce(lag, "rank_num") for lag in lags[:5]]
    derived_cols = {
        "tenure": sum(lag.isNotNull().cast("int") for lag in lags),
        "usual_rank": rint(sum(last_hour_ranks) / len(last_hour_ranks)),
        "survived": when(col("observed"), col("later_rank").isNotNull()),
    }
    rank = col("rank_num")
    avg_rank = col("usual_rank")
    tenure = col("tenure")
    features = [*_shared_features(), *_one_hot(tenure, range(1, len(LAGS) + 1))]
    features += [avg_rank - rank, avg_rank * tenure, rank * tenure]
    train_df, scoring_df = (
        df.withColumns(derived_cols) for df in split_examples(history, cutoff, horizon)
    )

    # At most 11 * 6 * 5 * 10 * 11 * 2 rows. A single sorted partition makes the summation order deterministic.
    group_cols = ["rank_num", "reach", "growth", *derived_cols]
    with cached(
        train_df.groupBy(*group_cols)
        .count()
        .repartition(1)
        .sortWithinPartitions(*group_cols)
    ) as weighted_df:
        num_survived, total = weighted_df.agg(
            F.sum(col("count") * col("survived").cast("int")), F.sum("count")
        ).first()
        if num_survived and num_survived < total:
            estimator = LogisticRegression(
                weightCol="count", regParam=_RIDGE, maxIter=25
            )
            model = estimator.fit(
                weighted_df.select(
                    *_features_and_label(features, col("survived")), "count"
                )
            )
            probability = 1 / (1 + exp(-_linear_score(model, features)))
        else:
            probability = lit(((num_survived or 0) + 1) / ((total or 0) + 2))
    return scoring_df.select(
        *RUN_KEY, "title", "survived", probability.alias("probability")
    )


def forecast_rank(
    history: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return the ``predicted_rank`` after ``horizon`` for each listing from ``cutoff`` onward; 11 means off the list.

    A ridge regression predicts the change in rank. It is fitted with the normal equations in a single pass.
    """
    rank = col("rank_num")
    features = _shared_features()
    for lag_rank in (col(f"lag_{lag}") for lag in LAGS):
        was_listed = lag_rank.isNotNull().cast("int")
        features += [was_listed, was_listed * rank, coalesce(lag_rank - rank, lit(0))]
    actual_rank = when(col("observed"), coalesce("later_rank", lit(OFF_LIST_RANK)))

    train_df, scoring_df = split_examples(history, cutoff, horizon)
    with cached(train_df.drop(*RUN_KEY, "title")) as cached_train_df:
        rank_delta = lit(0.0)
        if cached_train_df.select(actual_rank - rank).distinct().count() > 1:
            estimator = LinearRegression(solver="normal", regParam=_RIDGE)
            rank_delta = _linear_score(
                estimator.fit(
                    cached_train_df.select(
                        *_features_and_label(features, actual_rank - rank)
                    )
                ),
                features,
            )
    return scoring_df.select(
        *RUN_KEY,
        "title",
        rank.alias("current_rank"),
        actual_rank.alias("actual_rank"),
        clamp_rank(rank + rank_delta).alias("predicted_rank"),
    )


def _shared_features() -> list[Column]:
    levels = {
        "rank_num": range(2, OFF_LIST_RANK + 1),
        "reach": range(2, 6),
        "growth": (-2, -1, 1, 2),
    }
    return [
        feature
        for name, values in levels.items()
        for feature in _one_hot(col(name), values)
    ]


def _one_hot(value: Column, levels: Iterable[int]) -> list[Column]:
    return [(value == level).cast("int") for level in levels]


def _features_and_label(features: list[Column], label: Column) -> tuple[Column, Column]:
    vector = array_to_vector(array(*features).cast("array<double>"))
    return vector.alias("features"), label.cast("double").alias("label")


def _linear_score(
    model: LogisticRegressionModel | LinearRegressionModel, features: list[Column]
) -> Column:
    """Convert a fitted linear model to a column expression so scoring stays within whole-stage codegen."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return sum(terms, lit(model.intercept))
