"""A soft-voting ensemble of a random forest, logistic regression and gradient-boosted trees."""

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.concurrency import parallel_map
from commitlake.ml.classifier import (
    ForestSettings,
    Scaler,
    TrainingSet,
    with_prediction,
    with_probability,
)

PROBABILITY_COLUMNS = ("p_forest", "p_logistic", "p_boosted")


def soft_vote(
    train_set: TrainingSet, df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Add per-model merge probabilities, their mean and a prediction. Return no rows if ``train_set`` lacks a class."""
    if train_set.has_both_classes:
        estimators = [
            settings.estimator(),
            LogisticRegression(regParam=1 / train_set.size, tol=1e-4),
            GBTClassifier(seed=settings.random_state),
        ]
        train_df = train_set.vectors(settings.partitions)
        forest, logistic, gbt = parallel_map(
            df.sparkSession, lambda estimator: estimator.fit(train_df), estimators
        )
        df = with_probability(df, train_set.scaler, forest, "p_forest")
        df = df.withColumn(
            "p_logistic", _logistic_probability(train_set.scaler, logistic)
        )
        df = with_probability(df, train_set.scaler, gbt, "p_boosted")
    else:
        df = df.limit(0).withColumns(
            dict.fromkeys(PROBABILITY_COLUMNS, F.lit(None).cast("double"))
        )
    return with_prediction(
        df.selectExpr(
            "*",
            f"({' + '.join(PROBABILITY_COLUMNS)}) / {len(PROBABILITY_COLUMNS)} AS probability",
        )
    )


def _logistic_probability(scaler: Scaler, model: LogisticRegressionModel) -> Column:
    """Compute the probability in SQL, because the model references its SparkSession and cannot be sent to tasks."""
    terms = zip(model.coefficients.toArray().tolist(), scaler.scaled_sql(), strict=True)
    margin = " + ".join(f"{weight!r}d * {feature_sql}" for weight, feature_sql in terms)
    return F.expr(f"1 / (1 + exp(-({margin} + {model.intercept!r}d)))")
