"""Feature statistics: coverage, drift, correlation and class separability."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.operators.features import LABEL_COLUMN, available_features
from commitlake.operators.profiles import aggregate_per_column
from commitlake.operators.skew import running_sum, get_top_n
from commitlake.scratch import materialize, materialize_with_count
from commitlake.sources.tables import create_local_df

# Critical value of the Kolmogorov-Smirnov test at the 5% significance level.
KS_CRITICAL_VALUE = 1.358


def summarize_features(features: DataFrame) -> DataFrame:
    """Compute the mean and non-null coverage of each feature."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        return {
            "mean": f"avg({name})",
            "non_null": f"count({name})",
            "total_records": "count(*)",
        }

    return aggregate_per_column(
        features, available_features(features), build_agg_exprs, "feature"
    )


def daily_statistics(features: DataFrame) -> DataFrame:
    """Compute summary statistics for each feature by load date."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({name})",
            "mean": f"avg({name})",
            "deviation": f"sqrt({_variance_sql(name)})",
            "minimum": f"double(min({name}))",
            "maximum": f"double(max({name}))",
        }

    dated_df = features.selectExpr("*", "date(loaded_at) AS load_date")
    return aggregate_per_column(
        dated_df,
        available_features(features),
        build_agg_exprs,
        "feature",
        by=["load_date"],
    )


def count_out_of_range(features: DataFrame, is_recent: Column) -> DataFrame:
    """Compute each feature's baseline range and count the recent values that are null or out of range.

    A random forest cannot extrapolate: it treats an out-of-range value like the nearest in-range value.
    """
    feature_names = available_features(features)
    counts = _value_counts(features, feature_names, is_recent)
    ranges = (
        counts.filter("baseline > 0")
        .groupBy("index")
        .agg(F.min("value").alias("minimum"), F.max("value").alias("maximum"))
    )
    # Safe to broadcast: there is only one range per feature.
    report = (
        counts.join(F.broadcast(ranges), "index", "left")
        .groupBy("index", "minimum", "maximum")
        .agg(
            F.sum("recent").alias("recent_rows"),
            F.expr("sum(if(value IS NULL, recent, 0)) AS missing"),
            F.expr("sum(if(value < minimum, recent, 0)) AS below"),
            F.expr("sum(if(value > maximum, recent, 0)) AS above"),
        )
    )
    return report.select(
        F.lit(feature_names)[F.col("index")].alias("feature"), "*"
    ).drop("index")


def compute_drift(
    feature_matrix: DataFrame, is_recent: Column, columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic between recent and baseline rows.

    Returns one row for each of ``columns``, which defaults to the available features. Rows are aggregated to
    counts per distinct value before sorting.
    """
    column_names = columns or available_features(feature_matrix)
    counts = _value_counts(feature_matrix, column_names, is_recent)
    n, m = (
        counts.filter("index = 0")
        .agg(F.sum("baseline"), F.sum("recent"))
        .fillna(0)
        .first()
    )
    sum_columns = {
        "baseline_so_far": F.col("baseline"),
        "recent_so_far": F.col("recent"),
    }
    cumulative_counts = running_sum(counts, sum_columns, ["index"], ["value"])
    ks_stats = cumulative_counts.groupBy("index").agg(
        F.expr(
            f"max(abs(try_divide(baseline_so_far, {n}) - try_divide(recent_so_far, {m}))) AS ks_statistic"
        )
    )
    names_df = create_local_df(
        feature_matrix.sparkSession,
        enumerate(column_names),
        "index INT, feature STRING",
    )
    return names_df.join(ks_stats, "index", "left").selectExpr(
        "feature",
        f"{n}L AS baseline_rows",
        f"{m}L AS recent_rows",
        "ks_statistic",
        f"ks_statistic > {KS_CRITICAL_VALUE}d * sqrt(try_divide({n + m}d, {n * m}d)) AS drifted",
    )


def compute_correlations(feature_matrix: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of features, or null if either is constant."""
    feature_names = sorted(available_features(feature_matrix))
    has_variance_sql = ", ".join(
        f"coalesce(min({name}) < max({name}), false)" for name in feature_names
    )
    features, has_variance = materialize_with_count(
        feature_matrix.select(*feature_names), f"array({has_variance_sql})"
    )
    corr_matrix = np.zeros((len(feature_names), len(feature_names)))
    if any(has_variance):
        vectors = features.select(
            array_to_vector(F.array(*feature_names)).alias("features")
        )
        corr_matrix = (
            Correlation.corr(vectors, "features").first()[0].toArray().clip(-1, 1)
        )
    # Rounding error can give a constant feature a tiny variance, so MLlib does not reliably return NaN for it.
    pairs = [
        (
            a,
            b,
            (
                corr_matrix[i, j]
                if has_variance[i]
                and has_variance[j]
                and not np.isnan(corr_matrix[i, j])
                else None
            ),
        )
        for (i, a), (j, b) in combinations(enumerate(feature_names), 2)
    ]
    return create_local_df(
        feature_matrix.sparkSession,
        pairs,
        "feature_a STRING, feature_b STRING, correlation DOUBLE",
    )


def selection_scores(feature_matrix: DataFrame) -> DataFrame:
    """Compute each feature's class means and one-way ANOVA F statistic, ranked by descending F statistic."""
    feature_names = available_features(feature_matrix)

    def build_agg_exprs(name: str) -> dict[str, str]:
        return {
            "n": "count(*)",
            "mean": f"avg({name})",
            "variance": _variance_sql(name),
        }

    class_stats = aggregate_per_column(
        feature_matrix, feature_names, build_agg_exprs, "feature", by=[LABEL_COLUMN]
    )
    feature_stats = class_stats.groupBy("feature").agg(
        F.expr(f"max(mean) FILTER (WHERE {LABEL_COLUMN} = 0) AS mean_regular"),
        F.expr(f"max(mean) FILTER (WHERE {LABEL_COLUMN} = 1) AS mean_merge"),
        F.expr("min(n) / sum(n) * max(n) AS weight"),
        F.expr("try_divide(sum(n * variance), sum(n) - 2) AS within"),
    )
    names_df = create_local_df(
        feature_matrix.sparkSession, zip(feature_names), "feature STRING"
    )
    # With two classes, the between-class sum of squares is the squared difference of the means times n0 * n1 / n.
    scores = names_df.join(feature_stats, "feature", "left").selectExpr(
        "feature",
        "mean_regular",
        "mean_merge",
        "try_divide(weight * pow(mean_merge - mean_regular, 2), within) AS f_score",
    )
    return get_top_n(
        scores, [F.desc_nulls_last("f_score"), "feature"], len(feature_names)
    )


def _value_counts(
    df: DataFrame, columns: Sequence[str], is_recent: Column
) -> DataFrame:
    """Materialize ``baseline`` and ``recent`` row counts by ``index`` (position in ``columns``) and ``value``."""
    exploded_values = F.posexplode(F.array(*columns).cast("array<double>")).alias(
        "index", "value"
    )
    grouped = df.select(is_recent.alias("is_recent"), exploded_values).groupBy(
        "index", "value"
    )
    count_exprs = [
        F.expr("count_if(NOT is_recent) AS baseline"),
        F.expr("count_if(is_recent) AS recent"),
    ]
    return materialize(grouped.agg(*count_exprs))


def _variance_sql(column: str) -> str:
    """Build SQL for the population variance, returning exactly 0 for a constant column to avoid rounding error."""
    return f"if(min({column}) = max({column}), 0d, var_pop({column}))"
