"""Reports on tracked training runs, their parameters and their metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.times import seconds_between, utc_date
from commitlake.operators.lookup import LookupTable
from commitlake.operators.skew import running_max, running_sum, get_top_n
from commitlake.scratch import materialize, materialize_with_count

METRICS = (
    "train_accuracy",
    "test_accuracy",
    "test_precision",
    "test_recall",
    "test_f1",
)
# A model is promoted only if its F1 exceeds the current production model's by more than this margin.
PROMOTION_MARGIN = 0.02

_COMPARED_PARAMETERS = ("model_type", "n_estimators", "max_depth")
_RANKABLE_RUN_FILTER = "status = 'FINISHED' AND test_f1 IS NOT NULL"


def get_recent_runs(runs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently started runs."""
    latest = get_top_n(runs, [F.desc("start_time"), "run_uuid"], limit)
    return latest.select("position", "run_uuid", "start_time", "end_time", "status")


def get_recent_metrics(
    runs: DataFrame, metrics: DataFrame, limit: int = 20
) -> DataFrame:
    """Return logged metric values, most recent run first."""
    return _get_recent_values(
        runs, metrics, limit, F.desc("logged_at"), F.desc("value")
    )


def get_recent_parameters(
    runs: DataFrame, parameters: DataFrame, limit: int = 20
) -> DataFrame:
    """Return logged parameters, most recent run first."""
    return _get_recent_values(runs, parameters, limit)


def summarize_experiments(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each experiment with its run count and the overall run count."""
    counts = runs.groupBy("experiment_id").agg(F.count("*").alias("runs"))
    summary = experiments.join(counts, "experiment_id", "left")
    return summary.withColumn("total_runs", counts.agg(F.sum("runs")).scalar()).fillna(
        0, ["runs", "total_runs"]
    )


def count_runs_by_status(
    experiments: DataFrame, runs: DataFrame, metrics: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Count runs, open runs, and logged parameters and metrics per experiment name and status."""
    logged = parameters.selectExpr("run_uuid", "true AS is_parameter").union(
        metrics.selectExpr("run_uuid", "false")
    )
    counts = logged.groupBy("run_uuid").agg(
        F.expr("count_if(is_parameter) AS params"),
        F.expr("count_if(NOT is_parameter) AS metrics"),
    )
    per_run = runs.join(counts, "run_uuid", "left").selectExpr(
        "*", "1 AS runs", "int(end_time IS NULL) AS open_runs"
    )
    sums = [
        F.zeroifnull(F.sum(column)).alias(column)
        for column in ("runs", "open_runs", "params", "metrics")
    ]
    per_experiment = (
        per_run.groupBy("experiment_id", "status")
        .agg(*sums)
        .join(experiments, "experiment_id", "left")
    )
    return per_experiment.groupBy(F.col("name").alias("experiment_name"), "status").agg(
        *sums
    )


def get_final_metrics(metrics: DataFrame, keys: Sequence[str] = METRICS) -> DataFrame:
    """Pivot to one column per metric holding each run's latest non-NaN value. Timestamp ties take the largest value."""
    valid_metrics = metrics.filter(F.col("key").isin(*keys) & ~F.isnan("value"))
    latest_value_sql = (
        "(max(struct(logged_at, value)) FILTER (WHERE key = '{0}')).value AS {0}"
    )
    return valid_metrics.groupBy("run_uuid").agg(
        *(F.expr(latest_value_sql.format(key)) for key in keys)
    )


def compare_runs(
    experiments: DataFrame, runs: DataFrame, metrics: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Return each run's hyperparameters, final metrics and F1 rank among its experiment's finished runs."""
    selected_params = parameters.filter(F.col("key").isin(*_COMPARED_PARAMETERS))
    hyperparameters = (
        selected_params.groupBy("run_uuid")
        .pivot("key", list(_COMPARED_PARAMETERS))
        .agg(F.max("value"))
    )
    run_details = materialize(
        runs.select("run_uuid", "experiment_id", "status")
        .join(hyperparameters, "run_uuid", "left")
        .join(get_final_metrics(metrics), "run_uuid", "left")
        .selectExpr("*", f"if({_RANKABLE_RUN_FILTER}, test_f1, NULL) AS score")
    )
    keys = ["experiment_id", "score"]
    score_counts = run_details.filter("score IS NOT NULL").groupBy(*keys).count()
    cumulative = running_sum(
        score_counts,
        {"better": F.col("count")},
        ["experiment_id"],
        [F.desc("score")],
        include_current=False,
    )
    rank_lookup = LookupTable(
        cumulative.selectExpr(*keys, "count", "better + 1 AS f1_rank"),
        keys,
        load="count",
    )
    name_lookup = LookupTable(
        experiments.selectExpr("experiment_id", "name AS experiment_name"),
        ["experiment_id"],
    )
    return name_lookup.attach_to(
        rank_lookup.attach_to(run_details, salt=["run_uuid"]), salt=["run_uuid"]
    ).select(
        "run_uuid",
        "experiment_id",
        "experiment_name",
        "status",
        *_COMPARED_PARAMETERS,
        *METRICS,
        "f1_rank",
    )


def compute_daily_trend(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute run and outcome counts, mean duration and finished runs' mean test scores per experiment and UTC day."""
    scored = runs.join(
        get_final_metrics(metrics, ["test_accuracy", "test_f1"]), "run_uuid", "left"
    )
    return scored.groupBy(
        "experiment_id", utc_date("start_time").alias("run_date")
    ).agg(
        F.count("*").alias("runs"),
        F.expr("count_if(status = 'FINISHED') AS finished"),
        F.expr("count_if(status = 'FAILED') AS failed"),
        F.avg(seconds_between("start_time", "end_time")).alias("avg_duration_seconds"),
        F.expr(
            "avg(test_accuracy) FILTER (WHERE status = 'FINISHED') AS avg_test_accuracy"
        ),
        F.expr("avg(test_f1) FILTER (WHERE status = 'FINISHED') AS avg_test_f1"),
    )


def simulate_promotions(
    runs: DataFrame,
    metrics: DataFrame,
    margin: float = PROMOTION_MARGIN,
    page_size: int = 1_000,
) -> DataFrame:
    """Return the runs that would have been promoted, each exceeding the last promoted F1 by more than ``margin``.

    The rule is sequential, but only a run that outperforms all earlier ones can be promoted, and those candidates
    are found in parallel. The rule is then applied to ``page_size`` candidates per experiment at a time, until
    none remain above the promotion threshold. One page is almost always enough.
    """
    order_by = ["start_time", "run_uuid"]
    scored = runs.join(get_final_metrics(metrics, ["test_f1"]), "run_uuid").filter(
        _RANKABLE_RUN_FILTER
    )
    candidates = scored.select("experiment_id", *order_by, "test_f1")
    with_prior_best = running_max(
        candidates,
        {"best_before": F.col("test_f1")},
        ["experiment_id"],
        order_by,
        include_current=False,
    )
    pending = with_prior_best.filter("best_before IS NULL OR test_f1 > best_before")

    def promote_if_better(promoted: Column, run: Column) -> Column:
        exceeds_threshold = (
            run["test_f1"] > F.element_at(promoted, -1)["test_f1"] + margin
        )
        return F.when(exceeds_threshold, F.array_append(promoted, run)).otherwise(
            promoted
        )

    pages = []
    while True:
        page = (
            get_top_n(pending, order_by, page_size, by=["experiment_id"])
            .groupBy("experiment_id")
            .agg(
                F.sort_array(F.collect_list(F.struct(*order_by, "test_f1"))).alias(
                    "runs"
                )
            )
            .withColumn(
                "promoted",
                F.aggregate(
                    F.slice("runs", 2, page_size),
                    F.slice("runs", 1, 1),
                    promote_if_better,
                ),
            )
        )
        page, full_page_count = materialize_with_count(
            page, f"count_if(size(runs) = {page_size})"
        )
        pages.append(page.select("experiment_id", F.inline("promoted")))
        if not full_page_count:
            break
        thresholds = page.select(
            "experiment_id",
            (F.element_at("promoted", -1)["test_f1"] + margin).alias("bar"),
        )
        pending = (
            LookupTable(thresholds, ["experiment_id"])
            .attach_to(pending, ["run_uuid"])
            .filter("test_f1 > bar")
            .drop("bar")
        )

    # F1 is between 0 and 1, so each experiment's window partition has at most 1 / margin + 1 promotions.
    version_window = Window.partitionBy("experiment_id").orderBy(*order_by)
    return reduce(DataFrame.union, pages).select(
        "experiment_id",
        F.row_number().over(version_window).alias("version"),
        "run_uuid",
        "start_time",
        "test_f1",
        F.lag("run_uuid").over(version_window).alias("replaced_run"),
    )


def _get_recent_values(
    runs: DataFrame, values: DataFrame, limit: int, *tiebreakers: Column
) -> DataFrame:
    run_values = values.join(runs.select("run_uuid", "start_time"), "run_uuid")
    latest = get_top_n(
        run_values, [F.desc("start_time"), "run_uuid", "key", *tiebreakers], limit
    )
    return latest.select("position", "run_uuid", "key", "value")
