"""Queries over logged training runs."""

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import runs
from commitlake.sources.tables import read_table


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent training runs."""
    return runs.get_recent_runs(*_read_tables(spark, data_dir, "training_runs"))


def run_metrics_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 logged metric values, most recent run first."""
    return runs.get_recent_metrics(
        *_read_tables(spark, data_dir, "training_runs", "run_metrics")
    )


def run_params_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 logged parameters, most recent run first."""
    return runs.get_recent_parameters(
        *_read_tables(spark, data_dir, "training_runs", "run_params")
    )


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the experiments with their lifecycle stage and number of runs."""
    return runs.summarize_experiments(
        *_read_tables(spark, data_dir, "experiments", "training_runs")
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs by hyperparameters, final metrics and F1 rank within their experiment."""
    return runs.compare_runs(
        *_read_tables(
            spark, data_dir, "experiments", "training_runs", "run_metrics", "run_params"
        )
    )


def training_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily run counts, average duration and average test metrics for each experiment."""
    return runs.compute_daily_trend(
        *_read_tables(spark, data_dir, "training_runs", "run_metrics")
    )


def model_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs whose models would have been deployed under the promotion rule."""
    return runs.simulate_promotions(
        *_read_tables(spark, data_dir, "training_runs", "run_metrics")
    )


def _read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
