"""Staged rollout of a new merge classifier: quality gate, champion/challenger comparison, staging test and canary."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.concurrency import MAX_JOBS, parallel_map, run_concurrently
from commitlake.functions.times import utc_ntz_literal
from commitlake.lake import RAW_TABLE, Lake
from commitlake.ml.classifier import (
    ForestSettings,
    MergeClassifier,
    TrainingSet,
    with_prediction,
)
from commitlake.ml.evaluation import confusion, with_metrics
from commitlake.ml.split import TrainTestSplit, stratified_split
from commitlake.operators import gate
from commitlake.operators.features import LABEL_COLUMN, build_feature_matrix
from commitlake.operators.runs import PROMOTION_MARGIN
from commitlake.plans.stage_log import log, stage
from commitlake.sources.tables import create_local_df

CANARY_PREDICTIONS_TABLE = "analytics.canary_predictions"
CANARY_RESULTS_TABLE = "tracking.canary_results"
RELEASE_CYCLES_TABLE = "tracking.release_cycles"
TRAINING_QUARANTINE_TABLE = "quality.training_quarantine"

CURRENT, CHALLENGER = "current", "challenger"
CANARY_SHARE = 0.1
TRAINING_WINDOW = timedelta(days=30)
CANARY_PERIOD = timedelta(days=1)
# A challenger must exceed this F1 in staging and this accuracy as a canary.
STAGING_F1, CANARY_ACCURACY = 0.75, 0.85

CYCLE_SCHEMA = """
    month DATE, quarantined BIGINT, checked_rows BIGINT, gate_passed BOOLEAN, current_f1 DOUBLE, challenger_f1 DOUBLE,
    canary_rows BIGINT, canary_accuracy DOUBLE, outcome STRING, challenger_version INT, serving_version INT"""
_ROUTING_BUCKETS = 1_000_000


@dataclass
class CycleResult:
    """Metrics and outcome of a release cycle. Metrics are None for stages that were not reached."""

    month: date
    quarantined: int
    checked_rows: int
    gate_passed: bool
    current_f1: float | None = None
    challenger_f1: float | None = None
    canary_rows: int | None = None
    canary_accuracy: float | None = None
    outcome: str = "gate_failed"
    challenger_version: int | None = None
    serving_version: int | None = None


@dataclass(frozen=True)
class ReleaseCandidate:
    """A cycle's quality gate result, with the split if it passed and the fitted model if both classes are present."""

    checked_rows: int
    gate_passed: bool
    split: TrainTestSplit | None = None
    model: MergeClassifier | None = None


def loaded_between(start: datetime | None, end: datetime | None) -> Column:
    """Return a predicate for commits loaded in ``[start, end)``. None leaves that side unbounded."""
    loaded_at = F.col("loaded_at")
    return (loaded_at >= utc_ntz_literal(start or datetime.min)) & (
        loaded_at < utc_ntz_literal(end or datetime.max)
    )


def is_routed_to_challenger(share: float = CANARY_SHARE) -> Column:
    """Return a predicate selecting the canary ``share`` by SHA hash. A larger share is a superset of a smaller one."""
    return F.expr(
        f"commit_sha IS NOT NULL AND pmod(xxhash64(commit_sha), {_ROUTING_BUCKETS}) < {round(share * _ROUTING_BUCKETS)}"
    )


def compute_model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the row count, accuracy and support-weighted F1 per ``model`` and ``version``."""
    return with_metrics(confusion(predictions, by=["model", "version"])).selectExpr(
        "model",
        "version",
        "tn + fp + fn + tp AS model_rows",
        "accuracy AS model_accuracy",
        "weighted_f1 AS model_f1",
    )


@stage("Canary Comparison")
def run_canary(
    lake: Lake,
    features: DataFrame,
    challenger: int,
    start: datetime,
    end: datetime | None,
    share: float = CANARY_SHARE,
) -> DataFrame:
    """Score a fraction of a period's commits with a saved challenger, and the rest with the serving model.

    Overwrites ``CANARY_PREDICTIONS_TABLE`` with the predictions, then records and returns the per-model metrics.
    No model is trained or promoted.
    """
    matrix_df = build_feature_matrix(
        features.filter(loaded_between(start, end)), "commit_sha", "loaded_at"
    )
    is_canary = is_routed_to_challenger(share)

    def score_subset(
        model_name: str, version: int | None, condition: Column
    ) -> DataFrame:
        return _score_with_version(lake, version, matrix_df.filter(condition)).select(
            "commit_sha",
            "loaded_at",
            F.lit(model_name).alias("model"),
            F.lit(version).cast("int").alias("version"),
            LABEL_COLUMN,
            "probability",
            "prediction",
        )

    predictions_df = score_subset(CURRENT, lake.models.in_service, ~is_canary).union(
        score_subset(CHALLENGER, challenger, is_canary)
    )
    metrics_df = compute_model_metrics(
        lake.warehouse.replace(CANARY_PREDICTIONS_TABLE, predictions_df)
    )
    results_df = create_local_df(lake.spark, metrics_df.collect(), metrics_df.schema)
    metadata_columns = {"start": utc_ntz_literal(start), "share": F.lit(float(share))}
    lake.warehouse.append(
        CANARY_RESULTS_TABLE, results_df.withColumns(metadata_columns)
    )
    return results_df


def prepare_candidate(
    features: DataFrame, now: datetime, settings: ForestSettings = ForestSettings()
) -> ReleaseCandidate:
    """Run the quality gate on the training window for ``now`` and train if it passes. Does not write to a lake."""
    eligible_df = features.filter(loaded_between(*_training_window(now))).filter(
        ~gate.is_malformed_sha()
    )
    report = gate.build_gate_report(eligible_df).first()
    if not report.gate_passed:
        return ReleaseCandidate(report.total_rows, report.gate_passed)
    split = stratified_split(build_feature_matrix(eligible_df))
    training_set = TrainingSet.of(split.train)
    model = (
        MergeClassifier.fit(training_set, settings)
        if training_set.has_both_classes
        else None
    )
    return ReleaseCandidate(report.total_rows, report.gate_passed, split, model)


def release_cycles(
    lake: Lake,
    features: DataFrame,
    authors: DataFrame,
    cycle_times: Sequence[datetime],
    settings: ForestSettings = ForestSettings(),
) -> list[CycleResult]:
    """Run ``release_cycle`` for each timestamp in order. Candidates are independent, so they are fitted in parallel."""
    cycles = []
    for offset in range(0, len(cycle_times), MAX_JOBS):
        batch = cycle_times[offset : offset + MAX_JOBS]
        candidates = parallel_map(
            lake.spark, lambda now: prepare_candidate(features, now, settings), batch
        )
        for now, candidate in zip(batch, candidates, strict=True):
            cycles.append(
                release_cycle(lake, features, authors, now, settings, candidate)
            )
    return cycles


@stage("Release Cycle")
def release_cycle(
    lake: Lake,
    features: DataFrame,
    authors: DataFrame,
    now: datetime,
    settings: ForestSettings = ForestSettings(),
    prepared: ReleaseCandidate | None = None,
) -> CycleResult:
    """Train a challenger, promote it if it passes every release check, and record and return the result.

    The canary covers the day before ``now``, and training covers the 30 days before that. Rows with a malformed SHA
    are quarantined, and the rest must pass the quality gate. Promotion is the last step, so a rejected or
    interrupted cycle leaves the serving model unchanged. ``prepared`` is an optional precomputed result of
    ``prepare_candidate`` for the same ``now``.
    """
    canary_start = now - CANARY_PERIOD
    window = _training_window(now)
    cycle_date = canary_start.astimezone(UTC).date()

    def quarantine_malformed_rows() -> int:
        malformed_df = lake.warehouse.read(RAW_TABLE).filter(
            loaded_between(*window) & gate.is_malformed_sha()
        )
        lake.warehouse.replace_partitions(
            TRAINING_QUARANTINE_TABLE,
            malformed_df.withColumn("cycle", F.lit(cycle_date)),
            "cycle",
            [cycle_date],
        )
        return (
            lake.warehouse.read(TRAINING_QUARANTINE_TABLE)
            .filter(F.col("cycle") == cycle_date)
            .count()
        )

    quarantined_count, candidate = run_concurrently(
        lake.spark,
        quarantine_malformed_rows,
        lambda: prepared or prepare_candidate(features, now, settings),
    )
    cycle = CycleResult(
        cycle_date.replace(day=1),
        quarantined_count,
        candidate.checked_rows,
        candidate.gate_passed,
    )

    def evaluate_and_promote() -> str:
        if candidate.model is None:
            return "one_class"
        version = lake.models.save(candidate.model, authors, window=window)
        cycle.challenger_version = version
        cycle.current_f1, cycle.challenger_f1 = parallel_map(
            lake.spark,
            lambda model_version: with_metrics(
                confusion(
                    _score_with_version(lake, model_version, candidate.split.test)
                )
            )
            .first()
            .weighted_f1,
            [lake.models.in_service, version],
        )
        if cycle.challenger_f1 <= cycle.current_f1 + PROMOTION_MARGIN:
            return "not_better"
        if cycle.challenger_f1 <= STAGING_F1:
            return "staging_failed"
        canary = (
            run_canary(lake, features, version, canary_start, now)
            .filter(F.col("model") == CHALLENGER)
            .first()
        )
        cycle.canary_rows, cycle.canary_accuracy = (
            (canary.model_rows, canary.model_accuracy) if canary else (0, None)
        )
        if not canary or canary.model_accuracy <= CANARY_ACCURACY:
            return "canary_failed"
        lake.models.promote(version)
        return "promoted"

    if cycle.gate_passed:
        cycle.outcome = evaluate_and_promote()
    cycle.serving_version = lake.models.in_service
    lake.warehouse.append(
        RELEASE_CYCLES_TABLE,
        create_local_df(lake.spark, [astuple(cycle)], CYCLE_SCHEMA),
    )
    log.info(
        "The release cycle of %s ended as %s; version %s is in service",
        cycle_date,
        cycle.outcome,
        cycle.serving_version,
    )
    return cycle


def _training_window(now: datetime) -> tuple[datetime, datetime]:
    return now - CANARY_PERIOD - TRAINING_WINDOW, now - CANARY_PERIOD


def _score_with_version(
    lake: Lake, version: int | None, matrix_df: DataFrame
) -> DataFrame:
    """Score with a saved model version. If ``version`` is None (no serving model yet), always predict non-merge."""
    if version is None:
        return with_prediction(matrix_df.withColumn("probability", F.lit(0.0)))
    return lake.models.load(version).score(matrix_df)
