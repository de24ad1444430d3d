"""Full refresh pipeline: ingest, transform, validate, build models and train. Stages communicate through storage."""

from collections.abc import Callable, Collection
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from commitlake.errors import NoCommitsError
from commitlake.lake import NAMESPACES, RAW_TABLE, Lake
from commitlake.ml.classifier import ForestSettings
from commitlake.plans import loading, modelling, quality, training
from commitlake.sources.files import Journal
from commitlake.sources.tables import create_local_df

STAGES = ("ingest", "transform", "validate", "models", "train")


@dataclass(frozen=True)
class StageResult:
    """A stage's status ('ok', 'failed' or 'skipped'), output row count and problem count."""

    status: str
    row_count: int | None = None
    problems: int | None = None


@dataclass(frozen=True)
class RefreshPipeline:
    """A single lake refresh. ``fetch_pages`` returns the API responses and is only called by the ingest stage."""

    lake: Lake
    fetch_pages: Callable[[], DataFrame]
    now: datetime
    settings: ForestSettings = ForestSettings()

    def run(self, stages: Collection[str] = STAGES, resume: bool = False) -> DataFrame:
        """Run the selected stages in order, stopping at the first failure, and return one row per stage.

        Successful stages are checkpointed in the lake. With ``resume``, stages completed by the previous
        refresh are not rerun.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        for namespace in NAMESPACES:
            self.lake.warehouse.create_namespace(namespace)
        journal = Journal(self.lake.root, "refresh")
        if not resume:
            journal.record({})

        rows, has_failed = [], False
        for stage_no, stage_name in enumerate(STAGES, start=1):
            if stage_name in stages:
                result = (
                    StageResult("skipped")
                    if has_failed
                    else self._finish(stage_name, journal)
                )
                has_failed = result.status != "ok"
                rows.append((stage_no, stage_name, *astuple(result)))
        schema = "stage_no INT, stage STRING, status STRING, row_count BIGINT, problems BIGINT"
        return create_local_df(self.lake.spark, rows, schema)

    def _finish(self, stage_name: str, journal: Journal) -> StageResult:
        """Run a stage, or return its checkpointed result if ``journal`` lists it as completed."""
        completed = journal.latest() or {}
        if stage_name in completed:
            return StageResult(*completed[stage_name])
        stage_index = STAGES.index(stage_name)
        result = (
            self._ingest,
            self._transform,
            self._validate,
            self._models,
            self._train,
        )[stage_index]()
        if result.status == "ok":
            # Invalidate the checkpoints of downstream stages, because their input has just changed.
            upstream = {
                stage: completed[stage]
                for stage in STAGES[:stage_index]
                if stage in completed
            }
            journal.record({**upstream, stage_name: astuple(result)})
        return result

    def _ingest(self) -> StageResult:
        try:
            ingest_result = loading.ingest(
                self.lake.raw_store, self.fetch_pages(), self.now
            )
        except NoCommitsError as error:
            return StageResult("failed", 0, error.failures)
        return StageResult("ok", ingest_result.commits, ingest_result.failures)

    def _transform(self) -> StageResult:
        return StageResult(
            "ok",
            loading.load_snapshot(self.lake.raw_store, self.lake.warehouse, self.now),
            0,
        )

    def _validate(self) -> StageResult:
        report = quality.validate(
            self.lake.warehouse, self.now, report_only=True
        ).first()
        return StageResult(
            "ok" if report.gate_passed else "failed",
            report.total_rows,
            report.failed + report.warnings,
        )

    def _models(self) -> StageResult:
        mart_df = modelling.build_mart(self.lake.warehouse)
        return StageResult(
            "ok", mart_df.count(), len(modelling.failed_assertions(self.lake.warehouse))
        )

    def _train(self) -> StageResult:
        # Train on the raw table, because the mart duplicates the commits of authors with multiple names.
        features, author_stats = training.build_features_and_author_stats(
            self.lake, RAW_TABLE
        )
        training_result = training.train(
            self.lake, features, self.settings, authors=author_stats
        )
        return StageResult("ok", features.count(), int(training_result is None))
