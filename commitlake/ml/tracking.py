"""Track training runs in warehouse tables, using the schemas that the run reports expect."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.concurrency import parallel_map, run_concurrently
from commitlake.errors import LakeError
from commitlake.schemas import TABLE_SCHEMAS
from commitlake.sources.tables import read_table, create_local_df
from commitlake.sources.warehouse import Warehouse

NAMESPACE = "tracking"
TABLE_NAMES = ("experiments", "training_runs", "run_metrics", "run_params")

# Run states are append-only: one row when a run starts and one when it ends. The runs view shows the latest state.
_RUNS = f"{NAMESPACE}.training_runs"
_RUN_STATES = f"{NAMESPACE}.run_states"
_LATEST_STATES_SQL = f"""
    WITH ended AS (SELECT * FROM {{{_RUN_STATES}}} WHERE status != 'RUNNING')
    SELECT * FROM ended
    UNION ALL SELECT * FROM {{{_RUN_STATES}}} ANTI JOIN ended USING (run_uuid) WHERE status = 'RUNNING'"""


@dataclass
class Run:
    """An active training run. Values added to ``metrics`` are logged when it ends."""

    parameters: dict[str, object]
    run_uuid: str = field(default_factory=lambda: uuid.uuid4().hex)
    metrics: dict[str, float] = field(default_factory=dict)
    status: str = "RUNNING"


@contextmanager
def tracked_run(
    warehouse: Warehouse, experiment: str, parameters: dict[str, object]
) -> Iterator[Run]:
    """Track the enclosed block as a run of ``experiment``, marked FINISHED on success or FAILED if it raises.

    Readers see the run as RUNNING until then, or permanently if its process is killed. Each state is written after
    its parameters or metrics, so reports never see a run without them.
    """
    run = Run(parameters)
    start_time = datetime.now(UTC)
    param_rows = [(run.run_uuid, key, str(value)) for key, value in parameters.items()]
    experiment_id, *_ = run_concurrently(
        warehouse.spark,
        lambda: _get_or_create_experiment(warehouse, experiment),
        lambda: _append_rows(warehouse, "run_params", param_rows),
        lambda: warehouse.exists(f"{NAMESPACE}.run_metrics")
        or _append_rows(warehouse, "run_metrics", []),
    )
    _append_rows(
        warehouse,
        "training_runs",
        [(run.run_uuid, experiment_id, run.status, start_time, None)],
    )
    try:
        yield run
        run.status = "FINISHED"
    except BaseException:
        run.status = "FAILED"
        raise
    finally:
        end_time = datetime.now(UTC)
        _append_rows(
            warehouse,
            "run_metrics",
            (
                (run.run_uuid, key, value, end_time)
                for key, value in run.metrics.items()
            ),
        )
        _append_rows(
            warehouse,
            "training_runs",
            [(run.run_uuid, experiment_id, run.status, start_time, end_time)],
        )


def import_runs(warehouse: Warehouse, data_dir: str) -> None:
    """Initialize the tracking store from another store's four tables. Raise ``LakeError`` if any already exists."""
    if any(warehouse.exists(f"{NAMESPACE}.{table}") for table in TABLE_NAMES):
        raise LakeError(
            "The lake already has recorded runs, whose experiment numbers could clash"
        )
    spark = warehouse.spark
    parallel_map(
        spark,
        lambda table: _store(warehouse, table, read_table(spark, data_dir, table)),
        TABLE_NAMES,
    )


def _get_or_create_experiment(warehouse: Warehouse, name: str) -> int:
    """Return the experiment's ID, creating the experiment if it does not exist."""
    experiment_id = max_id = None
    if warehouse.exists(f"{NAMESPACE}.experiments"):
        id_column = F.col("experiment_id")
        experiments = warehouse.read(f"{NAMESPACE}.experiments")
        experiment_id, max_id = experiments.agg(
            F.max(F.when(F.col("name") == name, id_column)), F.max(id_column)
        ).first()
    if experiment_id is None:
        experiment_id = (max_id or 0) + 1
        _append_rows(warehouse, "experiments", [(experiment_id, name, "active")])
    return experiment_id


def _append_rows(warehouse: Warehouse, table: str, rows: Iterable[Sequence]) -> None:
    _store(
        warehouse,
        table,
        create_local_df(warehouse.spark, rows, TABLE_SCHEMAS[table]).coalesce(1),
    )


def _store(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    if f"{NAMESPACE}.{table}" != _RUNS:
        warehouse.append(f"{NAMESPACE}.{table}", df)
    elif warehouse.exists(_RUNS) and warehouse.describe(_RUNS).view:
        warehouse.append(_RUN_STATES, df)
    else:
        # Earlier runs may be stored in a plain table rather than behind the view; migrate them if so.
        warehouse.replace(
            _RUN_STATES,
            warehouse.read(_RUNS).union(df) if warehouse.exists(_RUNS) else df,
        )
        warehouse.create_view(_RUNS, _LATEST_STATES_SQL)
