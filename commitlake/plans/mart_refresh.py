"""Incremental mart refresh that writes only changed data.

New commits change the measures on all of their authors' earlier rows, so a materialized mart would need rewriting.
Instead, each day's loads are stored once as commits and as per-author totals, and the mart is a view joining the two.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import row_digest
from commitlake.functions.times import utc_ntz_literal
from commitlake.lake import MART_TABLE
from commitlake.operators import marts
from commitlake.operators.lookup import MAX_HOT_KEYS, MAX_SALT_BUCKETS, ROWS_PER_SLICE
from commitlake.plans.modelling import publish_staging
from commitlake.plans.stage_log import log, stage
from commitlake.sources.tables import create_local_df
from commitlake.sources.warehouse import Warehouse

# Both tables are partitioned by the ID of the ``refresh`` that wrote the rows, and have a ``load_day`` column.
COMMITS_TABLE = "analytics.mart_commits"
AUTHORS_TABLE = "analytics.mart_authors"
# Maps each load day to its published refresh. Replacing this table commits a refresh atomically.
LOADS_TABLE = "analytics.mart_loads"
_LOAD_SCHEMA = "load_day STRING, digest STRING, newest TIMESTAMP_NTZ, refresh STRING"


@stage("Mart Refresh")
def refresh_mart(warehouse: Warehouse, before: datetime | None = None) -> DataFrame:
    """Sync the mart with the raw table and return it, excluding new loads at or after ``before``.

    A single scan computes a digest per load day without shuffling the rows. Only new or changed days are written,
    and days no longer in the source are dropped. An interrupted refresh has no visible effect.
    """
    staged_df, loaded_at = publish_staging(warehouse), F.col("loaded_at")
    published = (
        {row[:2]: row for row in warehouse.read(LOADS_TABLE).collect()}
        if warehouse.exists(LOADS_TABLE)
        else {}
    )
    if before:
        watermark = max(
            (row.newest for row in published.values() if row.newest),
            default=datetime.min,
        )
        staged_df = staged_df.filter(
            (loaded_at < utc_ntz_literal(before))
            | (loaded_at <= utc_ntz_literal(watermark))
        )

    day_col = F.expr("coalesce(string(date(loaded_at)), 'undated')")
    refresh_id = uuid.uuid4().hex
    digest = F.concat_ws(
        " ", F.count("*"), F.sum(row_digest(staged_df.columns).cast("decimal(20)"))
    )
    current = {
        row[:2]: (*row, refresh_id)
        for row in staged_df.groupBy(day_col).agg(digest, F.max(loaded_at)).collect()
    }
    changed_days = [load_day for load_day, _ in current.keys() - published.keys()]
    log.info("%d of %d days are new or have changed", len(changed_days), len(current))

    def write_partition(table: str, df: DataFrame) -> None:
        partitions = (
            warehouse.describe(table).partitions if warehouse.exists(table) else {}
        )
        warehouse.replace_partitions(
            table,
            df,
            "refresh",
            partitions.keys() - {row.refresh for row in published.values()},
        )

    if current.keys() != published.keys() or not warehouse.exists(LOADS_TABLE):
        metadata_cols = {
            "load_day": day_col,
            "number": F.monotonically_increasing_id(),
            "refresh": F.lit(refresh_id),
        }
        write_partition(
            COMMITS_TABLE,
            staged_df.filter(day_col.isin(*changed_days)).withColumns(metadata_cols),
        )
        written_df = warehouse.read(COMMITS_TABLE).filter(
            F.col("refresh") == refresh_id
        )
        write_partition(
            AUTHORS_TABLE,
            marts.compute_author_totals(
                written_df, *marts.EMAIL_NAME_GRAIN, "load_day", "refresh"
            ),
        )
        warehouse.replace(
            LOADS_TABLE,
            create_local_df(
                warehouse.spark,
                (published.get(key, current[key]) for key in current),
                _LOAD_SCHEMA,
            ),
        )
    return warehouse.create_view(MART_TABLE, _mart_sql(staged_df.columns))


def _mart_sql(staged_columns: Sequence[str]) -> str:
    """Return the mart query over the published days. As in ``LookupTable``, the join is salted for hot email keys.

    Broadcast sizes are bounded: one row per calendar day, and a capped number of emails.
    """
    measures = [f"{measure} AS {name}" for measure, name in marts.MART_MEASURES.items()]
    return f"""
        WITH shown AS (SELECT load_day, refresh FROM {{{LOADS_TABLE}}}),
        totals AS (SELECT /*+ BROADCAST(shown) */ * FROM {{{AUTHORS_TABLE}}} SEMI JOIN shown USING (load_day, refresh)),
        busy AS (
            SELECT xxhash64(author_email) AS busy_email,
                int(least(ceil(sum(commits) / {ROWS_PER_SLICE}), {MAX_SALT_BUCKETS})) AS slices
            FROM totals GROUP BY 1 HAVING slices > 1 ORDER BY slices DESC, busy_email LIMIT {MAX_HOT_KEYS}),
        measured AS (SELECT author_email, {marts.AUTHOR_ROLLUP_SQL} FROM totals GROUP BY author_email, author_name),
        authors AS (
            SELECT /*+ BROADCAST(busy) */ measured.*, explode(sequence(0, coalesce(slices, 1) - 1)) AS slice
            FROM measured LEFT JOIN busy ON busy_email = xxhash64(author_email)),
        dealt AS (
            SELECT /*+ BROADCAST(shown, busy) */ *,
                pmod(hash(refresh, number), if(author_email IS NULL, {MAX_SALT_BUCKETS}, coalesce(slices, 1))) AS slice
            FROM {{{COMMITS_TABLE}}} SEMI JOIN shown USING (load_day, refresh)
            LEFT JOIN busy ON busy_email = xxhash64(author_email))
        SELECT {", ".join([*staged_columns, *measures, *marts.ENGAGEMENT_COLUMNS])}
        FROM dealt LEFT JOIN authors USING (author_email, slice)"""
