"""Parse raw container log lines into log entries, multiline records and stage runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import evaluate_once
from commitlake.functions.strict_json import get_string_field, with_strict_json
from commitlake.functions.times import parse_rfc3339, seconds_between, utc_date
from commitlake.operators.lookup import LookupTable
from commitlake.operators.skew import running_max

# A container belongs to the platform if its name contains one of these keywords.
PLATFORM_KEYWORDS = (
    "analytics",
    "platform",
    "pipeline",
    "dbt",
    "mlflow",
    "postgres",
    "minio",
    "grafana",
    "loki",
    "promtail",
)
JOB_LABEL = "docker"
MAX_DELAY_HOURS = 168

# Log message markers for the start and successful completion of a batch stage.
STAGE_START_PREFIX = "Starting "
STAGE_SUCCESS_MARKER = "Completed Successfully"

# Batch job log lines start with the header "YYYY-MM-DD hh:mm:ss | LEVEL | ".
_HEADER_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \| ([A-Z]+) \| "


def build_log_entries(lines: DataFrame) -> DataFrame:
    """Build log entries from platform container lines that arrived at most a week late.

    Level, message and timestamp are parsed from JSON object lines. Other lines keep their text and arrival time.
    Lateness is measured against each line's arrival time, so batch and streaming results match in any row order.
    """
    return (
        _with_json_fields(lines.filter(_is_platform_container()))
        .filter(~_is_too_old())
        .selectExpr(
            "entry_id",
            "ts",
            "arrived_at",
            "if(startswith(container_name, '/'), substring(container_name, 2), container_name) AS container_name",
            "image",
            "container_id",
            "stream",
            f"'{JOB_LABEL}' AS job",
            "level",
            "message",
        )
    )


def build_drop_report(lines: DataFrame) -> DataFrame:
    """Count received, non-platform, too-old and stored lines per raw container name."""
    outcome = (
        F.when(~_is_platform_container(), "foreign")
        .when(_is_too_old(), "too_old")
        .otherwise("stored")
    )
    outcomes = _with_json_fields(lines, only=_is_platform_container()).select(
        "container_name", outcome.alias("fate")
    )
    return outcomes.groupBy("container_name").agg(
        F.count("*").alias("received"),
        F.expr("count_if(fate = 'foreign') AS foreign_lines"),
        F.expr("count_if(fate = 'too_old') AS too_old"),
        F.expr("count_if(fate = 'stored') AS stored"),
    )


def parse_text_lines(lines: DataFrame) -> DataFrame:
    """Parse pipe-delimited batch job lines, adding ``parsed``, ``ts``, ``level`` and ``message``.

    Other lines keep their text. A missing or invalid timestamp falls back to the arrival time.
    """
    header_ts = F.expr(
        "if(level IS NULL, NULL, try_cast(left(line, 19) || 'Z' AS TIMESTAMP))"
    )
    return lines.withColumn("level", _extract_header_level("line")).withColumns(
        {
            "parsed": F.isnotnull("level"),
            "ts": F.coalesce(header_ts, "arrived_at"),
            "message": _strip_header("line"),
        }
    )


def extract_errors(lines: DataFrame) -> DataFrame:
    """Extract error-level entries from ``lines``, reading the level from JSON or a pipe-delimited header."""
    # Pre-filter to parse only lines that contain "error" or JSON Unicode escapes that could encode it.
    entries = build_log_entries(
        lines.filter(
            F.lower("line").contains("error") | F.col("line").contains(r"\u00")
        )
    )
    level = F.coalesce("level", _extract_header_level("message"))
    message = F.when(F.isnull("level"), _strip_header("message")).otherwise(
        F.col("message")
    )
    return entries.filter(F.lower(level) == "error").select(
        "entry_id", "ts", "container_name", message.alias("message")
    )


def is_error_entry() -> Column:
    """Check whether a stored entry's level is "error" or, if the level is null, its message contains "ERROR"."""
    return F.expr("coalesce(lower(level) = 'error', contains(message, 'ERROR'))")


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each pipe-delimited header line with its continuation lines, such as a stack trace.

    Lines are only collected per record, where they have to be combined into one output value anyway.
    """
    is_header = F.col("line").rlike(_HEADER_PATTERN)
    raw_lines = lines.select("entry_id", "container_id", "arrived_at", "line")
    # Most containers never log a header, so filter them out to avoid sorting their lines.
    containers = raw_lines.groupBy("container_id").agg(
        F.count("*").alias("size"), F.bool_or(is_header).alias("headed")
    )
    containers_with_headers = LookupTable(
        containers.filter("headed"), ["container_id"], load="size"
    )
    candidate_lines = containers_with_headers.attach_to(raw_lines, how="inner").select(
        *raw_lines.columns
    )
    records = (
        _assign_sections(candidate_lines, opens=is_header)
        .groupBy("container_id", "section")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(arrived_at, entry_id, line))) AS lines"
            )
        )
    )
    first_line = F.col("lines")[0]
    return records.select(
        first_line["entry_id"].alias("entry_id"),
        "container_id",
        first_line["arrived_at"].alias("arrived_at"),
        _extract_header_level(first_line["line"]).alias("level"),
        F.size("lines").cast("long").alias("line_count"),
        _strip_header(F.array_join("lines.line", "\n")).alias("record_text"),
    )


def extract_stage_runs(lines: DataFrame) -> DataFrame:
    """Pair each batch stage start with the first error or success event before the container's next start."""
    message = F.col("message")
    event = (
        F.when(message.startswith(STAGE_START_PREFIX), "started")
        .when(F.col("level") == "ERROR", "failed")
        .when(message.contains(STAGE_SUCCESS_MARKER), "succeeded")
    )
    stage = F.expr(
        f"if(event = 'started', substring(message, {len(STAGE_START_PREFIX) + 1}), NULL) AS stage"
    )
    events = (
        parse_text_lines(lines.filter(F.col("line").rlike(_HEADER_PATTERN)))
        .withColumn("event", evaluate_once(event))
        .filter("event IS NOT NULL")
        .select("entry_id", "container_id", "arrived_at", "event", stage)
        .distinct()
    )
    runs = (
        _assign_sections(events, opens=F.col("event") == "started")
        .groupBy("container_id", "section")
        .agg(
            F.expr("min(struct(arrived_at, entry_id, stage)) AS start"),
            F.expr(
                "min(struct(arrived_at, entry_id, event)) FILTER (WHERE event != 'started') AS ending"
            ),
        )
    )
    return runs.select(
        "start.entry_id",
        "container_id",
        "start.stage",
        F.col("start.arrived_at").alias("started_at"),
        F.col("ending.arrived_at").alias("ended_at"),
        F.expr("coalesce(ending.event, 'unfinished') AS outcome"),
        seconds_between("start.arrived_at", "ending.arrived_at").alias(
            "duration_seconds"
        ),
    )


def summarize_stage_durations(runs: DataFrame) -> DataFrame:
    """Aggregate ``extract_stage_runs`` output into outcome counts and successful-run durations per stage and UTC day."""
    duration = F.when(F.col("outcome") == "succeeded", F.col("duration_seconds"))
    return runs.groupBy("stage", utc_date("started_at").alias("run_date")).agg(
        F.count("*").alias("runs"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in ("succeeded", "failed", "unfinished")
        ),
        F.avg(duration).alias("avg_seconds"),
        F.max(duration).alias("max_seconds"),
    )


def _is_platform_container() -> Column:
    contains_keyword = " OR ".join(
        f"contains(container_name, '{keyword}')" for keyword in PLATFORM_KEYWORDS
    )
    return F.expr(f"coalesce({contains_keyword}, false)")


def _is_too_old() -> Column:
    return F.expr(
        f"unix_micros(arrived_at) - unix_micros(ts) > {MAX_DELAY_HOURS * 3_600_000_000}"
    )


def _with_json_fields(lines: DataFrame, only: Column | bool = True) -> DataFrame:
    """Add ``ts``, ``level`` and ``message``, parsing JSON on rows where ``only`` is true."""
    line = F.col("line")
    json_fields = F.col("members")
    json_text = F.when(line.rlike(r"\A\s*\{") & only, line)
    parsed = with_strict_json(
        lines,
        "members",
        json_text,
        "STRUCT<level: STRING, message: STRING, time: STRING>",
    )
    timestamped = parsed.withColumn(
        "ts",
        evaluate_once(F.coalesce(parse_rfc3339(json_fields["time"]), "arrived_at")),
    )
    return timestamped.withColumns(
        {
            "level": get_string_field(line, json_fields, "level"),
            "message": F.coalesce(get_string_field(line, json_fields, "message"), line),
        }
    )


def _extract_header_level(text: Column | str) -> Column:
    return F.nullif(F.regexp_extract(text, _HEADER_PATTERN, 1), F.lit(""))


def _strip_header(text: Column | str) -> Column:
    return F.regexp_replace(text, _HEADER_PATTERN, "")


def _assign_sections(lines: DataFrame, opens: Column) -> DataFrame:
    """Add ``section`` by forward-filling, per container, the arrival time and entry ID of lines matching ``opens``.

    Lines before a container's first section are dropped.
    """
    order_by = ["arrived_at", "entry_id"]
    section_starts = {"section": F.when(opens, F.struct(*order_by))}
    return running_max(lines, section_starts, ["container_id"], order_by).filter(
        "section IS NOT NULL"
    )
