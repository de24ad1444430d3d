"""Parse commit API responses into commit documents and failed requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.strict_json import extract_json_objects, with_strict_json
from commitlake.functions.times import format_utc_iso
from commitlake.operators.lookup import LookupTable
from commitlake.schemas import COMMITS, DOCUMENT_SCHEMA, FAILURES
from commitlake.scratch import materialize


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``documents``, or with a ``reason`` if the request failed.

    A request succeeds if its status code is below 400 and its body is a single complete JSON array.
    """
    status, body = F.col("status_code"), F.col("body")
    parsed = with_strict_json(
        pages, "elements", F.when(status < 400, body), "ARRAY<STRING>"
    )
    failure_reason = (
        F.when(status.isNull(), "no_answer")
        .when(status >= 400, "http_error")
        .when(F.col("elements").isNull(), "bad_body")
    )
    documents = extract_json_objects(body, F.col("elements"))
    return parsed.withColumns({"reason": failure_reason, "documents": documents}).drop(
        "body", "elements"
    )


def build_landing_lines(parsed_pages: DataFrame) -> DataFrame:
    """Build one JSON ``line`` per fetched commit or failed request, distinguished by ``kind``.

    Commits keep all their fields and gain the source repository and ingestion timestamp. ``document`` holds the
    typed fields of ``DOCUMENT_SCHEMA``. Both kinds share one DataFrame so they can be written in a single pass.
    """
    provenance = F.struct(
        F.col("repository").alias("source_repository"),
        format_utc_iso("fetched_at").alias("ingestion_timestamp"),
    )
    tagged = parsed_pages.select(
        F.expr(f"if(reason IS NULL, '{COMMITS}', '{FAILURES}') AS kind"),
        F.expr(
            "coalesce(documents, array(to_json(struct(request_id, status_code, reason)))) AS objects"
        ),
        F.to_json(provenance).alias("provenance"),
    )
    # Strip the closing brace by byte offset to avoid counting the document's characters twice.
    merged_json = "string(substring(binary(object), 1, octet_length(object) - 1)) || ',' || substring(provenance, 2)"
    return tagged.select(
        "kind", "provenance", F.explode("objects").alias("object")
    ).select(
        "kind",
        F.expr(f"if(object = '{{}}', provenance, {merged_json}) AS line"),
        F.from_json("object", DOCUMENT_SCHEMA).alias("document"),
    )


def get_failed_requests(parsed_pages: DataFrame) -> DataFrame:
    """Return failed requests, flagging whether another request for the same repository succeeded."""
    # Materialize to avoid parsing every response body on both sides of the join.
    outcomes = materialize(
        parsed_pages.select("request_id", "repository", "status_code", "reason")
    )
    repo_stats = outcomes.groupBy("repository").agg(
        F.expr("bool_or(reason IS NULL) AS recovered"),
        F.count("reason").alias("failures"),
    )
    failed = outcomes.filter("reason IS NOT NULL")
    return (
        LookupTable(repo_stats, ["repository"], load="failures")
        .attach_to(failed, ["request_id"])
        .drop("failures")
    )


def build_fetch_report(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """Report each repository's ``fetch_pages`` outcome with its document and merge counts from ``landed``."""
    outcomes = parse_pages(pages).selectExpr(
        "repository", "attempts", "status_code", "ifnull(reason, 'ok') AS outcome"
    )
    counts = landed.groupBy(F.col("source_repository").alias("repository")).agg(
        F.count("*").alias("documents"),
        F.expr("count_if(array_size(parents) > 1) AS merges"),
    )
    return outcomes.join(counts, "repository", "left").fillna(
        0, ["documents", "merges"]
    )
