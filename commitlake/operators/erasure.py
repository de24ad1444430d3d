"""Apply personal data erasure requests to flattened commits and JSON documents.

A commit is deleted if its author is on the erasure list. If only its committer is, the committer's name and email
are set to null. Everything else is preserved: duplicates, messages, parent links and any other document fields.
"""

import json
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import evaluate_once
from commitlake.functions.text import WHITESPACE, strip
from commitlake.operators.lookup import LookupTable, position_salt
from commitlake.scratch import materialize

EMAIL_COLUMNS = ("author_email", "committer_email")
# Aggregate expressions over the output of ``ErasureList.mark``.
ERASURE_COUNT_EXPRS = (
    "count_if(to_delete) AS deleted",
    "count_if(to_anonymize) AS anonymized",
)

_EMAIL_SCHEMA = (
    "commit STRUCT<author: STRUCT<email: STRING>, committer: STRUCT<email: STRING>>"
)
# Maximum Bloom filter size for large lists, in 64-bit words. False positives affect performance, not correctness.
_FILTER_WORDS = 1 << 18


def normalize_email(email: Column) -> Column:
    """Normalize an email for matching: trim whitespace, lowercase ASCII letters and convert blanks to null."""
    return F.nullif(
        F.translate(
            strip(email, WHITESPACE), string.ascii_uppercase, string.ascii_lowercase
        ),
        F.lit(""),
    )


class ErasureList:
    """An erasure list of any size, built from an ``email`` column. Only hashes are stored, and nulls never match."""

    def __init__(self, emails: DataFrame):
        digests = (
            emails.select(_hash_email(F.col("email")).alias("_person"))
            .dropna()
            .distinct()
        )
        self._people = LookupTable(
            digests.withColumn("_listed", F.lit(True)), ["_person"]
        )
        self._filter = None
        if not self._people.is_broadcast:
            word_index, bitmask = _bloom_filter_entry(F.col("_person"))
            bloom_filter = self._people.rows.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
            self._filter = F.broadcast(materialize(bloom_filter))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``to_delete`` and ``to_anonymize`` flags to a file-backed DataFrame. Either email column may be absent.

        If the list is too large to broadcast, only rows that pass its Bloom filter are shuffled for the join.
        """
        if self._filter is None:
            return self._look_up(df)
        probed_df = df.withColumn("_suspect", F.lit(False))
        for column in (column for column in EMAIL_COLUMNS if column in df.columns):
            word_index, bitmask = _bloom_filter_entry(F.col("_person"))
            hashed_df = probed_df.withColumn(
                "_person", evaluate_once(_hash_email(F.col(column)))
            ).withColumn("_word", word_index)
            is_candidate = F.col("_suspect") | F.col("_bits").bitwiseAND(
                bitmask
            ).eqNullSafe(bitmask)
            joined_df = hashed_df.join(self._filter, "_word", "left")
            probed_df = joined_df.withColumn("_suspect", is_candidate).select(
                probed_df.columns
            )
        unmatched_df = probed_df.filter("NOT _suspect").selectExpr(
            "*", "false AS to_delete", "false AS to_anonymize"
        )
        return unmatched_df.unionByName(
            self._look_up(probed_df.filter("_suspect"))
        ).drop("_suspect")

    def _look_up(self, df: DataFrame) -> DataFrame:
        marked_df = df.withColumn("_salt", *position_salt())
        for column, flag in zip(
            EMAIL_COLUMNS, ("to_delete", "to_anonymize"), strict=True
        ):
            if column in df.columns:
                joined_df = self._people.attach_to(
                    marked_df.withColumn("_person", _hash_email(F.col(column))),
                    ["_salt"],
                )
                marked_df = joined_df.withColumn(
                    flag, F.col("_listed").isNotNull()
                ).drop("_person", "_listed")
            else:
                marked_df = marked_df.withColumn(flag, F.lit(False))
        return marked_df.withColumn(
            "to_anonymize", F.expr("to_anonymize AND NOT to_delete")
        ).drop("_salt")

    def mark_documents(self, documents: DataFrame) -> DataFrame:
        """Apply ``mark`` to commit documents stored as JSON strings in the ``value`` column."""
        parsed_df = documents.withColumn(
            "_emails", evaluate_once(F.from_json("value", _EMAIL_SCHEMA)["commit"])
        )
        emails = parsed_df.selectExpr(
            "*",
            "_emails.author.email author_email",
            "_emails.committer.email committer_email",
        )
        return self.mark(emails).drop("_emails", *EMAIL_COLUMNS)

    def count(self, df: DataFrame) -> tuple[int, int]:
        """Return the number of rows to delete and the number to anonymize."""
        return tuple(self.mark(df).selectExpr(*ERASURE_COUNT_EXPRS).first())


def erase_rows(marked_df: DataFrame) -> DataFrame:
    """Delete or anonymize flattened commits according to their erasure flags."""
    pii_columns = [
        column
        for column in ("committer_name", "committer_email")
        if column in marked_df.columns
    ]
    masked_columns = {
        column: F.when(~F.col("to_anonymize"), F.col(column)) for column in pii_columns
    }
    return (
        marked_df.filter("NOT to_delete")
        .withColumns(masked_columns)
        .drop("to_delete", "to_anonymize")
    )


def erase_documents(marked_df: DataFrame) -> DataFrame:
    """Delete or anonymize flagged documents. Only anonymized ones are reserialized; the rest keep their exact JSON."""

    def anonymize(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                raw_json and _anonymize_committer(raw_json)
                for raw_json in batch.to_pylist()
            ],
            pa.string(),
        )

    anonymized_json = F.arrow_udf(anonymize, "STRING")(
        F.when(F.col("to_anonymize"), F.col("value"))
    )
    retained_df = marked_df.filter("NOT to_delete").withColumn(
        "value", F.coalesce(anonymized_json, "value")
    )
    return retained_df.drop("to_delete", "to_anonymize")


def _anonymize_committer(raw_json: str) -> str:
    document = json.loads(raw_json)
    document["commit"]["committer"] |= {"name": None, "email": None}
    return json.dumps(document)


def _hash_email(email: Column) -> Column:
    return F.sha2(normalize_email(email), 256)


def _bloom_filter_entry(digest: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for an email digest."""
    hash_value = F.xxhash64(digest)
    # shiftleft takes the shift distance modulo 64, so the offsets need no masking.
    bit_offsets = (F.shiftright(hash_value, shift).cast("int") for shift in (40, 48))
    first_bit, second_bit = (
        F.call_function("shiftleft", F.expr("1L"), offset) for offset in bit_offsets
    )
    return F.pmod(hash_value, F.lit(_FILTER_WORDS)), first_bit.bitwiseOR(second_bit)
