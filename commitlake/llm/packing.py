"""Pack tokenised documents into fixed-capacity sequences, using exact complements first and then best fit."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.documents import with_row_struct
from commitlake.llm.packing_plan import PackingPattern, plan_sequences
from commitlake.llm.tokens import tokenize_and_chunk
from commitlake.operators.skew import running_sum
from commitlake.scratch import materialize
from commitlake.sources.tables import create_local_df

SEQUENCE_LENGTH = 2_048
EOS_TOKEN_ID = 0
_SLOT_SCHEMA = "length BIGINT, first_rank BIGINT, stop_rank BIGINT, copies BIGINT, first_sequence BIGINT, first_offset BIGINT"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split documents with ``tokenize_and_chunk`` and pack the chunks with ``pack_pieces``, keeping their tokens."""
    return pack_pieces(
        tokenize_and_chunk(documents, tokenizer_file, capacity, end_id), capacity
    )


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    The whole corpus is planned at once, from a histogram of at most ``capacity`` lengths. Chunks of each length are
    ranked in parallel, even when lengths are skewed, and a chunk's rank determines its slot in the broadcast plan.

    Chunks of equal length are ordered by a hash of ``doc_id`` and ``piece``, so the result does not depend on
    partitioning. Duplicate rows and null ids each get their own slot. A null or out-of-range length raises an error.
    Empty input returns no rows. Existing ``sequence_id`` and ``offset`` columns are replaced; all other columns are
    preserved, regardless of name.
    """
    sort_key = F.xxhash64("doc_id", "piece").alias("draw")
    row_id = F.monotonically_increasing_id().alias("number")
    staged = materialize(
        with_row_struct(
            chunks, F.zeroifnull("length").alias("length"), sort_key, row_id
        ),
        "zstd",
    )
    plan = plan_sequences(
        dict(staged.groupBy("length").count().take(capacity + 1)), capacity
    )
    # Each pattern exhausts a length or splits another pattern, so the pattern count is bounded by the capacity.
    slots = F.broadcast(
        create_local_df(chunks.sparkSession, _generate_slots(plan), _SLOT_SCHEMA)
    )
    ranked = running_sum(
        staged.drop("row"),
        {"rank": F.lit(1)},
        ["length"],
        ["draw"],
        include_current=False,
    )
    assignments = (
        ranked.join(slots, "length")
        .filter("rank >= first_rank AND rank < stop_rank")
        .selectExpr(
            "number",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    cols = [
        F.col("row")[name].alias(name)
        for name in chunks.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return staged.join(assignments, "number").select(*cols, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output by ``sequence_id`` into its ``token_ids`` and their source ``pieces``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.transform("parts", lambda part: part.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )


def _generate_slots(plan: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row per pattern and length, with its range of chunk ranks and starting position."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, copies in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * repeats, copies, sequence_id, offset
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
