"""SimHash near-duplicate detection: cluster documents transitively by the Hamming distance of their fingerprints."""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.graph.components import connected_components
from commitlake.llm.bk_trees import TREE_SIZE, find_near_duplicate_edges
from commitlake.llm.documents import (
    with_row_struct,
    document_key,
    deduplicate_by_key,
    row_hash,
)
from commitlake.llm.words import text_udf
from commitlake.operators.lookup import LookupTable
from commitlake.scratch import materialize

# Bit counts are summed as uint16, so shingles are processed in batches small enough to avoid overflow.
_SHINGLES_PER_BATCH = 60_000


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprint settings and the maximum Hamming distance between near-duplicates."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    # Controls how the search is partitioned; does not affect the result.
    tree_size: int = TREE_SIZE

    def fingerprint(self, text: Column) -> Column:
        """Return the 64-bit SimHash: each bit is set if more than half of the shingles' XXH64 hashes have it set.

        ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts.
        A text shorter than ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
        """

        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    self._fingerprint_of(text)
                    for text in texts.cast(pa.binary()).to_pylist()
                ],
                pa.int64(),
            )

        return text_udf(simhash, "BIGINT")(text)

    def _fingerprint_of(self, text: bytes) -> int:
        words = text.lower().split()
        shifted_words = [
            words[start:] for start in range(min(self.shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(self.seed)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )


def cluster_near_duplicates(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are clustered normally; long texts are not truncated.
    Duplicate rows and rows with the same id are all returned. ``component_id`` is null only if every id in the
    cluster is null. Empty input returns no rows. Extra columns are ignored, regardless of their names.
    """
    fingerprints = _compute_fingerprints(documents, settings)
    members = materialize(_cluster_fingerprints(fingerprints, settings))
    clusters = members.groupBy("component").agg(
        F.min("first.document.doc_id").alias("component_id"),
        F.count("*").alias("members"),
    )
    labelled = LookupTable(clusters, ["component"], load="members").attach_to(
        members, salt=["fingerprint"]
    )
    lookup = LookupTable(
        labelled.select("fingerprint", "component_id", "copies"),
        ["fingerprint"],
        load="copies",
    )
    return lookup.attach_to(
        fingerprints.select("document.doc_id", "fingerprint"), ["doc_id"]
    ).drop("copies")


def drop_near_duplicates(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns regardless of their names.

    Edge cases are handled as in ``cluster_near_duplicates``, except that exactly one row is kept when there are
    duplicate rows or ties on the id.
    """
    members = _cluster_fingerprints(
        _compute_fingerprints(documents, settings), settings
    )
    canonical_keys = (
        members.groupBy("component")
        .agg(F.min("first")["document"].alias("document"))
        .select("document")
    )
    deduped_df = deduplicate_by_key(
        with_row_struct(documents, document_key()), "document", row_hash()
    )
    return deduped_df.join(
        canonical_keys.hint("merge"), "document", "left_semi"
    ).select("row.*")


def _compute_fingerprints(documents: DataFrame, settings: SimHash) -> DataFrame:
    return materialize(
        documents.select(
            document_key(), settings.fingerprint(F.col("text")).alias("fingerprint")
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return each distinct ``fingerprint`` with its row count (``copies``), ``first`` document and ``component``."""
    sort_key = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct_df, settings.max_distance, settings.tree_size
        )
    )
    members = distinct_df.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return members.withColumn("component", F.coalesce("component", "fingerprint"))
