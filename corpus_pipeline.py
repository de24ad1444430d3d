"""Corpus pipeline: language filtering, exact and near deduplication, benchmark decontamination and sequence packing.

Each stage takes a session, the output of the previous stage, and the input table directory. All stages except the
last only filter rows, preserving every column regardless of its name or null values. Long texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm.decontamination import drop_contaminated
from commitlake.llm.exact_dedup import drop_exact_duplicates
from commitlake.llm.language import LanguageModel, filter_by_language
from commitlake.llm.packing import pack_documents
from commitlake.llm.queries import TOKENIZER, read_corpus_table
from commitlake.llm.simhash import SimHash, drop_near_duplicates
from commitlake.llm.tokens import tokenizer_path
from commitlake.operators.skew import repartition_for_parallelism
from commitlake.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and keep the documents it classifies confidently.

    Drops texts that are null, empty or have no letters, and those where no language outscores all others combined.
    Duplicate rows get the same result. If no row has a ``lang``, every text containing a letter is kept.
    """
    docs = repartition_for_parallelism(docs)
    return filter_by_language(docs, LanguageModel.fit(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text counts as empty; duplicates and ties keep one row."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Texts with no words form one cluster; ties keep one."""
    return drop_near_duplicates(
        repartition_for_parallelism(docs), SimHash(shingle_words=3, max_distance=3)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage. Null and empty texts are kept; duplicates get the same result."""
    return drop_contaminated(
        repartition_for_parallelism(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its tokens, token checksum, sequence and offset in that sequence.

    A null or empty text becomes a single end-of-text token. Duplicate rows are packed separately.
    """
    packed_df = pack_documents(
        repartition_for_parallelism(docs), tokenizer_path(TOKENIZER)
    )
    return packed_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
