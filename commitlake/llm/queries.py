"""Predefined queries with the signature ``(spark, data_dir)``, each running one operator on its full input table.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``conversations`` (conv_id, turn, role, text). Queries that train a model exclude some documents from training,
selected by the CRC-32 of their id, and flag them as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm.chat import format_chats
from commitlake.llm.decontamination import find_overlaps
from commitlake.llm.exact_dedup import mark_exact_duplicates
from commitlake.llm.language import LanguageModel
from commitlake.llm.license_templates import NAME
from commitlake.llm.licenses import scan_licenses
from commitlake.llm.packing import SEQUENCE_LENGTH, EOS_TOKEN_ID, pack_pieces
from commitlake.llm.quality import RuleEnsemble
from commitlake.llm.sharding import write_shards
from commitlake.llm.simhash import cluster_near_duplicates
from commitlake.llm.tokens import tokenize_and_chunk, tokenizer_path
from commitlake.llm.toxicity import ToxicityModel
from commitlake.operators.skew import repartition_for_parallelism
from commitlake.scratch import new_scratch_path
from commitlake.sources.tables import table_path

SHARDS = 8
TOKENIZER = "byte_bpe_50k.json"
GOOD_FROM, TOXIC_FROM = 0.7, 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as eight shuffled shards of equal row counts, and return a manifest of the written rows."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return write_shards(
        documents, new_scratch_path(spark, "shards"), SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document. The base columns cover name-only matches of the four most common ones."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["confidence"] == NAME)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles of every conversation and render it as ChatML."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a rule ensemble trained on 75% of the labels."""
    held_out = _is_held_out(folds=4, fold=2)
    documents = _read_documents(spark, data_dir)
    model = RuleEnsemble.fit(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _apply_threshold(model.score(documents), held_out, GOOD_FROM)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates and identify the document to keep from each group."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and longest overlap."""
    overlaps = find_overlaps(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlaps.selectExpr(
        "doc_id",
        "size(overlaps) > 0 AS contaminated",
        "bigint(size(array_distinct(overlaps.item_id))) AS n_items",
        "coalesce(array_max(overlaps.equal_words), 0) AS longest_overlap",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a frequency model trained on 80% of the documents."""
    held_out = _is_held_out(folds=5, fold=0)
    documents = _read_documents(spark, data_dir)
    pred = LanguageModel.fit(documents.filter(~held_out)).identify(F.col("text"))
    return documents.select(
        "doc_id",
        held_out,
        pred["lang"].alias("lang_pred"),
        pred["score"].alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each chunk with its checksum and position."""
    chunks = tokenize_and_chunk(
        _read_documents(spark, data_dir),
        tokenizer_path(TOKENIZER),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on 80% of the labels."""
    held_out = _is_held_out(folds=5, fold=0)
    documents = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _apply_threshold(model.score(documents), held_out, TOXIC_FROM)


QUERIES = {
    query.__name__: query
    for query in (
        predicted_languages,
        quality_scores,
        toxicity_scores,
        license_scan,
        exact_copies,
        near_copies,
        benchmark_leaks,
        formatted_chats,
        packed_pieces,
        shuffled_shards,
    )
}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out(folds: int, fold: int) -> Column:
    return F.expr(f"crc32(binary(string(doc_id))) % {folds} <=> {fold}").alias(
        "held_out"
    )


def _apply_threshold(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
