"""Tokenize documents and split them into chunks that fit a training sequence."""

import functools
import json
import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from commitlake.llm.arrays import expand_ranges, lengths_to_offsets
from commitlake.llm.words import slice_text_batch

TOKEN_TYPE = np.dtype("<u4")
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into chunks of at most ``max_length`` tokens.

    Only a document's first chunk can be shorter. Each chunk has its ``doc_id``, a zero-based index (``piece``), its
    token ``start`` and ``length`` within the document, and ``token_ids`` as little-endian uint32 values readable
    with ``numpy.frombuffer``. The tokenizer's JSON file is read on the driver and serialized with the tasks.

    Null or empty text yields only ``eos_id``, and long texts are not truncated. Duplicate rows and null ids are
    chunked normally. Empty input returns no rows. Extra columns are ignored, regardless of their names.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ranks = merge_ranks(json.loads(tokenizer_json))
    schema = StructType.fromDDL(
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, token_ids BINARY"
    )
    arrow_schema = to_arrow_schema(schema)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(tokenizer_json, ranks)
        eos = np.array([eos_id], TOKEN_TYPE)
        for sub_batch in (
            batch[span] for batch in batches for span in slice_text_batch(batch["text"])
        ):
            doc_tokens = [
                np.concatenate([encode(text), eos])
                for text in sub_batch["text"].to_pylist()
            ]
            doc_lengths = np.array([len(tokens) for tokens in doc_tokens])
            chunk_counts = -(-doc_lengths // max_length)
            doc_indices, chunk_indices = expand_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            stops = (
                doc_lengths[doc_indices]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_length
            )
            starts = np.maximum(stops - max_length, 0)
            byte_offsets = lengths_to_offsets((stops - starts) * TOKEN_TYPE.itemsize)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(np.concatenate(doc_tokens)),
            ]
            token_ids = pa.Array.from_buffers(
                pa.large_binary(), len(chunk_indices), buffers
            )
            columns = [
                sub_batch["doc_id"].take(doc_indices),
                chunk_indices,
                starts,
                stops - starts,
                token_ids,
            ]
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)

    return documents.selectExpr("doc_id", "coalesce(text, '') AS text").mapInArrow(
        tokenize, schema
    )


def build_encoder(
    tokenizer_json: str, ranks: dict[bytes, int] | None
) -> Callable[[str], np.ndarray]:
    """Build an encoder that returns the same ids as the ``tokenizers`` library, without adding special tokens.

    Given ``ranks`` from ``merge_ranks``, it applies the same merges with ``tiktoken``, which is over four times as
    fast and uses far less memory on long texts.
    """
    load_tokenizer = functools.cache(lambda: Tokenizer.from_str(tokenizer_json))
    added_tokens = {
        token["content"]: token["id"]
        for token in json.loads(tokenizer_json)["added_tokens"]
    }
    fast_encoder = ranks and tiktoken.Encoding(
        "own",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )

    def encode(text: str) -> np.ndarray:
        if fast_encoder:
            # tiktoken's regex engine fails on a million consecutive spaces; fall back to tokenizers.
            with suppress(ValueError):
                return fast_encoder.encode_to_numpy(text, allowed_special="all")
        return np.array(
            load_tokenizer().encode(text, add_special_tokens=False).ids, TOKEN_TYPE
        )

    return encode


def merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE tokenizer with ids in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [config.get(key) for key in ("normalizer", "truncation", "padding")]
    unsupported += [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        token[key]
        for token in config["added_tokens"]
        for key in ("lstrip", "rstrip", "single_word")
    ]
    unsupported += [not token["special"] for token in config["added_tokens"]]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    # The vocabulary represents printable bytes as themselves and the rest as code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + i): byte
        for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
