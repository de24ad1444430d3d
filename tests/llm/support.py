"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.sources.tables import create_local_df
from tests.support import collect_records

SYLLABLES = {
    "north": "bra dok fen grim hul skar tor vik".split(),
    "south": "lía mo ña pe rú sa te zo".split(),
    "east": "ва до ли ми но ру ск ще".split(),
}
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    bucket component count document draw entries features fingerprint first group_size keep_id key label length matches
    number overlaps part place probability rank row score text_sha256 total values words""".split()


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate sentences of seeded random words built from the language's syllables."""
    rng = random.Random(f"{language} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


LONG_TEXT = generate_text("long", 320_000)
# Nulls, empty and blank texts, a text larger than a worker's batch, a duplicate row, and ties on id and on text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (6, generate_text(6, 40)),
    (6, generate_text("another six", 40)),
    (7, generate_text(6, 40)),
    (None, generate_text("no id", 40)),
    (None, generate_text("no id either", 40)),
    (None, None),
    (-8, "ÀÉ ß İ 漢字 🙂 \x00 a b c"),
]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the columns declared in the ``extra_schema`` DDL string."""
    return create_local_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id BIGINT, text STRING", extra_schema])),
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMN_NAMES``, a non-orderable map column, and one whose name needs quoting."""
    extra_columns = {
        name: F.lit(f"my {name}")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(
        {
            **extra_columns,
            "metadata": F.expr("map('k', 1)"),
            "a.b c": F.expr("int(NULL)"),
        }
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row.values()) for row in collect_records(df))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [(value is None, str(value)[:400]) for value in row],
    )
