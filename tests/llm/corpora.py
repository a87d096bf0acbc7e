"""Helpers for small test corpora. All text is synthetic, generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th ing er ed ou wh st ly ea nd".split(),
    "de": "sch ein ung ü keit pf ie tz ach ß".split(),
    "fr": "eau é oi ment è aux ç ier que ai".split(),
}
# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = """
    doc version seq pos start end runs first group unit count label features raw layout node row
    batch prefix seed root place cell id
""".split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``DOCUMENT_SCHEMA``, padding missing trailing values with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_dataframe(spark, DOCUMENT_SCHEMA, padded_rows).repartition(
        n_partitions
    )


def with_passthrough_columns(df: DataFrame) -> DataFrame:
    """Add columns that an operator must pass through unchanged."""
    extra_columns = {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, "a.b")}
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))})


def assert_passthrough_preserved(rows: list) -> None:
    assert rows
    for row in rows:
        assert all(row[name] == name for name in (*INTERNAL_COLUMN_NAMES, "a.b"))
        assert row["tags"] == {"k": 1}


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
