"""Helpers for building and checking small synthetic test corpora."""

import random

import duckdb

from tests.comparing import assert_same_rows

SYLLABLES = "ka lo mi ne su ta ri po ve du ba zi".split()


def generate_words(seed, count, syllables=SYLLABLES):
    """Return a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def text(*parts):
    return " ".join(word for part in parts for word in part)


def replace_words(words, positions, prefix="x"):
    return [
        f"{prefix}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential doc_id values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)


def assert_matches_statement(result, data_dir, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
