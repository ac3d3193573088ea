"""Synthetic texts and DataFrame helpers for the text operator tests."""

import string
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plain_sql import plain_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two   spaces\tand\r\nbreaks \x0b\x0c ",
    "It's ÉLAN, Straße; naïve?! e\u0301 \u0301 İ ΟΔΟΣ 12,5",
    "日本語のテキスト 🙂 no\u00a0break\u2028line \x00 \x85",
    "<|endoftext|> <|ENDOFTEXT|>, x<|startoftext|>y <s> ▁marked ▁▁ word▁",
    " " * 70 + "x" * 3_000,
    "same text",
    "same text",
]


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random six-letter words. Duplicates are possible but rare."""
    rng = Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def table(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with schema ``(doc_id, text)``."""
    return table(spark, rows, doc_id="int64", text="string")


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case rows, plus a long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(2_000, 0) * 20)]))
    return [*rows, rows[3], (4, "another text under a used id"), (None, "no id")]


def run_reference_sql(query_name: str, source: str) -> list[tuple]:
    """Run one of the library's SQL queries in DuckDB against the source's text tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(plain_sql(query_name)).fetchall()
