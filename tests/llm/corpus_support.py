"""Helpers for building small test corpora. All texts generated here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grandstand.llm.corpus import TABLES
from grandstand.statements import build_statement

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "One",
    "one",
    "a b",
    "\u00c9t\u00a0\u0130\U0001f3df\u2003x\0y",
    "x" * 70_000,
]
# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "row",
    "id",
    "size",
    "path",
    "count",
    "position",
    "site",
    "cut",
    "text_key",
    "score",
    "kind",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate alphabetic words with a skewed distribution: a few are frequent and many are rare."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        str(rank).translate(str.maketrans("0123456789", "aeioustrnl")) for rank in ranks
    )


def _to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            (column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()
        ),
    )


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "a"}
        for doc_id, text in enumerate(texts)
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(_to_arrow_table("documents", rows)).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("mine")))


def write_corpus(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a data directory. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_statement(data_dir: str, name: str) -> list[tuple]:
    """Run the named reference SQL in DuckDB over a data directory's documents and return the rows."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    return connection.execute(build_statement(name)).fetchall()
