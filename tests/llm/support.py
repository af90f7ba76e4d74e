"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two Words",
    "1234 ?! 5678",
    "nul\x00byte \x1c\x1f\x85\xa0 　 end",
    "É é é İ ΣΊΣΥΦΟΣ ß 味噌 🍲 it's they'll <|endoftext|>",
    "same " * 3000,
    "z" * 30_000,
]


def generate_text(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[table_name], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[table_name]),
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns that collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*column_names, "odd.`name")})


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def query_corpus(data_dir: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.execute(query).fetchall()
