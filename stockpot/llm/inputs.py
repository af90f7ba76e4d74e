"""Read corpus tables, stored as ``<name>.parquet`` in one data directory, and locate vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from stockpot.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, file_name)
