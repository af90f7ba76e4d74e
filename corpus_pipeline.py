"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns. Empty input produces empty output.

Unless ``BATCH_SETTING`` is already set on the session, stages that run Python lower it and do not restore it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from stockpot.llm.byte_tokens import ByteTokenizer
from stockpot.llm.decontamination import drop_contaminated
from stockpot.llm.inputs import read_corpus_table, vocabulary_path
from stockpot.llm.jaccard_join import drop_near_duplicates
from stockpot.llm.jobs import BYTE_VOCABULARY
from stockpot.llm.language_id import filter_by_language_score, train_language_model
from stockpot.llm.line_dedup import drop_boilerplate
from stockpot.llm.texts import BATCH_BYTES
from stockpot.sources.scratch import store

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Smaller than the default because executor heaps have reached their maximum size by the last stage.
BPE_CACHE_SIZE = 340_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on documents with a ``lang`` label and drop low-confidence documents.

    Documents with null text or no letters are also dropped. Without any labels, no language can be identified.
    """
    _limit_arrow_batch_size(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines found in four or more sources, and drop documents left with only whitespace.

    If a long text would be removed entirely, the copy with the smallest ID is kept intact.
    ``n_chars`` is updated to the cleaned length. Null texts are kept, and null sources are not counted.
    """
    cleaned_df = drop_boilerplate(docs)
    return cleaned_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping one row (smallest ID) per cluster."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table. Null texts are kept."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's byte-level BPE ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    _limit_arrow_batch_size(spark)
    return ByteTokenizer(
        spark, vocabulary_path(BYTE_VOCABULARY), remembered=BPE_CACHE_SIZE
    ).encode(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("jaccard_near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("byte_bpe", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the Python processing batch size to save executor memory, unless already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
