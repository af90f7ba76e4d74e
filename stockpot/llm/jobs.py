"""End-to-end jobs that run this package's operators on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    crc32,
    length,
    lit,
    lpad,
    sha2,
    size,
    substring,
    translate,
)

from stockpot.llm.byte_tokens import ByteTokenizer
from stockpot.llm.decontamination import find_quotes
from stockpot.llm.inputs import read_corpus_table, vocabulary_path
from stockpot.llm.jaccard_join import jaccard_components
from stockpot.llm.katz_training import train_katz
from stockpot.llm.language_id import identify_language, train_language_model
from stockpot.llm.line_dedup import remove_boilerplate
from stockpot.llm.pseudonyms import derive_corpus_key, pseudonymize
from stockpot.llm.text_encoder import TextEncoder
from stockpot.llm.token_shards import write_token_shards
from stockpot.llm.warc_reader import read_warc, resolve_revisits
from stockpot.llm.warc_writer import write_warc
from stockpot.sources.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 2


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, read them back, and return each page's payload and record metadata."""
    folder = folder or new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = resolve_revisits(
        read_warc(spark, folder).withColumns(payload_columns).drop("payload"),
        list(payload_columns),
    )
    digest = _hex_to_base32(col("payload_digest")).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def shard_token_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token id shards, fetch each through the index, and return its offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoder = TextEncoder(
        spark,
        vocabulary_path(WORD_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    shards = write_token_shards(
        docs, folder or new_scratch_path(spark, "token-shards"), encoder
    )
    return shards.fetch(docs).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def pseudonymize_documents(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Replace the PII in every document with pseudonyms. If no key is given, derive one from the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pseudonymized = pseudonymize(docs, derive_corpus_key(docs) if key is None else key)
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_pseudonyms"),
        "pseudonyms",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model with a 25% holdout, then predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def score_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a trigram model with a 10% holdout, then score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=10)
    model = train_katz(
        docs.filter(~held_out), folder or new_scratch_path(spark, "katz-model")
    )
    metadata_columns = {
        "held_out": held_out,
        "train_tokens": lit(model.n_training_tokens).cast("long"),
    }
    scores = model.score(docs).withColumns(metadata_columns)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def round_trip_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of its token ids and decoded bytes."""
    tokenizer = ByteTokenizer(spark, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded = tokenizer.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents")
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in four or more sources from every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_boilerplate(docs).select("doc_id", "text", "n_lines_removed")


def find_benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item that it quotes."""
    return find_quotes(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _hex_to_base32(sha1: Column) -> Column:
    """Convert 40 hex digits to RFC 4648 base32, mapping each chunk of ten digits to eight characters."""
    chunks = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
