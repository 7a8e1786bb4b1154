"""Queries that run each operator with standard settings on a directory of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from bandwatch.llm.byte_pairs import decode_ids, encode_texts
from bandwatch.llm.licenses import scan_licenses
from bandwatch.llm.mixing import lowercase_ratio, mix_sources, round_robin_weights
from bandwatch.llm.near_duplicates import find_near_duplicate_groups
from bandwatch.llm.neighbors import build_index, search_index
from bandwatch.llm.pseudonyms import pseudonymize
from bandwatch.llm.quality_rules import evaluate_quality
from bandwatch.llm.repeats import remove_repeats
from bandwatch.llm.resampling import select_labelled_target, importance_resample
from bandwatch.llm.style_trees import extract_main_text
from bandwatch.llm.vocabulary import Vocabulary
from bandwatch.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.bandwatch.pseudonyms.secret"
_TRIAL_KEY = "a public key, for trials only"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config.

    If unset, falls back to a publicly known key, which lets anyone reverse the pseudonyms.
    """
    return spark.conf.get(PSEUDONYM_KEY_CONF, _TRIAL_KEY)


def load_default_vocabulary(vocab_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``vocab_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.read(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with round-robin source weights 5, 2, 1."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        documents, round_robin_weights(*SOURCE_WEIGHTS), lowercase_ratio()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% similarity of five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's duplicate spans of 100+ bytes and hash the remaining bytes."""
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, replacement count and PII types."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pseudonymize(documents, get_pseudonym_key(spark)).select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        sort_array(array_distinct("replaced.kind")).alias("kinds"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known license texts and notices in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbors of those whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents selected by resampling toward high-quality, non-toxic text.

    The sampling fraction equals the fraction of positive quality labels.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    target_labels = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    (fraction,) = labels.select(coalesce(avg("quality"), lit(1.0))).first()
    return importance_resample(
        documents, select_labelled_target(documents, target_labels), fraction
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures and whether it passes rules calibrated per language."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(documents, read_corpus_table(spark, data_dir, "labels"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded = encode_texts(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    summary_columns = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2(concat_ws(",", col("ids").cast("array<string>")), 256),
    }
    decoded = decode_ids(
        encoded.withColumns(summary_columns),
        vocabulary,
        carry=["doc_id", *summary_columns],
    )
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")
