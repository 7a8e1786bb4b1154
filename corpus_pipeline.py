"""Convert raw documents to token ids: filter, deduplicate, pseudonymize, mix and encode.

Every stage takes a session, the previous stage's output, and the data directory. All but the last
return the same columns as ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from bandwatch.llm.byte_pairs import encode_texts
from bandwatch.llm.frames import materialize
from bandwatch.llm.mixing import (
    lowercase_ratio,
    build_mixed_corpus,
    round_robin_weights,
)
from bandwatch.llm.near_duplicates import drop_near_duplicates
from bandwatch.llm.pseudonyms import pseudonymize_corpus
from bandwatch.llm.quality_rules import drop_low_quality
from bandwatch.llm.queries import (
    SOURCE_WEIGHTS,
    load_default_vocabulary,
    get_pseudonym_key,
    read_corpus_table,
)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with thresholds calibrated on ``labels``."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII using the session's pseudonym key."""
    return pseudonymize_corpus(docs, get_pseudonym_key(spark))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, with one row per copy."""
    return build_mixed_corpus(
        docs, round_robin_weights(*SOURCE_WEIGHTS), lowercase_ratio()
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mixed corpus as token ids."""
    encoded = encode_texts(
        docs, load_default_vocabulary(), carry=["doc_id", "lang", "source"]
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_dedup", keep_one_per_group),
    ("pii", replace_personal_data),
    ("mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
