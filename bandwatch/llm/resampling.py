"""Importance resampling of documents toward a target distribution.

This follows Xie et al., "Data selection for language models via importance resampling" (2023).
Bag-of-n-grams models over hashed unigrams and bigrams are fitted to the target and the raw corpus.
A document's weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, log, xxhash64
from pyspark.sql.types import DoubleType

from bandwatch.llm.batches import Batches, rebatch_by_size
from bandwatch.llm.budgets import (
    is_within_budget,
    compute_budget_cutoffs,
    unique_sort_key,
)
from bandwatch.llm.frames import (
    skew_safe_join,
    carried,
    materialize,
    uniform,
    unpack_carried_columns,
)
from bandwatch.llm.words import hash_ngrams, text_or_empty, hash_words


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    fraction: float,
    *,
    n_buckets: int = 2**16,
    smoothing: float = 4.0,
    seed: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sample a ``fraction`` of ``documents`` (``doc_id``, ``text``) resembling the ``target`` texts.

    Both models count all word unigrams and bigrams, with A-Z lower-cased, in ``n_buckets`` hash
    buckets; only the totals are collected to the driver. Both use additive smoothing equivalent to
    ``smoothing`` target observations per bucket, which downweights rare features. The raw model
    uses leave-one-out counts; otherwise every long text outside the target would be biased toward
    the raw corpus.

    Returns one row per input row: the ``carry`` columns, ``log_weight``, the perturbed
    ``gumbel_key`` and ``kept``. Exactly ``fraction`` of the rows are kept, to the nearest row.

    A text that is null or has no words has log weight 0, but is sampled last. With an empty target,
    sampling is uniform. The noise depends only on ``seed``, id and text, so results are
    deterministic. Duplicate rows tie, and are kept up to the sample size. Other columns are
    ignored, and empty input returns no rows.
    """
    raw_counts = _count_feature_buckets(documents, n_buckets)
    target_counts = _count_feature_buckets(target, n_buckets)
    expected_counts = (
        np.maximum(raw_counts - 1, 0)
        / max(raw_counts.sum() - 1, 1)
        * target_counts.sum()
    )
    log_ratios = np.log((target_counts + smoothing) / (expected_counts + smoothing))

    texts = documents.select(
        carried(carry),
        uniform(lit(seed), "doc_id", "text").alias("draw"),
        text_or_empty("text").alias("text"),
    )
    schema = texts.drop("text").schema.add("log_weight", DoubleType())
    weighted = texts.mapInArrow(
        partial(_compute_importance_weights, log_ratios=log_ratios), schema
    )
    gumbel_key = coalesce(col("log_weight") - log(-log("draw")), lit(float("-inf")))
    ranked = materialize(
        weighted.select(
            "carried", "log_weight", unique_sort_key(-gumbel_key, col("draw"))
        )
    )

    ranked = ranked.withColumn("all", lit(0))
    candidates = ranked.withColumns(
        {"size": lit(1), "budget": lit(fraction * ranked.count())}
    )
    flagged = skew_safe_join(
        ranked, compute_budget_cutoffs(candidates, "all"), "all", "turn", "left"
    ).select(
        "carried",
        coalesce("log_weight", lit(0.0)).alias("log_weight"),
        (-col("turn.key")).alias("gumbel_key"),
        is_within_budget().alias("kept"),
    )
    return unpack_carried_columns(flagged)


def select_labelled_target(
    documents: DataFrame, ids: DataFrame, max_documents: int = 200_000
) -> DataFrame:
    """Select the documents whose ``doc_id`` is in ``ids`` as the resampling target.

    At most ``max_documents`` ids are sampled by hash. This is enough to fit the target model and
    keeps the ids small enough to broadcast, which avoids shuffling the text.
    """
    sampled_ids = (
        ids.select("doc_id").distinct().orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    return documents.join(broadcast(sampled_ids), "doc_id", "semi")


def _hash_ngram_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    word_hashes, bounds = hash_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    is_bigram = text_indices[1:] == text_indices[:-1]
    hashes = np.concatenate([word_hashes, hash_ngrams(word_hashes, 2)[is_bigram]])
    return np.concatenate([text_indices, text_indices[1:][is_bigram]]), (
        hashes % n_buckets
    ).view(np.int64)


def _count_feature_buckets(texts: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in rebatch_by_size(batches, "text"):
            counts += np.bincount(
                _hash_ngram_features(batch["text"], n_buckets)[1], minlength=n_buckets
            )
        (buckets,) = counts.nonzero()
        yield pa.record_batch({"bucket": buckets, "n": counts[buckets]})

    texts = texts.select(text_or_empty("text").alias("text"))
    partition_counts = texts.mapInArrow(count_partition, "bucket LONG, n LONG")
    totals = partition_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_importance_weights(batches: Batches, log_ratios: np.ndarray) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        text_indices, buckets = _hash_ngram_features(batch["text"], len(log_ratios))
        log_weights = np.bincount(text_indices, log_ratios[buckets], len(batch)).astype(
            np.float64
        )
        is_blank = np.bincount(text_indices, minlength=len(batch)) == 0
        yield batch.drop_columns("text").append_column(
            "log_weight", pa.array(log_weights, mask=is_blank)
        )
