"""Near-duplicate detection using a Chosen Path similarity join on word shingles.

Documents with identical shingle sets are first deduplicated to one representative. The trees in
``chosen_paths`` then generate candidates from ids and MinHash tokens alone. Full sets are built
only for documents that share a leaf, to verify their similarity. No step enumerates all pairs in a
group.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from bandwatch.llm.arrays import runs
from bandwatch.llm.batches import Batches, rebatch_by_size
from bandwatch.llm.chosen_paths import ChosenPathForest, compute_minhash_tokens
from bandwatch.llm.frames import skew_safe_join, materialize
from bandwatch.llm.set_links import build_similarity_edges
from bandwatch.llm.words import hash_ngrams, text_or_empty, hash_words
from bandwatch.operators.components import connected_components

_SKETCH_SCHEMA = pa.schema(
    {"id": pa.int64(), "size": pa.int64(), "digest": pa.binary(), "tokens": pa.binary()}
)


def find_near_duplicate_groups(
    documents_df: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    recall: float = 0.999
) -> DataFrame:
    """Group ``documents_df`` (``doc_id``, ``text``) into connected components of near-duplicates.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with A-Z
    lowercased and each shingle hashed to 64 bits. Shorter text forms a single shingle. Two
    documents share an edge if the Jaccard similarity of their full sets is at least ``threshold``.
    There are no false-positive edges. The number of trees is chosen so that a pair exactly at the
    threshold is found with probability ``recall``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the group), and ``kept`` (whether ``doc_id`` equals ``component_id``).

    Rows with null text, no words or a null id never match and are kept. Rows that share an id are
    treated as one document, which can match on any of its texts. Other columns are ignored, and
    empty input produces an empty result.
    """
    forest = ChosenPathForest(threshold, recall)
    texts_df = documents_df.select(
        col("doc_id").cast("long"), text_or_empty("text")
    ).toDF("id", "text")
    sketch_fn = partial(_compute_sketches, shingle_words=shingle_words)
    sketches_df = materialize(
        texts_df.mapInArrow(
            sketch_fn, "id LONG, size LONG, digest BINARY, tokens BINARY"
        )
    )
    grouped_sketches = sketches_df.filter(col("digest").isNotNull()).groupBy(
        "digest", "size", "tokens"
    )
    representatives_df = materialize(grouped_sketches.agg(F.min("id").alias("id")))

    candidates_df = materialize(forest.neighborhoods(representatives_df.drop("digest")))
    pack_fn = partial(_pack_sets, shingle_words=shingle_words)
    # The candidate table grows with the corpus, so force a sort-merge join instead of a broadcast.
    candidate_texts_df = texts_df.join(
        candidates_df.select("id").distinct().hint("merge"), "id", "semi"
    ).distinct()
    sets_df = materialize(
        candidate_texts_df.mapInArrow(pack_fn, "id LONG, elements BINARY")
    )
    edges_df = build_similarity_edges(
        candidates_df, sets_df, Fraction(threshold).limit_denominator(10**6)
    )

    groups_df = representatives_df.join(
        _label_components_by_min_id(edges_df), "id", "left"
    ).select("digest", coalesce("least_id", "id").alias("least_id"))
    component_id = coalesce("least_id", "id")
    return skew_safe_join(sketches_df, groups_df, "digest", "id", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents_df: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, deduplicated on id and text."""
    groups_df = find_near_duplicate_groups(documents_df, threshold, **options)
    duplicate_ids_df = materialize(
        groups_df.filter(~col("kept")).select("doc_id")
    ).hint("merge")
    # Exclude null ids from the join to avoid skew, as they would all be shuffled to one task.
    non_null_id_df = documents_df.filter(col("doc_id").isNotNull()).join(
        duplicate_ids_df, "doc_id", "anti"
    )
    null_id_df = documents_df.filter(col("doc_id").isNull())
    dedup_keys = ["doc_id", "text"]
    return null_id_df.dropDuplicates(dedup_keys).unionByName(
        non_null_id_df.dropDuplicates(dedup_keys)
    )


def _label_components_by_min_id(edges_df: DataFrame) -> DataFrame:
    labels_df = materialize(
        connected_components(edges_df.distinct())
    ).withColumnRenamed("node", "id")
    min_ids_df = labels_df.groupBy("component").agg(F.min("id").alias("least_id"))
    return skew_safe_join(labels_df, min_ids_df, "component", "id").drop("component")


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    word_hashes, offsets = hash_words(texts)
    shingles = hash_ngrams(word_hashes, shingle_words)
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_words:
            yield hash_ngrams(word_hashes[start:end], end - start)
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            yield sorted_shingles[runs(sorted_shingles)[0]]


def _compute_sketches(batches: Batches, shingle_words: int) -> Batches:
    """Compute each set's size, plus its digest and MinHash tokens if it has shingles and an id."""
    for batch in rebatch_by_size(batches, "text"):
        sketches = [{"id": doc_id} for doc_id in batch["id"].to_pylist()]
        shingle_sets = _iter_shingle_sets(batch["text"], shingle_words)
        for sketch, shingles in zip(sketches, shingle_sets, strict=True):
            sketch["size"] = len(shingles)
            if len(shingles) and sketch["id"] is not None:
                sketch["digest"] = hashlib.blake2b(shingles, digest_size=16).digest()
                sketch["tokens"] = compute_minhash_tokens(shingles).tobytes()
        yield pa.RecordBatch.from_pylist(sketches, _SKETCH_SCHEMA)


def _pack_sets(batches: Batches, shingle_words: int) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        packed_sets = [
            shingles.tobytes()
            for shingles in _iter_shingle_sets(batch["text"], shingle_words)
        ]
        yield pa.record_batch(
            {"id": batch["id"], "elements": pa.array(packed_sets, pa.binary())}
        )
