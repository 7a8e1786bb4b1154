"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - 4, 1)) if tokens else ()
    return frozenset(" ".join(tokens[start : start + 5]) for start in starts)


def connected_components(
    texts: dict[int, str | None], threshold: Fraction
) -> dict[int, int]:
    """Map each document to the lowest id in its connected component.

    Documents are linked if they share a shingle and their Jaccard similarity meets ``threshold``.
    """
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        doc_shingles = shingles(text)
        shingle_counts[doc_id] = len(doc_shingles)
        for other_id, overlap in Counter(
            d for s in doc_shingles for d in inverted_index[s]
        ).items():
            union_size = len(doc_shingles) + shingle_counts[other_id] - overlap
            if overlap * threshold.denominator >= union_size * threshold.numerator:
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parent[max_root] = min_root
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: find_root(doc_id) for doc_id in texts}


def find_repeated_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans_by_doc = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                start = spans.pop()[0] if spans and offset <= spans[-1][1] else offset
                spans.append((start, offset + window))
            seen.add(data[offset : offset + window])
        spans_by_doc[doc_id] = spans
    return spans_by_doc


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[pos : pos + 8]) for pos in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    dup_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(dup_positions),
    )


def compute_mix_targets(
    sizes: dict[str | None, int], weights: tuple, max_epochs: int = 3
) -> dict:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(sum(sizes.values()))
    while excess:
        below_cap = [
            source for source in sizes if targets[source] < max_epochs * sizes[source]
        ]
        for source in below_cap:
            targets[source] += (
                excess
                * source_weights[source]
                / sum(map(source_weights.get, below_cap))
            )
        targets = {
            source: min(targets[source], max_epochs * sizes[source]) for source in sizes
        }
        excess = sum(sizes.values()) - sum(targets.values())
    return targets


def nearest(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = np.array([vec_id for vec_id in vectors if vec_id != query_id])
    candidates = np.array([vectors[vec_id] for vec_id in ids], float)
    query = np.array(vectors[query_id], float)
    scores = (
        (candidates * query).sum(axis=1)
        / np.linalg.norm(candidates, axis=1)
        / np.linalg.norm(query)
    )
    return [(ids[i].item(), scores[i].item()) for i in np.lexsort((ids, -scores))[:k]]
