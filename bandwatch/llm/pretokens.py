r"""Vectorized pre-tokenization for byte-level BPE, which merges only within a pre-token.

Splits a whole batch of texts by character class, producing the same boundaries as this regex:
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def find_piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, added_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the byte offset of each pre-token in valid UTF-8 texts, plus the final end offset.

    Each of ``added_tokens`` is a single pre-token, and the text on either side is split separately.
    """
    raw = data.tobytes()
    added_spans = _find_token_spans(raw, text_offsets, added_tokens)
    char_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    code_points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[char_offsets.searchsorted(np.append(text_offsets, added_spans))] = True

    is_split = _find_split_points(code_points, is_boundary)
    for start, end in char_offsets.searchsorted(added_spans).tolist():
        is_split[start + 1 : end] = False
    return char_offsets[is_split]


def _find_token_spans(
    raw: bytes, text_offsets: np.ndarray, tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if present_tokens := sorted(
        (token for token in tokens if token in raw), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        for start, end in pairwise(text_offsets.tolist()):
            spans += (match.span() for match in pattern.finditer(raw, start, end))
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_split_points(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token start positions, given a mask of text boundaries."""
    classes = _classify_characters(code_points)
    is_split = is_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. A plain space becomes the word's prefix.
    is_space = classes == _SPACE
    precedes_word = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_split[:-2] |= precedes_word
    is_split[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
    return is_split


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify characters by probing how ``tokenizers`` splits them, to match its Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    is_present = np.zeros(0x110000, bool)
    is_present[code_points] = True
    class_lookup = np.zeros(len(is_present), np.uint8)
    for code in np.flatnonzero(is_present).tolist():
        matching_classes = (
            char_class
            for char_class, probe in probes.items()
            if len(pre_tokenize(probe + chr(code))) == 1
        )
        class_lookup[code] = next(matching_classes, _SPACE)
    return class_lookup[code_points]
