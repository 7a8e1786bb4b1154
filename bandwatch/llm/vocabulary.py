"""An array-backed byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file."""

import json
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np

from bandwatch.llm.arrays import lengths_to_offsets

NO_RANK = -1

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """Token and merge lookup tables for byte-level BPE.

    ``merges`` holds the (left, right, merged) ids per rank. ``pairs`` is sorted for binary search.
    """

    byte_ids: np.ndarray
    merges: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    token_bytes: np.ndarray
    token_bounds: np.ndarray
    added_tokens: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a local tokenizer file, rejecting unsupported options rather than ignoring them."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocab, rules = config["model"]["vocab"], config["model"]["merges"]
        rules = [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in rules], np.int64
        ).reshape(-1, 3)
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(non_printable, start=0x100)
        )
        byte_vocab = {
            t.translate(byte_decoder).encode("latin-1", "ignore"): i
            for t, i in vocab.items()
        }
        tokens = {i: token for token, i in [*byte_vocab.items(), *added_tokens.items()]}
        tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]

        ranks = np.arange(len(merges), dtype=np.int32)
        token_ranks = np.full(len(tokens), NO_RANK)
        np.maximum.at(token_ranks, merges[:, 2], ranks)
        if (token_ranks[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError("a merge uses a token that a later merge makes")
        pairs = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(pairs)
        return cls(
            byte_ids=np.array(
                [byte_vocab[bytes([byte])] for byte in range(256)], np.int32
            ),
            merges=merges,
            pairs=np.append(pairs[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(ranks[order], np.int32(NO_RANK)),
            token_bytes=np.frombuffer(b"".join(tokens), np.uint8),
            token_bounds=lengths_to_offsets([len(token) for token in tokens]),
            added_tokens=added_tokens,
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token id pair, or ``NO_RANK`` if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.pair_ranks[indices], NO_RANK)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        config.get("normalizer"),
        *map(model.get, ["dropout", "ignore_merges"]),
        *map(model.get, ["continuing_subword_prefix", "end_of_word_suffix"]),
        *(
            t[o]
            for t in config["added_tokens"]
            for o in ["single_word", "lstrip", "rstrip"]
        ),
    ]
    if any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE is supported, without normalising or affixes"
        )
