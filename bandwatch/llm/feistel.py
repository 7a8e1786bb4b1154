"""Keyed, format-preserving permutations of numbers and strings.

A value is ranked within its format, and the rank goes through a Feistel network with cycle walking
(Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). This is not a certified cipher
such as FF1. Like any deterministic pseudonymization, it reveals which values are equal.
"""

import hashlib
import math
import unicodedata
from collections.abc import Callable, Sequence

_ROUNDS = 10
_BLOCK_CHARACTERS = 128


class FeistelCipher:
    """A cipher that derives one permutation per ``tweak`` and domain from a secret key."""

    def __init__(self, key: bytes | str) -> None:
        if not key:
            raise ValueError("pseudonyms need a key")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()
        self._alphabets: dict[str, str] = {}

    def number(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        classify: Callable[[int], object] | None = None,
    ) -> int:
        """Encrypt ``value`` within ``range(domain_size)``.

        If ``classify`` is given, the result belongs to the same class as ``value``.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        n_bytes = (modulus.bit_length() + 7) // 8
        keyed_hash = hashlib.shake_256(
            self._key + f"{len(tweak)}:{tweak}:{domain_size:x}:".encode()
        )
        encrypted = value
        while True:
            left, right = divmod(encrypted, modulus)
            for round_index in range(_ROUNDS):
                round_hash = keyed_hash.copy()
                round_hash.update(bytes([round_index]) + right.to_bytes(n_bytes))
                left, right = (
                    right,
                    (left + int.from_bytes(round_hash.digest(n_bytes + 8))) % modulus,
                )
            encrypted = left * modulus + right
            if encrypted < domain_size and (
                classify is None or classify(encrypted) == classify(value)
            ):
                return encrypted

    def symbols(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        classify: Callable[[list], object] | None = None,
    ) -> list:
        """Encrypt a sequence, keeping each symbol within the alphabet for its position."""
        rank = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(symbol)

        def unrank(rank: int) -> list:
            decoded = []
            for alphabet in reversed(alphabets):
                rank, index = divmod(rank, len(alphabet))
                decoded.append(alphabet[index])
            return decoded[::-1]

        domain_size = math.prod(map(len, alphabets))
        return unrank(
            self.number(
                rank,
                domain_size,
                tweak,
                classify and (lambda rank: classify(unrank(rank))),
            )
        )

    def text(self, text: str, tweak: str, alphabet: str | None = None) -> str:
        """Encrypt ``text`` over ``alphabet``, or by default preserve each character's class."""
        encrypted_chars = []
        for start in range(0, len(text), _BLOCK_CHARACTERS):
            block = text[start : start + _BLOCK_CHARACTERS]
            alphabets = [alphabet or self._likes_of(character) for character in block]
            previous_block = text[max(start - _BLOCK_CHARACTERS, 0) : start]
            encrypted_chars += self.symbols(block, alphabets, tweak + previous_block)
        return "".join(encrypted_chars)

    def _likes_of(self, character: str) -> str:
        """Return the characters of the same Unicode category in the same 128-code-point range.

        A non-alphanumeric character maps only to itself.
        """
        if not character.isalnum():
            return character
        if character not in self._alphabets:
            range_start = ord(character) & ~127
            category = unicodedata.category(character)
            candidates = map(chr, range(range_start, range_start + 128))
            same_category = (
                other for other in candidates if unicodedata.category(other) == category
            )
            self._alphabets[character] = "".join(same_category)
        return self._alphabets[character]
