"""Format-preserving encryption over small finite domains, using a cycle-walking Feistel network.

The construction is from Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). It has
not been certified as an implementation of any standard.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

FEISTEL_ROUNDS = 10

_CHUNK_CHARS = 128


class FeistelCipher:
    """Keyed permutation of a finite domain; ``backwards`` selects the inverse permutation.

    The network arranges the domain in a secret cycle, and each value maps to its successor, so
    there are no fixed points in any domain of two or more values. Each ``tweak`` selects a
    different cycle.
    """

    def __init__(self, key: str | bytes, backwards: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()
        self._stride = -1 if backwards else 1

    def number(self, tweak: str, value: int, size: int) -> int:
        """Permute an integer in the range 0 to ``size - 1``."""
        position = self._shuffle(tweak, value, size, undo=False)
        return self._shuffle(tweak, (position + self._stride) % size, size, undo=True)

    def coin(self, tweak: str, value: int) -> bool:
        """Return a keyed pseudorandom bit for ``value``, the same when encrypting or decrypting."""
        return (
            hashlib.shake_256(self._key + f"coin/{tweak}/{value}".encode()).digest(1)[0]
            > 127
        )

    def fields(self, tweak: str, values: Sequence, domains: Sequence[Sequence]) -> list:
        """Permute several values as one mixed-radix number, so each stays in its own domain."""
        number = 0
        for value, domain in zip(values, domains):
            number = number * len(domain) + domain.index(value)
        number = self.number(tweak, number, math.prod(map(len, domains)))
        permuted = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def characters(self, tweak: str, text: str, *alphabets: str) -> str:
        """Permute the characters that are in one of ``alphabets`` and leave the rest unchanged."""
        char_to_alphabet = {
            char: alphabet for alphabet in alphabets for char in alphabet
        }
        chars = [char for char in text if char in char_to_alphabet]
        permuted = []
        for start in range(0, len(chars), _CHUNK_CHARS):
            block = chars[start : start + _CHUNK_CHARS]
            permuted += self.fields(
                tweak, block, [char_to_alphabet[char] for char in block]
            )
        replacements = iter(permuted)
        return "".join(
            next(replacements) if char in char_to_alphabet else char for char in text
        )

    def _shuffle(self, tweak: str, value: int, size: int, undo: bool) -> int:
        modulus = math.isqrt(size - 1) + 1

        def round_function(round_index: int, half: int) -> int:
            hasher = hashlib.shake_256(
                self._key + f"{tweak}/{size}/{round_index}/{half}".encode()
            )
            return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 16), "big")

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(FEISTEL_ROUNDS):
                if undo:
                    left, right = (
                        right - round_function(FEISTEL_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value
