"""Format-preserving keyed permutations of finite domains, using a Feistel network with cycle walking.

Based on Black and Rogaway, "Ciphers with arbitrary finite domains" (CT-RSA 2002).
"""

import hashlib
import math
from collections.abc import Sequence
from typing import TypeVar

T = TypeVar("T")

_NUM_ROUNDS = 10


class FeistelCipher:
    """A family of permutations under one key. Each ``tweak`` and domain size selects an independent permutation."""

    def __init__(self, key: bytes):
        self._key = hashlib.sha256(key).digest()

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Apply a keyed permutation of ``range(domain_size)`` to ``value``."""
        modulus = math.isqrt(domain_size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 16
        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_NUM_ROUNDS):
                round_hash = hashlib.shake_256(
                    self._key + f"{tweak}|{domain_size}|{round_index}|{right}".encode()
                ).digest(n_bytes)
                left, right = (
                    right,
                    (left + int.from_bytes(round_hash, "big")) % modulus,
                )
            value = left * modulus + right
            if value < domain_size:
                return value

    def permute_symbols(
        self, symbols: Sequence[T], alphabets: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Encrypt a sequence as a mixed-radix number, so that each symbol stays within its position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, symbol_index = divmod(value, len(alphabet))
            permuted.append(alphabet[symbol_index])
        return permuted[::-1]
