"""Format-preserving keyed permutations using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class Permuter:
    """Maps a value to its successor (``step`` 1) or predecessor (-1) in a keyed ordering of its domain.

    Values are ordered by their Feistel ciphertexts. Stepping through this ordering, rather than returning the
    ciphertext itself, avoids fixed points, so no value is its own pseudonym.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def permute(
        self, tweak: str, values: Sequence, domains: Sequence[Sequence]
    ) -> list:
        """Permute values jointly, each within its own domain. Different tweaks give independent permutations."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        size = math.prod(map(len, domains))
        cipher = _FeistelNetwork(
            hmac.digest(self.key, f"{size}:{tweak}".encode(), "sha256"), size
        )
        rank = cipher.decrypt((cipher.encrypt(rank) + self.step) % size)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


class _FeistelNetwork:
    """A Feistel cipher over the smallest square domain of at least ``size`` values, cycle-walking to stay in range."""

    def __init__(self, key: bytes, size: int) -> None:
        self._key = key
        self._size = size
        self._side = math.isqrt(size - 1) + 1

    def encrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in range(ROUNDS):
            left, right = right, (left + self._mix(round_index, right)) % self._side
        value = left * self._side + right
        return value if value < self._size else self.encrypt(value)

    def decrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in reversed(range(ROUNDS)):
            left, right = (right - self._mix(round_index, left)) % self._side, left
        value = left * self._side + right
        return value if value < self._size else self.decrypt(value)

    def _mix(self, round_index: int, half: int) -> int:
        # The 16 extra bytes make the modulo bias negligible when the result is reduced by ``_side``.
        hasher = hashlib.shake_256(self._key + f"{round_index}:{half}".encode())
        return int.from_bytes(hasher.digest(self._side.bit_length() // 8 + 16))
