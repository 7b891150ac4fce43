"""Format-preserving encryption of numbers and strings, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains", 2002.
"""

import hashlib
import math
from collections.abc import Callable, Sequence

_ROUNDS = 10


class Cipher:
    """A keyed permutation that encrypts values, or decrypts them if ``inverse`` is set.

    A ``tweak`` identifies the type of value, so that different types are permuted independently.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._inverse = inverse

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Encrypt or decrypt ``value`` within ``range(domain_size)``."""
        half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        n_bytes = (half_bits + 7) // 8
        prefix = self._key + f"{tweak}/{domain_size}/".encode()
        rounds = range(_ROUNDS)[:: -1 if self._inverse else 1]
        while True:
            left, right = value >> half_bits, value & mask
            for round_idx in rounds:
                round_hash = hashlib.shake_256(
                    prefix + bytes([round_idx]) + right.to_bytes(n_bytes)
                )
                left, right = (
                    right,
                    left ^ int.from_bytes(round_hash.digest(n_bytes)) & mask,
                )
            value = right << half_bits | left
            if value < domain_size:
                return value

    def string(
        self,
        text: str,
        alphabets: Sequence[str],
        tweak: str,
        is_valid: Callable[[str], object] = lambda text: True,
    ) -> str:
        """Map a string that satisfies ``is_valid`` to a valid string of the same format.

        Each character stays within its alphabet, and characters in no alphabet are unchanged, so
        the same digits get the same pseudonym regardless of separators.
        """
        positions = [
            (i, alphabet)
            for i, char in enumerate(text)
            for alphabet in alphabets
            if char in alphabet
        ]
        domain_size = math.prod(len(alphabet) for _, alphabet in positions)
        value = 0
        chars = list(text)
        for i, alphabet in positions:
            value = value * len(alphabet) + alphabet.index(text[i])
        while True:
            remaining = value = self.number(value, domain_size, tweak)
            for i, alphabet in reversed(positions):
                remaining, digit = divmod(remaining, len(alphabet))
                chars[i] = alphabet[digit]
            if is_valid(candidate := "".join(chars)):
                return candidate
