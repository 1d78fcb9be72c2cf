"""Cryptographically secure random key material, generated on the executors.

Spark's `rand`, `randstr` and `uuid` are predictable from their seed. Its only secure source is the
IV that `aes_encrypt` gets from `java.security.SecureRandom` and prepends to its output, so these
functions use that. Every evaluation produces new values: write the result once, then read it back.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The plaintext and key are dummy values. uuid() only prevents Spark from reusing a result.
_RANDOM_BLOCK_BYTES = 16
_RANDOM_BLOCK_EXPR = (
    f"substring(aes_encrypt(uuid(), repeat('0', 16), 'CBC'), 1, {_RANDOM_BLOCK_BYTES})"
)

# Taking only this many base-36 digits from 64 random bits keeps modulo bias below one in a billion.
_CHARS_PER_BLOCK = 6


def random_bytes(length: int) -> Column:
    """Return `length` cryptographically secure random bytes per row."""
    block_exprs = ", ".join(
        [_RANDOM_BLOCK_EXPR] * math.ceil(length / _RANDOM_BLOCK_BYTES)
    )
    return F.expr(f"substring(concat({block_exprs}), 1, {length})")


def random_key() -> Column:
    """Return a key in the storage format: 24 random bytes encoded as 32 base64 characters."""
    return F.base64(random_bytes(24))


def random_code(length: int) -> Column:
    """Return `length` random characters from A-Z and 0-9 per row."""

    def random_base36_block() -> Column:
        digits = F.lpad(F.conv(F.hex(random_bytes(8)), 16, 36), 13, "0")
        return F.substring(digits, -_CHARS_PER_BLOCK, _CHARS_PER_BLOCK)

    blocks = [
        random_base36_block() for _ in range(math.ceil(length / _CHARS_PER_BLOCK))
    ]
    return F.substring(F.concat(*blocks), 1, length)
