"""Synthetic IVs derived from the plaintext, for safe deterministic encryption.

GCM is insecure if an IV is reused for different messages. An IV computed as a keyed hash of the
message repeats only when the message does, and can't be computed without the key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sealframe.functions.cipher import IV_BYTES

# HMAC's inner and outer pads (RFC 2104) as 32-bit words, and the SHA-256 block size.
_INNER_PAD = 0x36363636
_OUTER_PAD = 0x5C5C5C5C
_BLOCK_BYTES = 64

_IV_KEY_LABEL = b"sealframe iv key|"


def prepare_hmac_key(key: Column) -> Column:
    """Prepare a key of up to 64 bytes for `hmac_sha256`. Do this once per key, not per value."""
    words = F.regexp_extract_all(
        F.rpad(F.hex(key), 2 * _BLOCK_BYTES, "0"), F.lit("(.{8})")
    )

    def build_key_block(pad: int) -> Column:
        def xor_with_pad(word: Column) -> Column:
            return F.lpad(
                F.hex(F.conv(word, 16, 10).cast("bigint").bitwiseXOR(pad)), 8, "0"
            )

        return F.unhex(F.array_join(F.transform(words, xor_with_pad), ""))

    return F.struct(
        build_key_block(_INNER_PAD).alias("inner"),
        build_key_block(_OUTER_PAD).alias("outer"),
    )


def hmac_sha256(prepared_key: Column, message: Column) -> Column:
    """Return the HMAC-SHA256 of a binary message using a key from `prepare_hmac_key`."""
    inner_hash = _sha256(F.concat(prepared_key["inner"], message))
    return _sha256(F.concat(prepared_key["outer"], inner_hash))


def iv_key(dek: Column) -> Column:
    """Derive the HMAC key for `derive_iv` from a data key, to maintain key separation."""
    return prepare_hmac_key(_sha256(F.concat(F.lit(_IV_KEY_LABEL), dek)))


def derive_iv(prepared_key: Column, domain: str, aad: Column, value: Column) -> Column:
    """Return an IV that two values share only if their domain, AAD and bytes are all equal."""
    header = F.concat(
        F.lit(f"{len(domain)}:{domain}:"), F.octet_length(aad), F.lit(":")
    )
    message = F.concat(header.cast("binary"), aad, value.cast("binary"))
    return F.substring(hmac_sha256(prepared_key, message), 1, IV_BYTES)


def _sha256(data: Column) -> Column:
    return F.unhex(F.sha2(data, 256))
