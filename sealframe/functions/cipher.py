"""AES-GCM encryption and decryption of individual values.

An encrypted value consists of a 12-byte IV, the ciphertext and a 16-byte authentication tag, stored
as raw bytes or as single-line padded base64. Pass keys as columns, never as literals: Spark prints
literals in query plans and event logs.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

IV_BYTES = 12

# Unpadded base64 length of the shortest encrypted value: an IV and a tag for an empty plaintext.
MIN_BASE64_CHARS = 38

# Java regexes match an explicit character list twice as fast as a class made of ranges.
BASE64_ALPHABET = f"{string.ascii_letters}{string.digits}+/"

# Stripped when a stored string fails to decode as is: non-base64 characters and excess padding.
NON_BASE64_PATTERN = f"[^{BASE64_ALPHABET}=]+|==+$"

# An empty IV makes Spark generate a random one. Spark still treats the call as deterministic and
# may evaluate it twice with different results. Deriving the empty IV from the partition id prevents
# that.
_RANDOM_IV_EXPR = "unhex(left(string(spark_partition_id()), 0))"


def encrypt_bytes(
    value: ColumnOrName,
    key: ColumnOrName,
    aad: Column | None = None,
    iv: Column | None = None,
) -> Column:
    """Encrypt a string or binary value to bytes, using a new random IV unless one is given.

    Returns null if the value or key is null, so a missing key never leaks plaintext.
    """
    return F.aes_encrypt(
        value, key, iv=F.expr(_RANDOM_IV_EXPR) if iv is None else iv, aad=aad
    )


def decrypt_bytes(
    ciphertext: ColumnOrName, key: ColumnOrName, aad: Column | None = None
) -> Column:
    """Decrypt binary ciphertext to bytes, or return null if authentication fails."""
    return F.try_aes_decrypt(ciphertext, key, aad=aad)


def encrypt_to_base64(
    value: ColumnOrName,
    key: ColumnOrName,
    aad: Column | None = None,
    iv: Column | None = None,
) -> Column:
    """Like `encrypt_bytes`, but return a base64 string."""
    return to_base64(encrypt_bytes(value, key, aad, iv))


def decrypt_from_base64(
    text: ColumnOrName, key: ColumnOrName, aad: Column | None = None
) -> Column:
    """Decrypt base64 ciphertext to a string, or null if authentication fails. Never raises."""
    return decrypt_bytes(from_base64(text), key, aad).cast("string")


def to_base64(ciphertext: ColumnOrName) -> Column:
    """Encode bytes as single-line base64, regardless of the session's chunking setting."""
    return F.replace(F.base64(ciphertext), F.lit("\r\n"))


def from_base64(text: ColumnOrName) -> Column:
    """Decode ciphertext, ignoring non-base64 characters. Return null if invalid or too short."""
    base64 = F.lit("base64")
    decoded = F.try_to_binary(text, base64)
    fallback = F.try_to_binary(F.regexp_replace(text, NON_BASE64_PATTERN, ""), base64)
    return F.when(
        F.octet_length(text) >= MIN_BASE64_CHARS, F.coalesce(decoded, fallback)
    )


def is_well_formed(text: ColumnOrName) -> Column:
    """Check, without a key, whether a string looks like ciphertext. Null input returns null.

    Ignoring line breaks, it must be padded base64 and long enough to hold an IV and a tag.
    """

    def is_padded_base64(line: ColumnOrName) -> Column:
        length = F.octet_length(line)
        pattern = F.lit(rf"\A[{BASE64_ALPHABET}]*={{0,2}}\z")
        return (
            (length >= MIN_BASE64_CHARS)
            & (F.pmod(length, 4) == 0)
            & F.rlike(line, pattern)
        )

    # Check the raw string first: line breaks are rare, and removing them costs more than the check.
    single_line = F.replace(F.replace(text, F.lit("\r")), F.lit("\n"))
    return is_padded_base64(text) | is_padded_base64(single_line)


def decode_well_formed(text: ColumnOrName) -> Column:
    """Decode a string that is known to be well-formed. Faster than `from_base64`."""
    # Spark doesn't require padding, and would raise on a line break within the padding.
    return F.unbase64(F.rtrim(text, F.lit("=\r\n")))


def extract_iv(ciphertext: ColumnOrName) -> Column:
    """Return the IV prefix of a binary encrypted value."""
    return F.substring(ciphertext, 1, IV_BYTES)


def fingerprint(secret: ColumnOrName) -> Column:
    """Return a hex digest for comparing, shuffling and storing secrets without exposing them."""
    return F.sha2(secret, 256)
