"""Conversions for encryption and decryption, independent of session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    TimestampType,
)

from sealframe.functions.cipher import ColumnOrName

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def to_plaintext(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string or bytes for encryption. `from_plaintext` is the inverse."""
    if not isinstance(data_type, AtomicType):
        raise TypeError(
            f"can't seal a {data_type.simpleString()} as a whole; name its fields"
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return value
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value).cast("string")
    return value.cast("string")


def from_plaintext(plaintext: Column, data_type: DataType) -> Column:
    """Deserialize decrypted text to the given type, or return null if the cast fails."""
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(plaintext.try_cast("bigint"))
    return plaintext.try_cast(data_type)


def to_amount(text: Column) -> Column:
    """Parse a pay amount (an optional minus sign and up to ten digits), or return null."""
    return F.when(text.rlike(r"\A-?[0-9]{1,10}\z"), text.try_cast("bigint"))


def principal_name(principal: str | None) -> Column:
    """Return the principal's name, defaulting to the session user."""
    return F.session_user() if principal is None else F.lit(principal)


def is_principal(name: Column, principal: str | None) -> Column:
    """Check whether a name exactly matches the principal, which defaults to the session user."""
    return name == principal_name(principal)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, _SECONDS_PER_HOUR))
