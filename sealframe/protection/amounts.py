"""Decrypt and parse pay amounts from stored records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.functions.values import to_amount
from sealframe.keys.keyring import Keyring
from sealframe.operators.tuning import evaluate_once
from sealframe.protection.columns import OnError, decrypt


def with_amount(
    df: DataFrame, keyring: Keyring, drop_keyless: bool = False
) -> DataFrame:
    """Replace the stored `salary` with a numeric `amount`, which is null if it cannot be parsed.

    Salaries still stored in plaintext are included, matching what a reader sees through the mask.
    """
    decrypted = decrypt(df, ["salary"], keyring, OnError.PASSTHROUGH, drop_keyless)
    amounts = decrypted.withColumn("amount", to_amount(F.col("salary")))
    return evaluate_once(amounts.drop("salary"), "amount")


def with_decrypted_number(
    df: DataFrame,
    encrypted_column: str,
    output_column: str,
    numeric_type: str,
    keyring: Keyring,
) -> DataFrame:
    """Add `output_column` by decrypting `encrypted_column` and casting it to `numeric_type`."""
    decrypted = decrypt(
        df.withColumn(output_column, F.col(encrypted_column)), [output_column], keyring
    )
    return decrypted.withColumn(
        output_column, F.col(output_column).try_cast(numeric_type)
    )
