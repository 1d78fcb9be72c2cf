"""Row filters and column masks defined by administrators as SQL expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.functions.values import principal_name
from sealframe.keys.keyring import Keyring
from sealframe.protection.columns import decrypt
from sealframe.protection.policy import get_stored_rules, with_original_types


@dataclass(frozen=True)
class Rule:
    """A function whose `body` is a SQL expression over its `parameters` and `reader`.

    As a row filter, it receives the configured columns and keeps only rows for which it returns
    true. As a column mask, it receives the decrypted value (null if unavailable) and, if it
    declares a second parameter, the stored value.
    """

    parameters: Sequence[str]
    body: str

    def bind(
        self, df: DataFrame, arguments: Sequence[Column], reader: str | None
    ) -> DataFrame:
        """Pack each row into a `_row` struct and select only the names the body can reference."""
        if len(arguments) != len(self.parameters):
            raise ValueError(
                f"the rule takes {len(self.parameters)} columns, not {len(arguments)}"
            )
        aliased_args = (
            argument.alias(name) for name, argument in zip(self.parameters, arguments)
        )
        reader_col = principal_name(reader).alias("reader")
        return df.select(F.struct("*").alias("_row"), reader_col, *aliased_args)


def filter_by_rule(
    df: DataFrame, rule: Rule, columns: Sequence[str], reader: str | None
) -> DataFrame:
    """Filter to rows whose `columns` satisfy the rule. Supports predicate pushdown."""
    return (
        rule.bind(df, [F.col(c) for c in columns], reader)
        .where(rule.body)
        .select("_row.*")
    )


def mask_by_rules(
    df: DataFrame, masks: Mapping[str, Rule], keyring: Keyring, reader: str | None
) -> DataFrame:
    """Apply each masking rule to its column. Keys are never exposed to the rules."""
    encrypted_columns = [
        name
        for name, dtype in df.dtypes
        if name in masks and dtype in ("string", "binary")
    ]
    stored_df = df.withColumn("_stored", F.struct(*masks))
    decrypted_df = (
        decrypt(stored_df, get_stored_rules(df.schema, encrypted_columns), keyring)
        if encrypted_columns
        else stored_df
    )
    masked_df = with_original_types(decrypted_df, df.schema, encrypted_columns)
    for name, rule in masks.items():
        arguments = [
            F.when(F.lit(name in encrypted_columns), F.col(name)),
            F.col("_stored")[name],
        ]
        bound_df = rule.bind(masked_df, arguments[: len(rule.parameters)], reader)
        masked_df = bound_df.select(
            F.col("_row").withField(name, F.expr(rule.body)).alias("_row")
        )
        masked_df = masked_df.select("_row.*")
    return masked_df.drop("_stored")
