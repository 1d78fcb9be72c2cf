"""Parsing and schema inference for CSV files given as rows of `file_name`, `line_no`, `line_text`.

Each file has its own header in line 1. The header is joined to the file's data lines, so no file is
ever collected into a single task.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.functions.csv_fields import (
    ascii_lower,
    split_header,
    split_line,
    to_integer,
    unquote,
)
from sealframe.operators.joins import lookup_join
from sealframe.operators.tuning import evaluate_once

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
_INFERRED_TYPES = ("int", "bigint", "double", "string")


def parse_lines(
    lines: DataFrame, columns: Mapping[str, str], required: str
) -> DataFrame:
    """Parse each non-empty data line into a `status` and, if that is 'loaded', typed columns.

    `columns` maps names to 'string', 'int' or 'bigint'. The header must contain each name exactly
    once, in any order and ignoring ASCII case. Empty fields become null.

    The error statuses are 'bad_header', 'bad_quoting', 'bad_field_count' and 'bad_value'. The last
    indicates an invalid number or a null in the `required` column.
    """
    headers = _parse_headers(lines).withColumn(
        "names", F.transform("names", ascii_lower)
    )
    expected = F.lit(list(columns))
    is_valid_header = F.forall(
        expected, lambda c: F.size(F.filter("names", lambda n: n == c)) == 1
    )
    layouts = headers.where(is_valid_header).select(
        "file_name",
        F.size("names").alias("width"),
        F.transform(
            expected, lambda c: F.array_position("names", c).cast("int") - 1
        ).alias("places"),
    )

    data_lines = lines.where("line_no != 1 AND line_text != ''")
    tokenized = _with_fields(lookup_join(data_lines, layouts, "file_name"))
    fields = {
        name: F.expr(f"get(fields, places[{i}])") for i, name in enumerate(columns)
    }
    raw_df = tokenized.withColumns(
        {name: unquote(field) for name, field in fields.items()}
    )
    raw_df = raw_df.withColumns({name: F.nullif(name, F.lit("")) for name in columns})

    values = {
        name: F.col(name) if dtype == "string" else to_integer(F.col(name), dtype)
        for name, dtype in columns.items()
    }
    cast_failures = (
        F.isnotnull(name) & F.isnull(value) for name, value in values.items()
    )
    status = (
        F.when(F.isnull("width"), "bad_header")
        .when(F.isnull("fields"), "bad_quoting")
        .when(F.expr("size(fields) != width"), "bad_field_count")
        .when(reduce(or_, cast_failures, F.isnull(required)), "bad_value")
        .otherwise("loaded")
    )
    is_loaded = F.expr("status = 'loaded'")
    typed_cols = (
        F.when(is_loaded, value).alias(name) for name, value in values.items()
    )
    validated = evaluate_once(raw_df.withColumn("status", status), "status")
    return validated.select(*lines.columns, "status", *typed_cols)


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer each file's schema, using the narrowest type that fits a column's non-empty values.

    Lines with malformed quoting, or whose field count differs from the header's, are ignored.
    """
    columns = _parse_headers(lines).selectExpr(
        "file_name", "size(names) AS width", "posexplode(names) AS (place, column_name)"
    )
    # Group lines by their own field count, so only the aggregates are joined to the headers.
    join_keys = ["file_name", "width", "place"]
    column_stats = (
        _with_fields(lines.where("line_no != 1"))
        .selectExpr(
            "file_name", "size(fields) AS width", "posexplode(fields) AS (place, field)"
        )
        .where("""field NOT IN ('', '""')""")
        .withColumn("value", unquote(F.col("field")))
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("filled"),
            F.max(_type_rank(F.col("value"))).alias("type_rank"),
        )
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(_INFERRED_TYPES)), "type_rank"), F.lit("string")
    )
    return columns.join(column_stats, join_keys, "left").select(
        "file_name",
        F.expr("place + 1 AS column_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        F.expr("coalesce(filled, 0) AS filled_values"),
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    names = split_header(F.col("line_text")).alias("names")
    return evaluate_once(lines.where("line_no = 1").select("file_name", names), "names")


def _with_fields(lines: DataFrame) -> DataFrame:
    return evaluate_once(
        lines.withColumn("fields", split_line(F.col("line_text"))), "fields"
    )


def _type_rank(value: Column) -> Column:
    rank = _INFERRED_TYPES.index
    return (
        F.when(~value.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), rank("string"))
        .when(value.contains(".") | F.isnull(value.try_cast("bigint")), rank("double"))
        .when(value.try_cast("bigint").between(-(2**31), 2**31 - 1), rank("int"))
        .otherwise(rank("bigint"))
    )
