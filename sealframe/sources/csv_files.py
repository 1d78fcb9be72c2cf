"""Read and write CSV files with a header row."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180: quotes are escaped by doubling; backslashes, whitespace and NUL are treated literally.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks, so keep each file small.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new directory as CSV that round-trips through `read_csv`."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or malformed record.

    Unquoted empty fields are read as null, and quoted empty fields as empty strings.
    """
    # Spark reads any string equal to nullValue as null, so use a sentinel that is not in the data.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=null_sentinel)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def infer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with one record per line, using header column names and inferred types."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, inferSchema=True, enforceSchema=False
    )
