"""Locate and read input tables.

A job's `data_dir` is a directory or a list of directories searched in order. This allows keys to
be stored separately from data, and one job's `out_dir` to override the next job's original inputs.
Within a directory, a table is either a raw `<name>.parquet` input or a managed `Table` written by a
job as `<name>`. Use `catalog:<database>` instead of a directory to search a Spark catalog database.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sealframe.sources import files
from sealframe.sources.schemas import SCHEMAS
from sealframe.sources.tables import Table

Folders = str | Sequence[str]

_CATALOG_PREFIX = "catalog:"


def find_file(spark: SparkSession, data_dir: Folders, file_name: str) -> str | None:
    """Return the path of the first input file or directory named `file_name`, or None."""
    folders = (
        folder
        for folder in as_folders(data_dir)
        if not folder.startswith(_CATALOG_PREFIX)
    )
    paths = (f"{folder}/{file_name}" for folder in folders)
    return next((path for path in paths if files.exists(spark, path)), None)


def find_table(spark: SparkSession, data_dir: Folders, name: str) -> str | None:
    """Return a table's location, or None. Within a directory, prefer a `Table` to raw Parquet."""
    for folder in as_folders(data_dir):
        if folder.startswith(_CATALOG_PREFIX):
            if spark.catalog.tableExists(
                f"{folder.removeprefix(_CATALOG_PREFIX)}.{name}"
            ):
                return f"{folder}.{name}"
        elif Table(spark, f"{folder}/{name}").exists():
            return f"{folder}/{name}"
        elif parquet_path := find_file(spark, folder, f"{name}.parquet"):
            return parquet_path
    return None


def get_table_location(spark: SparkSession, data_dir: Folders, name: str) -> str:
    """Return a table's location, raising `FileNotFoundError` if it does not exist."""
    location = find_table(spark, data_dir, name)
    if location is None:
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    return location


def read_location(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a location as a catalog table or `Table`, falling back to raw Parquet."""
    if location.startswith(_CATALOG_PREFIX):
        df = spark.table(location.removeprefix(_CATALOG_PREFIX))
        return df if schema is None else df.to(StructType.fromDDL(schema))
    if (
        not location.endswith(".parquet")
        and (table := Table(spark, location, schema)).exists()
    ):
        return table.read()
    return spark.read.load(location, "parquet", schema)


def read_table(
    spark: SparkSession, data_dir: Folders, name: str, *columns: str
) -> DataFrame:
    """Read an input table with its declared schema, optionally selecting only `columns`."""
    df = read_location(spark, get_table_location(spark, data_dir, name), SCHEMAS[name])
    return df.select(*columns) if columns else df


def read_key_tables(
    spark: SparkSession, data_dir: Folders
) -> tuple[DataFrame, DataFrame]:
    """Read a consistent snapshot of the wrapped secrets' put records and the key vault."""
    while True:
        vault_folders = _get_current_folders(spark, data_dir, "key_vault")
        puts = read_table(spark, data_dir, "scope_secrets")
        vault = read_table(spark, data_dir, "key_vault")
        if _get_current_folders(spark, data_dir, "key_vault") == vault_folders:
            return puts, vault


def get_working_copy(
    spark: SparkSession, data_dir: Folders, name: str, out_dir: str
) -> Table:
    """Return a `Table` in `out_dir`, initialized from the input of the same name if it exists."""
    location = find_table(spark, data_dir, name)
    initial_df = (
        None if location is None else read_location(spark, location, SCHEMAS[name])
    )
    return Table(spark, f"{out_dir}/{name}", SCHEMAS[name], initial_df)


def read_stream(
    spark: SparkSession, data_dir: Folders, name: str, files_per_batch: int
) -> tuple[DataFrame, str]:
    """Return a streaming DataFrame over a table's files, along with its base location.

    For a `Table`, only committed writes are read. Replacing the table resets the stream.
    """
    base_location, *appended_folders = _get_current_folders(spark, data_dir, name)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if base_location.startswith(_CATALOG_PREFIX):
        df = reader.table(base_location.removeprefix(_CATALOG_PREFIX))
        return df.to(StructType.fromDDL(SCHEMAS[name])), base_location
    # A literal streaming source path must be a directory, but a glob can also match a single file.
    names = ",".join(
        folder.rpartition("/")[2] for folder in (base_location, *appended_folders)
    )
    return (
        reader.schema(SCHEMAS[name]).parquet(
            f"{base_location.rpartition('/')[0]}/{{{names}}}"
        ),
        base_location,
    )


def as_folders(data_dir: Folders) -> list[str]:
    """Normalize `data_dir` to a list of directories in search order."""
    folders = data_dir if isinstance(data_dir, (list, tuple)) else [data_dir]
    return [str(folder) for folder in folders]


def _get_current_folders(
    spark: SparkSession, data_dir: Folders, name: str
) -> list[str]:
    """Return the data directories of a `Table`, or the single location of any other source."""
    location = get_table_location(spark, data_dir, name)
    is_managed = not location.startswith(_CATALOG_PREFIX) and not location.endswith(
        ".parquet"
    )
    return Table(spark, location).folders() if is_managed else [location]
