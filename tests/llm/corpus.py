"""Synthetic test documents and helpers for building DataFrames from rows."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sealframe.sources.scratch import materialize

# Unused input columns whose names deliberately collide with the operators' internal columns.
CLASHING_COLUMN_NAMES = """
    row id doc checksum node rank first count copies fingerprint component_id score cut hits seeds
    n_words n_removed repeats token_ids digest number piece shard slot keys weight group place tie
    content payload page original vector filters end written escaped toxic odd.name
""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


PASSAGE = generate_text(1, 60)

EDGE_CASE_DOCUMENTS = [
    (1, generate_text(2, 200)),
    (2, generate_text(2, 200)),
    (3, generate_text(2, 200).upper() + " end"),
    (4, f"{generate_text(3, 50)} {PASSAGE} {generate_text(4, 50)}"),
    (5, f" \t{PASSAGE.replace(' ', chr(10))}\r\n{generate_text(5, 10)} "),
    (6, None),
    (7, ""),
    (8, " \t\n\x0b\x0c\r "),
    (9, "One"),
    (10, "two WORDS"),
    (11, "Ärger İstanbul ΟΔΟΣ 漢字 🙂🙃 no break \x00nul\x00 \x1c it's they'll"),
    (12, generate_text(6, 80)),
    (12, generate_text(6, 80)),
    (13, generate_text(7, 40)),
    (13, f"{generate_text(8, 40)} {PASSAGE}"),
    (None, generate_text(9, 45)),
    (None, PASSAGE),
    (None, None),
    (0, generate_text(10, 45)),
    (-(2**63), "la " * 300),
    (2**63 - 1, f"{generate_text(11, 30_000)} {PASSAGE}"),
    (14, "x" * 50_000),
]


def table(spark, rows, schema: str):
    """Build a materialized DataFrame from `rows`, adding the `CLASHING_COLUMN_NAMES` columns."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CLASHING_COLUMN_NAMES
        if name not in schema.names
    ]
    return materialize(df.select("*", *extra_columns).coalesce(2))


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def stored(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = ds.dataset(f"{folder}/{table_name}.parquet").to_table(list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_components(num_nodes: int, edges) -> list[int]:
    """Label nodes 0 to `num_nodes - 1` with the smallest node in their connected component."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def get_component_min_ids(ids, edges) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component."""
    components = find_components(len(ids), edges)
    min_ids = {}
    for component, row_id in zip(components, ids):
        if row_id is not None:
            min_ids[component] = min(row_id, min_ids.get(component, row_id))
    return [min_ids.get(component) for component in components]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
