"""Tests that the README lists every job and that its example runs as written."""

import re
from pathlib import Path

from sealframe import cli
from tests.support.books import assert_same_rows

README = Path(__file__).resolve().parent.parent / "README.md"


def test_every_job_is_listed():
    assert [
        name for name in cli.discover_jobs() if f"`{name}`" not in README.read_text()
    ] == []


def test_table_encryption_example(spark, out):
    # These employee records are synthetic.
    people_df = spark.createDataFrame(
        [
            ("north", "ada@corp.example", 4100, ("1 Elm Row", "Eastby"), "ZQ-1"),
            ("south", "bo@corp.example", None, None, ""),
        ],
        """secret_scope string, manager_email string, salary int,
           address struct<street: string, city: string>, national_id string""",
    )
    example_match = re.search(
        r"your own tables\s+```python(.*?)```", README.read_text(), re.DOTALL
    )
    namespace = {
        "spark": spark,
        "people": people_df,
        "key_location": f"{out}/keys",
        "data_location": out,
    }
    exec(example_match[1], namespace)
    assert_same_rows(namespace["restored"].collect(), people_df.collect())
    assert_same_rows(namespace["own_salaries"], [(4100,)])
