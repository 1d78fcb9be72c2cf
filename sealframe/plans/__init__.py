"""Jobs and reports over a directory of payroll tables.

Each takes a Spark session and that directory, and returns a DataFrame. Jobs that write accept an
`out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Inputs are never
modified: a job that updates a table works on its own copy in `out_dir`.

Constants ending in `_SQL` are reference queries in plain DuckDB SQL. The tests compare each report
against its reference query.
"""
