"""Runnable jobs, grouped by dataset.

A job is a function that takes a SparkSession and either a ``data_dir`` containing the tables in
:mod:`tallyforge.sources.tables` or its input file paths, and returns its main result.
Jobs that also write tables accept an ``output_dir``, which defaults to a new directory on the
cluster's shared storage.

Jobs that can be expressed in plain SQL have a DuckDB reference query in ``sql/<job>.sql``. The tests
compare each job's output against that query.
"""

from importlib.resources import files


def get_reference_sql(job_name: str) -> str:
    """Return the single-node reference query that defines a job's expected result."""
    return (files(__name__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
