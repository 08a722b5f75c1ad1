"""End-to-end jobs, one module per data family.

Each module offers DataFrame-to-DataFrame functions and, for the jobs that a
reference SQL statement can state exactly, a ``.sql`` file beside it that
computes the same result in DuckDB over tables of the same names.
"""

from __future__ import annotations

from importlib import resources as package_files


def reference_sql(name: str) -> str:
    """Text of the DuckDB statement ``name.sql`` kept beside the job modules."""
    return package_files.files(__package__).joinpath(f"{name}.sql").read_text()
