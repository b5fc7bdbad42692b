"""DuckDB SQL that states what a query returns, one file per computation.

Each file reads the input tables as views named after them (``silver_sales``,
``bronze_sales``, ``api_payloads``).  The test suite runs the same
computation on Spark and compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def read_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()
