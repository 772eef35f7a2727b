"""Jobs: each reads the input tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def expected_sql() -> dict[str, str]:
    """DuckDB SQL that states what some store-side jobs return, keyed by job name.

    The SQL reads the input tables registered as views under their names and
    uses each job's default parameters.
    """
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
