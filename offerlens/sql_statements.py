"""SQL statements that state what some queries return, for testing.

Each ``.sql`` file lives in a ``sql`` folder beside the code that computes
the query and is named after it.  The statements are written for DuckDB over
the same Parquet tables, registered as views under their table names.
"""

from __future__ import annotations

import glob
import os

_HERE = os.path.dirname(__file__)
SQL_FOLDERS = [os.path.join(_HERE, d, "sql") for d in ("operators", "sources", "streaming", "plans")]


def statements() -> dict[str, str]:
    """``{query name: SQL text}`` for every statement shipped with the package."""
    out = {}
    for folder in SQL_FOLDERS:
        for path in sorted(glob.glob(os.path.join(folder, "*.sql"))):
            with open(path) as f:
                out[os.path.basename(path)[:-4]] = f.read()
    return out
