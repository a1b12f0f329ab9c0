"""Reference DuckDB queries that the tests compare job results against. They are not optimized for scale.

Each file is named after the result it computes. A `${name}` placeholder expands to the query in another file.
`$row_cap` expands to the default per-file row limit, which is disabled within `${uncapped name}`.
"""

import re
from importlib.resources import files

from fundtrail.operators.cleaning import DEFAULT_ROW_CAP


def has_statement(name: str) -> bool:
    """Return whether a reference query exists for `name`. Estimates and trained models have none."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def get_statement(name: str, apply_row_cap: bool = True) -> str:
    """Return the query with all placeholders expanded. It reads from views named after the input tables."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    sql = sql.replace(
        "$row_cap", str(DEFAULT_ROW_CAP) if apply_row_cap else "'infinity'::DOUBLE"
    )
    return re.sub(
        r"\$\{(uncapped )?(\w+)\}",
        lambda m: f"(\n{get_statement(m[2], apply_row_cap and not m[1])})",
        sql,
    )
