"""Load the reference SQL for job results, stored in ``.sql`` files next to the jobs and run in DuckDB by the tests."""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_statement_names() -> list[str]:
    """List the names of all SQL statements, including shared subqueries."""
    return sorted(path.stem for path in _PACKAGE.rglob("*.sql"))


def statement(name: str) -> str:
    """Load ``<name>.sql``, expanding each ``${other}`` placeholder to that statement as a subquery."""
    paths = list(_PACKAGE.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"expected one statement named {name!r}, found {len(paths)}")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{statement(match[1])})",
        paths[0].read_text(encoding="utf-8"),
    )
