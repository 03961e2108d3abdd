"""Independent DuckDB reference SQL used to verify query results in tests.

Each statement is stored in the `sql` directory next to its query's code. Within a statement, `@name`
expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("**/sql/*.sql"))


def load_statement(name: str) -> str:
    """Return a statement's SQL with references expanded. It expects views named after the input tables."""
    [path] = _PACKAGE_DIR.glob(f"**/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_statement(match[1])}\n)", sql)
