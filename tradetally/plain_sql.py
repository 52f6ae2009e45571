"""Reference SQL implementations of the queries.

Each query expressible in SQL has an adjacent sql/NAME.sql file in the DuckDB dialect, written for clarity rather
than scale. Tests compare the Spark queries against these. ${NAME} expands to the named statement as a subquery.
"""

import re
from pathlib import Path


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements from the library and `extra_dirs`, keyed by name, with references expanded."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    templates = {
        path.stem: path.read_text("utf-8")
        for root in search_dirs
        for path in root.glob("*/sql/*.sql")
    }

    def expand_references(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{expand_references(match[1])})",
            templates[name],
        )

    return {name: expand_references(name) for name in sorted(templates)}
