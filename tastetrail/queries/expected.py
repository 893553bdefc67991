"""Reference DuckDB SQL that computes expected query results independently of Spark."""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by result name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement over the archive tables.

    Dependencies listed in a file's ``-- uses:`` directives are included recursively as CTEs.
    """
    sql_files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
