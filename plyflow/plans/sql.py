"""Load the DuckDB statements that the queries are tested against."""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every ``.sql`` file in this package, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_sql_statement(path: Path) -> str:
    """Build a file's SQL statement, recursively including its ``-- uses:`` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(sql_path: Path) -> None:
        sql = sql_path.read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(sql_files()[dependency])
        ctes.setdefault(sql_path.stem, sql)

    add_cte(path)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {path.stem}"


def get_equivalent_sql(name: str) -> str:
    """Return the complete SQL statement for a named query or shared step."""
    return build_sql_statement(sql_files()[name])
