"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

The ``.sql`` file next to a job defines its expected result as simply as possible, ignoring scalability, and
the tests compare the job against it. A ``-- uses: a, b`` line declares dependencies on other SQL files.
``-- uses: c as a`` substitutes file ``c`` for ``a`` in every dependency listed after it.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def sql_definition(name: str) -> str:
    """Build a self-contained query over views named after the input tables, inlining dependencies as CTEs."""
    files = definition_files()
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = files[file_stem].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for entry in line.removeprefix(_USES_PREFIX).split(","):
                    dependency, _, alias = entry.strip().partition(" as ")
                    add_cte(dependency, alias or dependency)
        ctes[cte_name] = sql

    add_cte(name, name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
