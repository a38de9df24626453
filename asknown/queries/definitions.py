"""Reference SQL definitions of the queries, written for clarity rather than performance."""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_definitions(*extra_folders: Path) -> dict[str, str]:
    """Load each ``.sql`` file as a single DuckDB statement over the raw tables, keyed by name.

    A file may select from another by name; its dependencies are prepended as CTEs.
    """
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        file.stem: file.read_text()
        for folder in folders
        for file in folder.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name])
        dependencies = [
            dep
            for source in sources
            if source in sql_by_name
            for dep in resolve_dependencies(source)
        ]
        return list(dict.fromkeys([*dependencies, name]))

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{sql_by_name[dep]})"
            for dep in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
