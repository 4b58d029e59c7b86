"""Reference DuckDB SQL statements that define the expected result of each query.

The statements are an executable specification: short, unoptimised and independent of the Spark code,
which is tested against them. Each is a file in the ``sql`` directory next to the code that it
describes. A ``-- needs: a, b`` line declares dependencies on other statements, and ``$now`` is a
placeholder for the run timestamp.
"""

import re
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.*)$", re.MULTILINE)


def find_statement_files(extra_roots: Iterable[Path] = ()) -> dict[str, Path]:
    return {
        file.stem: file
        for root in (_PACKAGE_DIR, *extra_roots)
        for file in sorted(root.glob("*/sql/*.sql"))
    }


def render_statement(name: str, now: datetime, extra_roots: Iterable[Path] = ()) -> str:
    """Render a statement as a self-contained query with its dependencies as CTEs.

    The query reads from views named after the input tables and assumes the default settings.
    """
    files = find_statement_files(extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (
                files[cte_name]
                .read_text(encoding="utf-8")
                .replace("$now", f"TIMESTAMP '{now}'")
            )
            for dependencies in _DEPENDENCY_PATTERN.findall(sql):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
