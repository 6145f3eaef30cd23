"""Reference DuckDB queries that define each job's expected output, not optimized for scale.

A definition is a ``.sql`` file named after the job and stored next to its code. It reads the input
tables as views and can declare dependencies on other definitions in a ``-- uses:`` line. Jobs never
run this SQL; tests compare job output against it, and it can be used to verify results manually.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def definition_files() -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def definition(name: str) -> str:
    """Return a self-contained query for the definition called ``name``."""
    return with_definitions(f"-- uses: {name}\nselect * from {name}")


def with_definitions(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    files = definition_files()
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
            if name not in dependencies:
                body = files[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} as (\n{body})" for name, body in dependencies.items())
    return f"with {ctes}\n{query}" if dependencies else query
