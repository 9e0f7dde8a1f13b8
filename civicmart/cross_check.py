"""Independent DuckDB reference queries for validating job output.

Each query lives in a ``sql`` directory next to its job and reads the input tables by name. A query
declares its dependencies on other queries in a line such as ``-- uses: stg_transit, dim_date``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all reference queries by name, inlining their dependencies as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    queries = {
        path.stem: path.read_text()
        for directory in search_dirs
        for path in directory.glob("*/sql/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(queries[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [
                    resolved
                    for dep in direct_deps
                    for resolved in resolve_dependencies(dep)
                ]
                + [name]
            )
        )

    def build_standalone_query(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{queries[dep]})" for dep in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_standalone_query(name) for name in queries}
