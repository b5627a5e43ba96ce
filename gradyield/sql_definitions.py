"""Reference SQL implementations of the queries (DuckDB dialect), used by the tests.

Each definition is stored in the ``sql`` directory of its query's package. A first line such as
``-- uses: stg_jobs, stg_layoffs`` declares the other definitions that it depends on.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PREFIX = "-- uses: "


def names() -> set[str]:
    return set(_SQL_FILES)


def statement(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_SQL_FILES[cte].read_text()})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _SQL_FILES[name].read_text().partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).split(", ")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep)
        ),
        name,
    ]
