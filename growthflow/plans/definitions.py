"""Reference implementations of the queries in DuckDB SQL.

The files in ``sql/`` favour readability over performance and share no code with the Spark jobs,
so they serve as an independent test oracle. A file declares its dependencies in a line such as
``-- uses: daily_activity as activity, growth_of_activity``.
"""

import re
from importlib.resources import files

_SQL_DIR = files("growthflow.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Estimates and models cannot have one."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Load a query as a self-contained SQL statement over the tables in a data directory."""
    return with_dependencies(_read_sql(name))


def with_dependencies(sql: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions (CTEs)."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in _USES_PATTERN.findall(sql):
        for entry in line.split(", "):
            name, _, alias = entry.partition(" as ")
            dependencies |= {
                **_resolve_dependencies(_read_sql(name)),
                alias or name: _read_sql(name),
            }
    return dependencies
