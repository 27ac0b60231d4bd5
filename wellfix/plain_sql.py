"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements live in the `sql` directory next to the job code. They favor clarity over scalability
and share no logic with the jobs, so the tests use them as an independent oracle.

A statement can select from another by its file name. `FROM @name` inlines the other statement as a
subquery, so it reads any input tables that the outer statement has redefined. `@name(a, b)` is a macro
that expands to `plans/sql/expressions/name.sql`, with `a` and `b` substituted for `$1` and `$2`.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


@cache
def _read_sql_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }


def _load_statements() -> dict[str, str]:
    return _read_sql_files("*/sql/*.sql")


def _expand_macros(sql: str) -> str:
    def expand_call(match: re.Match) -> str:
        arguments = [argument.strip() for argument in match[2].split(",")]
        body = _read_sql_files("plans/sql/expressions/*.sql")[match[1]]
        return (
            "("
            + _expand_macros(
                re.sub(
                    r"\$([1-9])",
                    lambda placeholder: arguments[int(placeholder[1]) - 1],
                    body,
                )
            )
            + ")"
        )

    return re.sub(r"@(\w+)\(([^()]*)\)", expand_call, sql)


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement `name` in topological order."""
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
        if table in _load_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in [*_resolve_dependencies(table), table]
        )
    )


def has_statement(name: str) -> bool:
    return name in _load_statements()


def expand_references(sql: str) -> str:
    """Inline all `@` statement references and macro calls in `sql`."""
    return re.sub(
        r"(?<=FROM )@(\w+)",
        lambda match: f"({render_statement(match[1])})",
        _expand_macros(sql),
    )


def render_statement(name: str) -> str:
    """Render the named statement as a self-contained SELECT, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]}\n)"
        for cte_name in [*_resolve_dependencies(name), name]
    )
    return f"WITH {expand_references(ctes)}\nSELECT * FROM {name}"
