"""Reference DuckDB SQL for testing the queries, written for clarity rather than speed.

``<query>.sql`` reads the tables as views of the same names. It may use the shared steps in
``steps/``, and may override one inline in a block from ``-- step: <name>`` to ``;``.
``build_statement`` prepends the steps to the query as common table expressions (CTEs).
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_FOLDER = files(__name__)
_INLINE_STEP_PATTERN = re.compile(r"-- step: (\w+)\n(.*?);\n+", re.DOTALL)


def names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(_read_sql_files(_SQL_FOLDER))


def build_statement(name: str) -> str:
    """Build the self-contained SQL statement for a query."""
    return prepend_steps(_read_sql_files(_SQL_FOLDER)[name])


def prepend_steps(query: str) -> str:
    """Prepend the steps that ``query`` depends on, directly or transitively, as CTEs."""
    steps = _read_sql_files(_SQL_FOLDER / "steps") | dict(
        _INLINE_STEP_PATTERN.findall(query)
    )
    body = _INLINE_STEP_PATTERN.sub("", query)
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in steps and token not in ctes:
                collect_ctes(steps[token])
                ctes[token] = f"{token} AS (\n{steps[token]})"

    collect_ctes(body)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }
