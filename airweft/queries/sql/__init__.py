"""Reference implementations of the queries in DuckDB SQL, over views of the landing zone tables.

These statements favour clarity over speed and share no code with the Spark jobs, so the tests use
them as an independent oracle. Each file is one ``SELECT`` and may reference other files as tables
by declaring them with ``-- uses: a, b``. The directive ``-- applies: a to b as c`` defines the
table ``applied``: the result of ``a`` with its input ``c`` replaced by ``b``.
"""

import re
from importlib import resources


def names() -> set[str]:
    """Return the names of all SQL statements."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def build_statement(name: str, **overrides: str) -> str:
    """Build an executable query for the named statement, with its dependencies as CTEs."""
    ctes = {}
    for alias, replacement in overrides.items():
        ctes[alias] = build_statement(
            replacement, **{cte_name: overrides[cte_name] for cte_name in ctes}
        )

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", sql, re.M))
        ):
            add_cte(dependency)
        for query_name, replacement, alias in re.findall(
            r"^-- applies: (\w+) to (\w+) as (\w+)$", sql, re.M
        ):
            ctes["applied"] = build_statement(
                query_name, **overrides | {alias: replacement}
            )
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
