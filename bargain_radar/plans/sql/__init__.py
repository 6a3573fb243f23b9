"""Reference implementations of the queries in DuckDB SQL, over views of the input tables.

The statements favor clarity over speed and serve as the test oracle for the Spark jobs. Each
file is named after the result it computes and may reference other files by name as tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a single statement with the SQL file `name` and all its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes and has_statement(cte_name):
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
