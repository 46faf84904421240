"""DuckDB SQL reference implementations that tests compare against the Spark jobs.

Each ``.sql`` file defines the table of the same name, and may read the input tables and tables
defined in other files. The SQL favors readability, runs on a single machine and shares no code
with the Spark jobs.
"""

import re
from collections.abc import Mapping
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_SUBSTITUTION = re.compile(r"\{\{(\w+) over (\w+) as (\w+)\}\}")


def build_query(table_name: str) -> str:
    """Build a self-contained query for one of the defined tables."""
    return resolve_ctes(f"SELECT * FROM {table_name}")


def resolve_ctes(query: str, table_overrides: Mapping[str, str] | None = None) -> str:
    """Prepend a ``WITH`` clause that defines the tables ``query`` depends on.

    ``{{a over b as c}}`` expands to a subquery that computes table ``a`` using ``b`` for ``c``.
    """
    ctes = {
        name: f"SELECT * FROM {source}"
        for name, source in (table_overrides or {}).items()
    }

    def register_cte(name: str) -> None:
        sql_file = files(__name__) / f"{name}.sql"
        if name not in ctes and sql_file.is_file():
            ctes[name] = expand_sql(sql_file.read_text(encoding="utf-8"))

    def expand_sql(sql: str) -> str:
        for name in [
            *_TABLE_NAME.findall(sql),
            *(groups[1] for groups in _TABLE_SUBSTITUTION.findall(sql)),
        ]:
            register_cte(name)
        return _TABLE_SUBSTITUTION.sub(
            lambda m: f"({resolve_ctes(f'SELECT * FROM {m[1]}', {m[3]: m[2]})})", sql
        )

    body = expand_sql(query)
    clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {clauses}\n{body}" if clauses else body
