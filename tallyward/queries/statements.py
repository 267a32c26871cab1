"""Reference SQL for the queries, in the DuckDB dialect.

Each statement is a concise equivalent of the Spark implementation, and the tests compare their
results. In a SQL file, ``{{name}}`` expands to the contents of ``name.sql`` as a subquery.
"""

import re
from importlib import resources

# Shared CTEs that a statement can reference by name, listed in dependency order.
_SHARED_TABLES = {
    "checked_lines": "checked_lines",
    "dated_rows": "normalize_dates",
    "donor_names": "greatest_names",
    "clinic_data": "clean_appointments",
    "master": "build_master",
}


def _get_sql_file(name: str):
    return resources.files(__package__) / "sql" / f"{name}.sql"


def _expand_sql_template(name: str) -> str:
    template = _get_sql_file(name).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({_expand_sql_template(match[1])})", template
    )


def has_statement(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and model queries do not."""
    return _get_sql_file(name).is_file()


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, including any required CTEs."""
    sql = f"SELECT * FROM ({_expand_sql_template(name)})"
    ctes = []
    for table, template_name in reversed(_SHARED_TABLES.items()):
        if re.search(rf"\b{table}\b", " ".join([*ctes, sql])):
            ctes.insert(0, f"{table} AS ({_expand_sql_template(template_name)})")
    return f"WITH {', '.join(ctes)} {sql}" if ctes else sql
