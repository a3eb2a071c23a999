"""Reference SQL for the queries, used to validate results on small datasets with DuckDB."""

from importlib.resources import files

from wickwork.plans import Query


def with_tick_ctes(statement: str) -> str:
    """Prepend the shared tick CTEs, such as `usable` and `clean`, to a SQL statement."""
    ctes = (files(__package__) / "tick_selections.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{statement}\n)"


def get_duckdb_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement over the input tables, or None if it has no SQL file."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    return (
        with_tick_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
