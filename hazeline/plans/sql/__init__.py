"""Reference SQL implementations of the queries, in the DuckDB dialect.

They favor clarity over scalability, using one window per key and all-pairs comparisons. The tests
compare their results with the Spark queries. Timestamps are timezone-naive UTC.

A header line like ``-- uses: a=b, c`` declares the statements that a statement reads as tables. ``a=b``
substitutes the result of ``b`` wherever the statement or one of its dependencies reads ``a``.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses: "


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    """Add the transitive dependencies of ``sql`` to ``ctes`` in topological order."""
    header = sql.partition("\n")[0]
    for entry in (
        header.removeprefix(_USES_PREFIX).split(", ")
        if header.startswith(_USES_PREFIX)
        else []
    ):
        name, _, replacement = entry.partition("=")
        if name in ctes:
            continue
        if replacement:
            ctes[name] = load_statement(replacement)
        else:
            _collect_dependencies(_read_sql(name), ctes)
            ctes[name] = _read_sql(name)


def with_dependencies(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs so that it needs only the input tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies prepended as CTEs."""
    return with_dependencies(_read_sql(name))
