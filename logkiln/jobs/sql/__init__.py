"""Reference implementations of the jobs in plain DuckDB SQL, over views named after the datasets.

The queries are written for clarity rather than speed. The tests compare job output against their results.
"""

from importlib.resources import files


def reference_sql(name: str) -> str:
    """Return the query in `<name>.sql`, prefixed with the CTEs from `shared_relations.sql`."""
    shared_ctes, query = (
        (files(__name__) / f"{stem}.sql").read_text("utf-8")
        for stem in ("shared_relations", name)
    )
    return f"WITH {shared_ctes}\nSELECT * FROM (\n{query})"
