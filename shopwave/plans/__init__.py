"""The warehouse jobs, each a function of a session and a folder of raw tables."""

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """Reference SQL stating what query ``name`` returns, from ``<name>.sql`` beside the
    job code. It runs in DuckDB over the raw tables registered as views by name."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
