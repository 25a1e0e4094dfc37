"""Reference SQL (DuckDB dialect) stating what each job returns.

One file per job, named after it. Each query reads the input tables as views
under their table names (``retail_orders``, ``device_log_lines``, ...). The
test suite runs them with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
