"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it describes and reads the input tables
as views of the same names. Tests run these statements and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
