"""DuckDB statements that state what each job returns, used as test oracles.

Each ``NAME.sql`` reads the tables as views named after them and returns the
same rows as the job ``NAME``. They are specifications, not execution paths.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The oracle statement for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have an oracle statement."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
