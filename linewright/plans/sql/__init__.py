"""DuckDB SQL that states what a job returns, where plain SQL can state it.

Each ``.sql`` file reads the tables as views named after them and returns the
same columns as its job; tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all statements in this folder."""
    return sorted(
        p.name.removesuffix(".sql")
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
