"""Reference SQL (DuckDB dialect) stating what some jobs return with their
default parameters, over views named after the input tables.  The tests run
each statement in DuckDB and compare it with the Spark job.  A job's name in double
braces stands for that job's statement."""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """The reference SQL for job ``name``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda used: f"({statement(used[1])})", text)


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
