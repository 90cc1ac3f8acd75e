"""DuckDB statements that state independently what some jobs return.

``{name}.sql`` computes the result of the job ``name`` over the input
tables registered as views under their table names. The tests run both and
compare the rows. Text cleaning is spelled out in each statement: strip the
29 characters Python's ``str.isspace`` accepts (RE2 class
``[\\pZ\\x{09}-\\x{0d}\\x{1c}-\\x{1f}\\x{85}]``) at both ends, and read
NULL, '' and a whole cell 'nan' as ''.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of the statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
