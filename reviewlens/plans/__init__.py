"""Jobs and queries over a folder of tables.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame; the jobs among them also write their stage tables below the
session's shared work folder. Each query with an exact SQL statement of its
result has that statement in a ``.sql`` file beside its module, read with
:func:`expected_sql`.
"""

from __future__ import annotations

from importlib import resources
from string import Template



def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the exact result of query ``name``.

    Shared building blocks (``${raw_reviews}`` and friends) are spliced in,
    so every statement is self-contained over the base tables.
    """
    folder = resources.files(__package__).joinpath("sql")
    parts = {f.name[1:-4]: f.read_text() for f in folder.iterdir()
             if f.name.startswith("_") and f.name.endswith(".sql")}
    text = _read(name)
    for _ in range(8):
        if "${" not in text:
            break
        text = Template(text).safe_substitute(parts)
    return text


def available_sql() -> list[str]:
    files = resources.files(__package__).joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))
