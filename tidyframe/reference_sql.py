"""Plain-SQL statements of what the jobs compute, for checking them against an
independent engine (DuckDB) over the same tables registered as views.

Each statement is a ``.sql`` file beside the code it describes, in
``tidyframe.plans``, ``tidyframe.sources`` or ``tidyframe.operators``. A
statement may include another with ``@name@``; it is inlined as a subquery.
``@next:name@`` includes it over the next day's extracts instead.
"""

from __future__ import annotations

import re
from importlib.resources import files

PACKAGES = ("tidyframe.plans", "tidyframe.sources", "tidyframe.operators")
_INCLUDE = re.compile(r"@(next:)?([a-z_]+)@")
_EXTRACT = re.compile(r"\b(license|owner)_extract\b")


def statement_text(name: str) -> str:
    for package in PACKAGES:
        path = files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no statement named {name!r}")


def reference_sql(name: str) -> str:
    """The statement ``name`` with every included statement inlined."""


    def included(found: re.Match) -> str:
        text = reference_sql(found.group(2))
        return _EXTRACT.sub(r"\1_extract_next", text) if found.group(1) else text

    return _INCLUDE.sub(included, statement_text(name))
