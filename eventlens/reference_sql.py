"""All reference SQL statements by query name (DuckDB dialect).

Each statement lives beside the code of its query as a ``NAME_SQL``
constant; this module only collects them for tests.
"""

from __future__ import annotations

from .plans import (
    behaviour_sql,
    cars_sql,
    customers_sql,
    machines_sql,
    numbered_sql,
    orders_sql,
    payments_sql,
    streams_sql,
    text_sql,
)
from .rules import reference_sql as rules_sql

_MODULES = [
    rules_sql, behaviour_sql, orders_sql, payments_sql, machines_sql, numbered_sql, text_sql, cars_sql, streams_sql,
    customers_sql,
]


def _collect() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out


ALL: dict[str, str] = _collect()
