"""Reference SQL (DuckDB dialect) stating what each query returns, over the raw tables registered
as views under their own names. Tests compare the Spark jobs with these statements."""

from __future__ import annotations

from civitas.plans.sql import audit, cleaning, reports, transit, warehouse

_MODULES = (audit, cleaning, warehouse, reports, transit)


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in _MODULES:
        out.update(module.QUERIES)
    return out
