"""Reference SQL that states what several jobs return, for tests.

Each ``.sql`` file in ``sql/`` beside this module is either a shared
relation (cleaned lines, invoices, product totals, baskets ...) or the body of
one job's result, written for DuckDB over the raw tables registered as views
under their own names. ``reference_query(name)`` prefixes a body with every
shared relation as a CTE, so the text runs on its own.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Shared relations, each allowed to use the ones before it.
SHARED_RELATIONS = [
    "typed_lines",
    "valid_lines",
    "invoices",
    "product_totals",
    "product_names",
    "eligible_baskets",
    "basket_items",
    "basket_item_counts",
    "basket_pair_counts",
    "pair_stats",
    "directed_rules",
    "two_way_rules",
    "product_abc_classes",
    "product_cancellations",
    "rfm_features",
    "cohort_assignments",
    "cohort_counts",
    "order_events",
    "customer_order_history",
]


@cache
def sql_text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of job results that have a reference query."""
    shared = set(SHARED_RELATIONS) - {"typed_lines", "basket_items", "pair_stats", "directed_rules"}
    bodies = {p.stem for p in _SQL_DIR.glob("*.sql")} - set(SHARED_RELATIONS)
    return sorted(bodies | (shared & {p.stem for p in _SQL_DIR.glob("*.sql")}))


def reference_query(name: str) -> str:
    """Self-contained DuckDB query for the result ``name``."""
    present = [r for r in SHARED_RELATIONS if (_SQL_DIR / f"{r}.sql").exists()]
    if name in present:
        return _with_relations(present[: present.index(name) + 1], f"SELECT * FROM {name}")
    return _with_relations(present, sql_text(name))


def with_shared_relations(body: str) -> str:
    """Self-contained DuckDB query for a body that uses the shared relations."""
    return _with_relations([r for r in SHARED_RELATIONS if (_SQL_DIR / f"{r}.sql").exists()], body)


def _with_relations(upto: list[str], body: str) -> str:
    ctes = ",\n".join(f"{r} AS (\n{_strip_comments(sql_text(r))}\n)" for r in upto)
    body = _strip_comments(body).lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
