"""Reference SQL (DuckDB dialect) that defines each query's expected result for tests.

The statements live in the ``sql`` folder next to each query and favour obvious correctness over
performance. A ``$name`` placeholder refers to the result of ``name.sql``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from pathlib import Path
from string import Template

# Statements derived from a base statement by overriding one of its inputs.
VARIANTS = {
    "frozen_evaluation": ("recommender_evaluation", {"known_facts": "train_facts"}),
    "train_lifetime_rules": ("lifetime_basket_rules", {"known_facts": "train_facts"}),
    "lists_by_lifetime_rules": (
        "rec_rules",
        {"last_product_rules": "train_lifetime_rules"},
    ),
    "multi_item_evaluation": ("recommender_evaluation", {"facts": "multi_item_facts"}),
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in Path(__file__).parent.parent.glob("**/sql/*.sql")
    }


def defined_names() -> set[str]:
    """Return the names of all statements, including variants."""
    return {*_find_sql_files(), *VARIANTS}


def definition_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build the SQL for statement ``name`` over the raw tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def register_cte(table: str) -> str:
        if table not in ctes:
            ctes[table] = render_sql((overrides or {}).get(table, table))
        return table

    def render_sql(statement: str) -> str:
        if statement in VARIANTS:
            return definition_sql(*VARIANTS[statement])
        template = Template(_find_sql_files()[statement].read_text(encoding="utf-8"))
        return template.substitute(
            {ref: register_cte(ref) for ref in template.get_identifiers()}
        )

    register_cte(name)
    cte_sql = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}\n"
