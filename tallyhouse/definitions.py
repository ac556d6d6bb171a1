"""Reference SQL definitions of the datasets, in DuckDB's dialect.

Each package has one ``sql/<dataset>.sql`` file for every dataset whose output can be specified
exactly. The files define a job's expected output as simply as possible, without optimizing for
scale. Tests compare the Spark jobs against them; the jobs themselves never run them.

A definition may reference other datasets by name. DuckDB uses floating-point division, so
definitions use the ``quotient(a, b, places)`` macro for exact division. It rounds half away from
zero and returns null if ``b`` is 0.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_QUOTIENT_PATTERN = re.compile(r"\bquotient\(([^,]+),\s([^,]+), (\d)\)")


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {
        file.stem: _QUOTIENT_PATTERN.sub(
            _expand_quotient_macro, file.read_text("utf-8")
        )
        for file in files
    }


def _expand_quotient_macro(quotient: re.Match[str]) -> str:
    dividend = quotient[1]
    divisor = quotient[2]
    places = int(quotient[3])
    a, b = (
        f"(abs({x})::DECIMAL(38, 6) * 1000000)::HUGEINT" for x in (dividend, divisor)
    )
    unscaled = f"(2 * {a} * {10**places} + {b}) // nullif(2 * {b}, 0)"
    return f"(sign({dividend}) * sign({divisor}) * ({unscaled}) * {10**-places:.{places}f})"


def build_definition_sql(dataset: str) -> str:
    """Build a query that computes ``dataset`` from views named after the raw tables."""
    if dataset not in _load_definitions():
        raise KeyError(f"{dataset} has no SQL definition")
    return prepend_definitions(f"SELECT * FROM {dataset}")


def prepend_definitions(statement: str) -> str:
    """Prefix ``statement`` with a CTE for every dataset it depends on."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in _TABLE_NAME_PATTERN.findall(sql):
            if name in _load_definitions() and name not in ctes:
                collect_ctes(_load_definitions()[name])
                ctes[name] = f"{name} AS (\n{_load_definitions()[name]})"

    collect_ctes(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"


def list_defined_datasets() -> frozenset[str]:
    """Return the names of all datasets that have a SQL definition."""
    return frozenset(_load_definitions())
