"""General helpers for building column expressions and column names."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote a string as a SQL literal, escaping dollar signs to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to duplicate names, comparing case-insensitively as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}#{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def to_double_array(names: Iterable[str]) -> Column:
    """Combine numeric columns into a single `array<double>` column."""
    return F.expr(
        f"CAST(array({', '.join(map(quote_identifier, names))}) AS array<double>)"
    )


def matches_all(equalities: Mapping[str, object]) -> Column:
    """Build a null-safe predicate that is true when every named column equals its value.

    A value of None matches null, and a list matches any of its items.
    """

    def build_predicate(name: str, value: object) -> Column:
        column = F.col(quote_identifier(name))
        if isinstance(value, list):
            return column.isNotNull() & column.isin(value)
        return column.eqNullSafe(value)

    return reduce(
        operator.and_, starmap(build_predicate, equalities.items()), F.lit(True)
    )


def matches_any(alternatives: Iterable[Mapping[str, object]]) -> Column:
    """Build a predicate that is true when at least one set of equalities matches."""
    return reduce(operator.or_, map(matches_all, alternatives), F.lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if there is none."""
    labels = (F.when(condition, name) for name, condition in conditions.items())
    return F.coalesce(*labels, F.lit(otherwise))
