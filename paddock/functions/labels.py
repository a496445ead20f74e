"""Column expressions that map codes, numbers and conditions to labels using lookup tables."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

YES = "はい"
NO = "いいえ"

Columns = dict[str, Column]
"""A mapping of column names to expressions, as accepted by `DataFrame.withColumns`."""


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def _quote_sql_string(value: str | int) -> str:
    if isinstance(value, int):
        return f"{value}L"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def decode(
    code: str,
    labels: Mapping[str, str] | Mapping[str, int],
    keep_unlisted: bool = False,
) -> Column:
    """Map a code to its label. Unknown codes become null, or pass through if `keep_unlisted` is set."""
    map_entries = ", ".join(
        f"{_quote_sql_string(key)}, {_quote_sql_string(label)}"
        for key, label in labels.items()
    )
    lookup_sql = f"try_element_at(map({map_entries}), {code})"
    return expr(f"coalesce({lookup_sql}, {code})" if keep_unlisted else lookup_sql)


def code_label_columns(lookup_tables: Mapping[str, Mapping[str, str]]) -> Columns:
    """Return an `X_label` column for every code column X in `lookup_tables`."""
    return {
        f"{code}_label": decode(code, labels) for code, labels in lookup_tables.items()
    }


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first rule whose condition is true."""
    first, *rest = rules
    case_expr = reduce(lambda acc, rule: acc.when(*rule), rest, when(*first))
    return case_expr if default is None else case_expr.otherwise(default)


def band(value: Column, lower_bounds: Mapping[float, str]) -> Column:
    """Bucket a value by inclusive lower bounds and return the bucket's label, or null if it is below all bounds."""
    return first_match(
        (value >= bound, lower_bounds[bound])
        for bound in sorted(lower_bounds, reverse=True)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def to_yes_no(condition: Column) -> Column:
    """Return `YES` if the condition is true, and `NO` if it is false or null."""
    return when(condition, YES).otherwise(NO)


def yes_or_null(condition: Column) -> Column:
    return when(condition, YES)


def flag_label(code: str) -> Column:
    """Return `YES` if the code is exactly `1`, otherwise `NO`."""
    return to_yes_no(expr(f"{code} = '1'"))
