"""DuckDB SQL reference implementations, used to validate the jobs against a second engine.

The `.sql` file next to each job computes the same result directly and is not optimized for scale. Queries read
the input tables by name, share the CTEs in `sources/terms.sql`, and may use four macros:
`$integer(text)`, `$decimal(text)`, `$date(text)`, and `$query(folder/name)` to inline another file as a subquery.
"""

import re
from importlib.resources import files

_MACRO_PATTERN = re.compile(r"\$(integer|decimal|date|query)\(([^()]+)\)")
_MACRO_TEMPLATES = {
    "integer": "try_cast(regexp_extract({0}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)",
    "decimal": "try_cast(regexp_extract({0}, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1) AS DOUBLE)",
    "date": "try_strptime(if({0} > '0001', regexp_extract({0}, '^[0-9]{{8}}$'), NULL), '%Y%m%d')::DATE",
}


def _expand_macros(query_name: str) -> str:
    def expand_match(match: re.Match) -> str:
        macro, argument = match.groups()
        return (
            f"({load_sql(argument)})"
            if macro == "query"
            else _MACRO_TEMPLATES[macro].format(argument)
        )

    return _MACRO_PATTERN.sub(
        expand_match,
        files("paddock").joinpath(f"{query_name}.sql").read_text(encoding="utf-8"),
    )


def load_sql(query_name: str) -> str:
    """Return the self-contained SQL statement for a query such as `features/tip_marks`."""
    return f"WITH\n{_expand_macros('sources/terms')}\nSELECT * FROM (\n{_expand_macros(query_name)}\n)"
