"""Lenient parsers for the numbers, dates and times that the feeds deliver as strings.

Malformed input returns null instead of raising an error. Every cast is guarded by a regex because Spark
accepts more formats than the feeds allow: it would cast `12.1F`, `NaN` and `1e3` to doubles.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"
DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"
CLOCK_TIME_PATTERN = r"^(?:[01]?[0-9]|2[0-3])[0-5][0-9]\z"
RACE_TIME_PATTERN = r"^(?!0000)[0-9]{4}\z"
TRIM_PATTERN = r"(?U)^\s+|\s+\z"


def _if_matches(text: str, pattern: str, value_sql: str) -> Column:
    return expr(f"if({text} RLIKE r'{pattern}', {value_sql}, NULL)")


def integer(text: str) -> Column:
    """Parse optionally signed ASCII digits as a long, ignoring surrounding spaces."""
    return _if_matches(text, INTEGER_PATTERN, f"try_cast({text} AS BIGINT)")


def decimal(text: str) -> Column:
    """Parse optionally signed ASCII digits with at most one decimal point as a double, ignoring surrounding spaces."""
    return _if_matches(text, DECIMAL_PATTERN, f"try_cast({text} AS DOUBLE)")


def tenths(text: str) -> Column:
    """Parse a decimal expressed in tenths: `570` becomes 57.0."""
    return _if_matches(text, DECIMAL_PATTERN, f"try_cast({text} AS DOUBLE) / 10")


def embedded_integer(text: str) -> Column:
    """Strip everything except ASCII digits and parse the result as a long: `2回` becomes 2."""
    return expr(f"try_cast(nullif(regexp_replace({text}, '[^0-9]', ''), '') AS BIGINT)")


def embedded_decimal(text: str) -> Column:
    """Strip everything except ASCII digits and decimal points and parse the result: `52.0*` becomes 52.0."""
    return decimal(f"regexp_replace({text}, '[^0-9.]', '')")


def date(text: str) -> Column:
    """Parse an eight-digit yyyyMMdd string as a date, or return null if it is invalid."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return _if_matches(text, DATE_PATTERN, f"try_cast({iso_date} AS DATE)")


def parse_local_timestamp(date_text: str, time_text: str) -> Column:
    """Combine a yyyyMMdd date and a time such as `15:45`, `9:50` or `0950` into a TIMESTAMP_NTZ."""
    digits = f"replace({time_text}, ':', '')"
    hhmm = f"try_cast({digits} AS INT)"
    since_midnight = _if_matches(
        digits, CLOCK_TIME_PATTERN, f"make_dt_interval(0, {hhmm} DIV 100, {hhmm} % 100)"
    )
    return date(date_text).cast("timestamp_ntz") + since_midnight


def race_time_tenths(text: str) -> Column:
    """Parse a packed finish time into tenths of a second: `1345` (1:34.5) becomes 945. `0000` (untimed) is null."""
    packed_time = f"try_cast({text} AS BIGINT)"
    return _if_matches(
        text,
        RACE_TIME_PATTERN,
        f"({packed_time} DIV 1000) * 600 + {packed_time} % 1000",
    )


def trim_white_space(text: str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` does not remove the ideographic space."""
    return regexp_replace(expr(text), TRIM_PATTERN, "")


def is_non_empty(text: str) -> Column:
    """Return whether the text is neither null nor empty."""
    return expr(f"{text} IS NOT NULL AND {text} != ''")
