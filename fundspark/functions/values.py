"""Parse untrusted text into typed values. Invalid input yields null, regardless of ANSI mode.

String arguments accept a column name or any other SQL expression.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\r\f\v"

# Validate before casting: Spark's casts are too lenient and accept "1.5d", "inf" and "2026-5".
_DIGITS_PATTERN = r"\A[0-9]+\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FEED_DATE_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"
_SCHEME_CODE_PATTERN = r"\A *([0-9]+)(?:\.0)? *\z"


def once(column: Column) -> Column:
    """Wrap `column` in a generator so that it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Generator output is not inlined, which matters when the expression parses a whole line or
    document.
    """
    return F.explode(F.array(column))


def strip(text: str) -> Column:
    """Strip leading and trailing ASCII whitespace; `trim` would leave tabs and line endings."""
    return F.btrim(F.expr(text), F.lit(ASCII_WHITE_SPACE))


def split_lines(text: str) -> Column:
    """Split `text` into lines on line feeds only, preserving carriage returns."""
    return F.expr(rf"split(regexp_replace({text}, r'\n\z', ''), '\n')")


def is_digits(text: str) -> Column:
    return F.expr(f"{text} RLIKE r'{_DIGITS_PATTERN}'")


def is_finite(number: str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.expr(f"abs({number}) < double('infinity')")


def finite_or_null(number: str) -> Column:
    return F.when(is_finite(number), F.expr(number))


def parse_number(text: str) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    return _when_matches(
        text, _DECIMAL_PATTERN, finite_or_null(f"try_cast({text} AS double)")
    )


def parse_iso_date(text: str) -> Column:
    """Parse an ISO date such as 2026-05-29."""
    return F.expr(iso_date_sql(text))


def iso_date_sql(text: str) -> str:
    """Return the SQL equivalent of `parse_iso_date`, for use inside a SQL lambda."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS date) END"


def parse_feed_date(text: str) -> Column:
    """Parse a date such as 29-May-2026, with a one- or two-digit day and case-insensitive month."""
    return _when_matches(
        text, _FEED_DATE_PATTERN, F.expr(f"try_to_date({text}, 'd-MMM-yyyy')")
    )


def normalise_scheme_code(text: str) -> Column:
    """Remove the padding and trailing ".0" that spreadsheets add to a scheme code."""
    return F.expr(rf"regexp_replace(trim({text}), r'\.0\z', '')")


def valid_code(text: str) -> Column:
    """Return the normalised scheme code if it is all digits; "", "nan" and "None" become null."""
    return F.expr(f"nullif(regexp_extract({text}, r'{_SCHEME_CODE_PATTERN}', 1), '')")


def parse_feed_isin(feed_field: str) -> Column:
    """Return the ISIN in a feed field, mapping the placeholders "-" and "" to null."""
    return F.expr(f"if({feed_field} IN ('', '-'), NULL, {feed_field})")


def date_literal(value: dt.date | None) -> Column:
    return F.expr(f"DATE '{value.isoformat()}'" if value else "date(NULL)")


def timestamp_literal(value: dt.datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal in UTC. Naive datetimes are assumed to be UTC."""
    if value.tzinfo:
        value = value.astimezone(dt.UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def _when_matches(text: str, pattern: str, value: Column) -> Column:
    return F.when(F.expr(f"{text} RLIKE r'{pattern}'"), value)
