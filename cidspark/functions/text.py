"""Column expressions that decode C/I/D report lines.

Everything here builds a ``Column`` from built-in Spark functions, so decoding
runs inside whole-stage code generation on the executors; no Python touches a
line of text.

Field rules (shared by every reader in the package):

* a comma separates fields only outside double quotes;
* quote characters stay in the value, doubled quotes stay doubled and nothing
  is trimmed;
* interior empty fields are ``''``; trailing empty fields are dropped, so a
  ragged row simply has fewer fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: runs of characters that are neither a comma nor a quote, or a
# quoted run.  Possessive quantifiers keep the Java regex engine from
# backtracking on very long quoted values.
FIELD = r'(?:[^,"]++|"[^"]*+")*+'

# Header and publish-time layout of the opening C record.
PUBLISH_PATTERN = "yyyy/MM/dd HH:mm:ss"

# Second field of the footer record, quotes included.
FOOTER_MARK = '"END OF REPORT"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_count(value: Column | str) -> Column:
    """Number of double-quote characters in ``value``."""
    v = _col(value)
    return F.length(v) - F.length(F.replace(v, F.lit('"'), F.lit("")))


def has_balanced_quotes(value: Column | str) -> Column:
    """True when ``value`` holds an even number of double quotes."""
    return (quote_count(value) % 2) == 0


def split_fields(value: Column | str) -> Column:
    """Split a line into ``array<string>`` on commas outside double quotes.

    Trailing empty fields are removed first, then one comma is appended so
    that every field, the last included, ends in a separator that the
    pattern can anchor on.  Callers test quote balance separately: a line
    with an unbalanced quote is not a valid record.
    """
    v = _col(value)
    trimmed = F.regexp_replace(v, r",+$", "")
    return F.regexp_extract_all(
        F.concat(trimmed, F.lit(",")), F.lit("(" + FIELD + "),"), F.lit(1)
    )


def record_tag(value: Column | str) -> Column:
    """The record tag: everything before the first comma."""
    return F.substring_index(_col(value), ",", 1)


_KEY_PREFIX = "^(" + FIELD + ")(?:,(" + FIELD + "))?(?:,(" + FIELD + "))?(?:,(" + FIELD + "))?"


def key_field(value: Column | str, i: int) -> Column:
    """Field ``i`` (1-based, at most 4) read from the front of the line only.

    Gives the same text as ``split_fields(value)[i - 1]`` for the tag and the
    three report-key fields, but never scans past the key, so a filter on the
    report key can run before the full split.
    """
    return F.regexp_extract(_col(value), _KEY_PREFIX, i)


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (1-based) of a split line, NULL when the line is shorter."""
    return F.get(_col(fields), i - 1)


def field_or_empty(fields: Column | str, i: int) -> Column:
    """Field ``i`` (1-based), ``''`` when the line is shorter."""
    return F.coalesce(field(fields, i), F.lit(""))


def fields_from(fields: Column | str, i: int) -> Column:
    """Fields ``i`` (1-based) to the end; ``[]`` when there are none."""
    # slice() returns [] when the start lies past the end; the length only has
    # to reach the end without overflowing start + length.
    return F.slice(_col(fields), F.lit(i), F.lit(1 << 30))


def _whole(text: Column, pattern: str) -> Column:
    """``text`` when it matches ``pattern`` entirely, else ``''``.

    One reference to ``text`` keeps the expression small however deeply
    conversions are nested.
    """
    return F.regexp_extract(text, "^(" + pattern + ")$", 1)


_INT = r"[+-]?[0-9]+"
_LONG = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TIME = r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_int_strict(text: Column | str) -> Column:
    """Integer value of ``text`` (optional sign, digits only); NULL otherwise."""
    return _whole(_col(text), _INT).try_cast("int")


def to_bigint_strict(text: Column | str) -> Column:
    """Long value of ``text`` (optional sign, digits only); NULL otherwise."""
    return _whole(_col(text), _LONG).try_cast("bigint")


def publish_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """Join a header date and time and read them strictly as wall time.

    Any invalid or missing part, or extra text, gives NULL and never raises.
    """
    joined = F.concat(_col(date_text), F.lit(" "), _col(time_text))
    return F.try_to_timestamp(_whole(joined, _TIME), F.lit(PUBLISH_PATTERN))


def strip_quotes(value: Column | str) -> Column:
    """Remove one enclosing pair of double quotes; other text is kept."""
    return F.regexp_replace(_col(value), r'(?s)^"(.*)"$', "$1")


def clean_scalar(value: Column | str) -> Column:
    """Unquote and trim a value before reading it as a number or time."""
    return F.trim(strip_quotes(F.trim(_col(value))))


def clean_text(value: Column | str) -> Column:
    """Unquote, trim surrounding blanks and undo doubled quotes."""
    return F.replace(clean_scalar(value), F.lit('""'), F.lit('"'))


def to_report_timestamp(value: Column | str) -> Column:
    """Read a report time such as ``"2024/01/18 10:20:00"``; NULL if invalid."""
    return F.try_to_timestamp(_whole(clean_scalar(value), _TIME), F.lit(PUBLISH_PATTERN))


def to_double(value: Column | str) -> Column:
    """Read a decimal number kept as text; NULL when it is not one."""
    return _whole(clean_scalar(value), _DECIMAL).try_cast("double")


def to_long(value: Column | str) -> Column:
    """Read a whole number kept as text; NULL when it is not one."""
    return to_bigint_strict(clean_scalar(value))
