"""Scalar column functions used by the price and trip jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "PAYMENT_TYPE_LABELS", "PAYMENT_TYPE_OTHER", "TRIP_KEY_NULL_MARKER",
    "nan_to_null", "safe_cast_int", "cast_decimal", "date_of", "duration_seconds",
    "null_default", "payment_type_code", "payment_type_label", "trip_key",
    "in_set", "normalise_email", "pseudonymous_id", "certificate_url",
    "file_key", "file_key_parts", "symbol_from_path", "day_from_text",
]

# Payment codes of the trip records and their descriptions; any other code,
# including a missing one, is described as PAYMENT_TYPE_OTHER.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_TYPE_OTHER = "EMPTY"

# Text standing for a missing pickup time inside a trip key.
TRIP_KEY_NULL_MARKER = "_null_"

# Monthly trip files are named {service}_tripdata_{yyyy}-{mm}.{format}.
FILE_NAME_PATTERN = r"^([A-Za-z0-9]+)_tripdata_(\d{4})-(\d{2})(?:\.(.+))?$"
FILE_KEY_FORMAT = "%s_tripdata_%04d-%02d"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_cast_int(c: Column | str, source_type: str = "double") -> Column:
    """Integer value or NULL.  Floats are rounded half up first, so 1.5 gives 2
    in every engine; text that is not an integer gives NULL."""
    c = _col(c)
    if source_type in ("double", "float"):
        return F.round(nan_to_null(c), 0).try_cast("bigint")
    return c.try_cast("bigint")


def cast_decimal(c: Column | str, precision: int = 38, scale: int = 9) -> Column:
    """Exact decimal, rounded half up at the last place; NaN and values out of
    range become NULL."""
    return nan_to_null(c).try_cast(f"decimal({precision},{scale})")


def date_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds on the clock from start to end; negative when end is earlier.

    The difference of two wall-clock times is taken as such, so the hours that
    a session's time zone skips or repeats don't matter."""
    return (_col(end) - _col(start)).cast("bigint")


def null_default(c: Column | str, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def payment_type_code(c: Column | str, source_type: str = "bigint") -> Column:
    """Payment code as an integer, 0 when missing or not a number."""
    return F.coalesce(safe_cast_int(c, source_type), F.lit(0).cast("bigint"))


def payment_type_label(code: Column | str) -> Column:
    """Description of a payment code; anything unlisted is 'EMPTY'."""
    code = _col(code)
    expr = None
    for value, label in PAYMENT_TYPE_LABELS.items():
        expr = (F.when(code == value, label) if expr is None
                else expr.when(code == value, label))
    return expr.otherwise(PAYMENT_TYPE_OTHER)


def trip_key(vendor: Column | str, pickup: Column | str) -> Column:
    """Surrogate trip id: MD5 hex of '{vendor}-{pickup}', the pickup written as
    yyyy-MM-dd HH:mm:ss and a missing part written as '_null_'."""
    vendor_text = F.coalesce(_col(vendor).cast("string"), F.lit(TRIP_KEY_NULL_MARKER))
    # the timestamp's own text, as date_format would go through the session time zone
    pickup_text = F.coalesce(F.substring(_col(pickup).cast("string"), 1, 19), F.lit(TRIP_KEY_NULL_MARKER))
    return F.md5(F.concat_ws("-", vendor_text, pickup_text))


def in_set(c: Column | str, values) -> Column:
    """Membership test that is False, never NULL, for a missing value."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def normalise_email(c: Column | str) -> Column:
    """Trim Unicode white space at both ends, then lower-case (full Unicode)."""
    trimmed = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(trimmed)


def pseudonymous_id(email: Column | str) -> Column:
    """SHA-1 hex of the normalised address followed by '_'; NULL stays NULL."""
    return F.sha1(F.concat(normalise_email(email), F.lit("_")).cast("binary"))


def certificate_url(template: str, **parts: Column) -> Column:
    """Fill a template such as 'https://host/{course}/{cohort}/{id}.pdf' with
    columns; a NULL part gives a NULL url."""
    pieces: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            pieces.append(F.lit(head))
        pieces.append(parts[name].cast("string"))
    if rest:
        pieces.append(F.lit(rest))
    return F.concat(*pieces)


def file_key_parts(file_name: Column | str) -> tuple[Column, Column, Column]:
    """(service, year, month) parsed from a monthly file name, NULL when the
    name is not of the form {service}_tripdata_{yyyy}-{mm}.{format}."""
    name = _col(file_name)
    matches = name.rlike(FILE_NAME_PATTERN)
    service = F.when(matches, F.regexp_extract(name, FILE_NAME_PATTERN, 1))
    year = F.when(matches, F.regexp_extract(name, FILE_NAME_PATTERN, 2).cast("int"))
    month = F.when(matches, F.regexp_extract(name, FILE_NAME_PATTERN, 3).cast("int"))
    return service, year, month


def file_key(service: Column | str, year: Column | str, month: Column | str) -> Column:
    """'{service}_tripdata_{yyyy}-{mm}' with a zero-padded month."""
    service, year, month = _col(service), _col(year), _col(month)
    return F.when(service.isNotNull() & year.isNotNull() & month.isNotNull(),
                  F.format_string(FILE_KEY_FORMAT, service, year, month))


def symbol_from_path(path: Column | str) -> Column:
    """Symbol from a landed price path raw/{symbol}/{symbol}_{year}.csv (the
    folder after 'raw'); NULL when the path has no such folder."""
    return F.nullif(F.regexp_extract(_col(path), r"(?:^|/)raw/([^/]+)/", 1), F.lit(""))


def day_from_text(text: Column | str) -> Column:
    """Calendar day written before the first blank of a date text, ignoring
    any time and UTC offset; NULL when it is not a yyyy-MM-dd date."""
    head = F.substring_index(F.trim(_col(text)), " ", 1)
    return F.try_to_date(head, "yyyy-MM-dd")
