"""String normalization, and parsers for numbers and timestamps that return null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?"

# Geology software writes a magnitude of 1e30 or more as a sentinel for missing values.
SENTINEL_MAGNITUDE = 1e30

_MAX_FOLDER_NAME_LENGTH = 100


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def is_full_match(text: str, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regular expression."""
    return F.expr(_full_match_sql(text, pattern))


def tidy(text: str) -> Column:
    """Trim and uppercase the string. Returns null if the result is empty."""
    return F.expr(f"upper(nullif(trim({text}), ''))")


def collapse_spaces(text: str) -> Column:
    """Collapse repeated spaces into one and apply `tidy`."""
    return tidy(f"regexp_replace({text}, '  +', ' ')")


def parse_decimal(text: str) -> Column:
    """Parse a decimal string as a double. Returns null if it is malformed or not finite."""
    number = f"try_cast({text} AS double)"
    is_finite = f"abs({number}) < double('Infinity')"
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, DECIMAL_PATTERN)} AND {is_finite} THEN {number} END"
    )


def parse_iso_date(text: str) -> Column:
    """Parse a strict YYYY-MM-DD string as a date. Returns null if it is invalid."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _DATE_PATTERN)} THEN try_cast({text} AS date) END"
    )


def parse_iso_timestamp(text: str) -> Column:
    """Parse an ISO 8601 date with an optional time as `timestamp_ntz`. Returns null if it is invalid."""
    is_well_formed = _full_match_sql(
        text, f" *{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN})? *"
    )
    return F.expr(f"if({is_well_formed}, try_cast({text} AS timestamp_ntz), NULL)")


def nullify_sentinel(number: str, magnitude: float = SENTINEL_MAGNITUDE) -> Column:
    """Replace NaN and sentinel values (absolute value of at least `magnitude`) with null."""
    return F.expr(f"if(abs({number}) < {magnitude}d, {number}, NULL)")


def safe_folder_name(text: str) -> Column:
    """Build a short ASCII folder name that is unique per input and safe from path traversal.

    Simple lowercase names are unchanged. Others are slugified and suffixed with an MD5 hash.
    """
    is_safe = _full_match_sql(text, f"[a-z0-9_]{{1,{_MAX_FOLDER_NAME_LENGTH}}}")
    slug = f"left(regexp_replace(lower({text}), '[^a-z0-9]+', '_'), {_MAX_FOLDER_NAME_LENGTH})"
    return F.expr(f"if({is_safe}, {text}, concat({slug}, '-', md5({text})))")


def fuzzy_match_score(a: str, b: str) -> Column:
    """Score two strings: 1 if equal, 0.5 if within edit distance 2, 0 if either is null and -1 otherwise."""
    return F.when(
        F.expr(f"{a} != {b} AND levenshtein({a}, {b}, 2) >= 0"), 0.5
    ).otherwise(exact_match_score(a, b))


def exact_match_score(a: str, b: str) -> Column:
    """Score two values: 1 if equal, -1 if different and 0 if either is null."""
    return F.expr(f"coalesce(2d * int({a} = {b}) - 1d, 0d)")
