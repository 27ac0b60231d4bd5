"""API well numbers and surrogate keys.

An API number has ten digits, of which the first three are the county code. Its long form adds a
four-digit wellbore suffix. Both are always stored as strings to preserve leading zeros.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellfix.functions.text import is_full_match

# The suffix of a well's original wellbore, and the placeholder that vendors send for "unknown".
ORIGINAL_WELLBORE_SUFFIX = "0000"
PLACEHOLDER_API_NUMBER = "0000000000"


def long_identifier(api_number: str) -> Column:
    """Return the long identifier of a well's original wellbore."""
    return F.expr(f"concat(string({api_number}), '{ORIGINAL_WELLBORE_SUFFIX}')")


def short_identifier(preferred: str, long_id: str) -> Column:
    """Return the `preferred` number or, if it is null, the long identifier without its wellbore suffix."""
    without_suffix = (
        f"left(string({long_id}), length({long_id}) - {len(ORIGINAL_WELLBORE_SUFFIX)})"
    )
    return F.expr(f"coalesce(string({preferred}), {without_suffix})")


def is_valid_api_number(api_number: str) -> Column:
    """Check whether the value is ten ASCII digits and not the placeholder. Returns false for null."""
    return is_full_match(
        f"coalesce({api_number}, '')", f"(?!{PLACEHOLDER_API_NUMBER})[0-9]{{10}}"
    )


def extract_api_number(text: str) -> Column:
    """Extract the first ten ASCII digits, ignoring other characters. Returns null if there are fewer."""
    return F.expr(
        f"regexp_substr(regexp_replace({text}, '[^0-9]+', ''), '^[0-9]{{10}}')"
    )


def repaired_number(text: str) -> Column:
    """Normalize an identifier to a ten-digit API number.

    Strips separators and the wellbore suffix, and restores a missing leading zero. Returns null for
    the placeholder and for identifiers that are truncated or contain letters.
    """
    digits = f"regexp_replace({text}, '[ -]+', '')"
    padded = f"if(length({digits}) IN (9, 11, 13), concat('0', {digits}), {digits})"
    return F.expr(
        rf"regexp_substr({padded}, r'\A(?!{PLACEHOLDER_API_NUMBER})[0-9]{{10}}(?=[0-9]{{0,4}}\z)')"
    )


def normalize_well_number(text: str) -> Column:
    """Normalize a well's number within its lease so that `#2h`, `02H` and `2H` match. Returns null if blank."""
    return F.expr(
        f"nullif(upper(regexp_replace({text}, '[# ]+|(?<![0-9])0+(?=[0-9])', '')), '')"
    )


def county_code(api_number: str) -> Column:
    """Extract the county code from an API number."""
    return F.expr(f"left({api_number}, 3)")


def hash_key(namespace: str, *parts: str) -> Column:
    """Build a SHA-256 surrogate key. Hashing a JSON array keeps field boundaries and nulls unambiguous."""
    return F.sha2(
        F.to_json(
            F.array(F.lit(namespace), *(F.expr(f"string({part})") for part in parts))
        ),
        256,
    )
