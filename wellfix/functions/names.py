"""Normalization of lease and company names, which vendors suffix and abbreviate inconsistently."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellfix.functions.identifiers import normalize_well_number

# Generic lease name suffixes that only describe the type of holding or operation.
_LEASE_SUFFIXES = "LEASE LSE UNIT UT RECOMPLETION SIDETRACK WORKOVER"
# Industry and legal-entity suffixes of company names, with their common abbreviations.
_COMPANY_SUFFIXES = """
    ENERGY ENGY EXPLORATION EXPLORACIÓN EXPL OIL O AND GAS G OPERATING OPER PETROLEUM PET PRODUCTION PROD RESOURCES RES
    COMPANY CO CORPORATION CORP INCORPORATED INC LIMITED LTD LLC LLP LP
"""


def _strip_suffixes(suffixes: str, text: Column) -> Column:
    """Normalize to uppercase, single-spaced words and strip trailing suffixes. Returns null if there are no words."""
    words = F.trim(F.regexp_replace(F.upper(text), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.nullif(
        F.regexp_replace(
            words, rf"(?: (?:{'|'.join(suffixes.split())})(?= |\z))++\z", ""
        ),
        F.lit(""),
    )


def lease_name(well_name: str, well_number: str) -> Column:
    """Extract the normalized lease name from a well name.

    A trailing number is dropped if it matches the well number or if the well number is unknown.
    """
    trailing_number = rf"regexp_extract({well_name}, r'(?<=\S) ++(#?[0-9]\S*+) *+\z')"
    is_well_number = F.coalesce(
        normalize_well_number(trailing_number) == normalize_well_number(well_number),
        F.lit(True),
    )
    without_number = F.expr(
        f"left(rtrim({well_name}), length(rtrim({well_name})) - length({trailing_number}))"
    )
    return _strip_suffixes(
        _LEASE_SUFFIXES,
        F.when(is_well_number, without_number).otherwise(F.expr(well_name)),
    )


def normalize_company_name(text: str) -> Column:
    """What tells a company from others: `Alder Creek Oil & Gas, Inc.` is `ALDER CREEK`."""
    return _strip_suffixes(_COMPANY_SUFFIXES, F.expr(text))
