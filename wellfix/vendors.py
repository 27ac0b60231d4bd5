"""Declarative configuration for the vendors that supply well data.

To add a vendor, define a new `Vendor`. The operators that standardize and compare records support
any number of vendors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from wellfix.functions.points import NAD27_SRID, WGS84_SRID


@dataclass(frozen=True)
class Vendor:
    """A vendor's mapping from standard fields to header table columns, and the datum of its coordinates."""

    code: str
    short_id: str
    latitude: str
    longitude: str
    texts: Mapping[str, str]
    long_id: str | None = None
    state: str | None = None
    srid: int = WGS84_SRID

    @property
    def name(self) -> str:
        """The lowercase vendor code used in table and column names."""
        return self.code.lower()

    @property
    def header_table(self) -> str:
        return f"{self.name}_headers"

    @property
    def layer_table(self) -> str:
        """The vendor's table name in both the bronze and silver layers."""
        return f"well_header_{self.name}"


# Column names match each vendor's source schema.
OCC = Vendor(
    code="OCC",
    short_id="api",
    latitude="sh_lat",
    longitude="sh_lon",
    texts={
        "county": "county",
        "operator": "operator",
        "well_name": "well_name",
        "well_number": "well_num",
        "well_status": "wellstatus",
    },
)
ENV = Vendor(
    code="ENV",
    short_id="api_uwi_unformatted",
    latitude="latitude",
    longitude="longitude",
    state="stateprovince",
    texts={
        "county": "county",
        "operator": "envoperator",
        "well_name": "wellname",
        "well_number": "wellnumber",
        "well_status": "envwellstatus",
    },
)
SP = Vendor(
    code="SP",
    short_id="regulatory_api",
    long_id="api",
    latitude="latitude",
    longitude="longitude",
    srid=NAD27_SRID,
    texts={
        "county": "county_name",
        "operator": "current_operator",
        "well_name": "lease_name",
        "well_number": "well_num",
        "well_status": "final_status",
    },
)

VENDORS = (ENV, OCC, SP)
# Tie-breaking order. The regulator (OCC) has the highest priority.
VENDOR_PRECEDENCE = (OCC, ENV, SP)


def get_vendor_pairs(
    vendors: Sequence[Vendor] = VENDORS,
) -> dict[str, tuple[Vendor, Vendor]]:
    """Return all vendor pairs, keyed by the name of their distance column."""
    return {f"distance_{a.name}_{b.name}": (a, b) for a, b in combinations(vendors, 2)}


def get_distance_columns(vendor: Vendor) -> list[str]:
    """Return the distance column names for all pairs that include `vendor`."""
    return [name for name, pair in get_vendor_pairs().items() if vendor in pair]
