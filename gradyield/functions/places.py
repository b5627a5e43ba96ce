"""Location parsing and US state name lookup."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradyield.functions.text import strip

# Postal codes and names of the 50 US states, excluding districts and territories.
STATE_NAMES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}

STATE_MAP_SQL = "map({})".format(
    ", ".join(f"'{code}', '{name}'" for code, name in STATE_NAMES.items())
)


def state_name(state: Column | str) -> Column:
    """Map an uppercase state code to its full name, leaving other values unchanged."""
    return F.coalesce(F.try_element_at(F.expr(STATE_MAP_SQL), state), state)


def extract_location_part(location: Column | str, index: int) -> Column:
    """Return the trimmed part at ``index`` of a comma-separated location, or null if absent."""
    return strip(F.get(F.split(F.nullif(location, F.lit("")), ","), index))
