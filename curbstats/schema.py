"""Fixed vocabularies of the parking-ticket data: column layout, counties, months and codes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw header fields of a delivered ticket file, in file order (two keep their trailing spaces).
TICKET_HEADER_FIELDS = [
    "Summons Number", "Plate ID", "Registration State", "Plate Type", "Issue Date",
    "Violation Code", "Vehicle Body Type", "Vehicle Make", "Issuing Agency", "Street Code1",
    "Street Code2", "Street Code3", "Vehicle Expiration Date", "Violation Location",
    "Violation Precinct", "Issuer Precinct", "Issuer Code", "Issuer Command", "Issuer Squad",
    "Violation Time", "Time First Observed", "Violation County",
    "Violation In Front Of Or Opposite", "House Number", "Street Name", "Intersecting Street",
    "Date First Observed", "Law Section", "Sub Division", "Violation Legal Code",
    "Days Parking In Effect    ", "From Hours In Effect", "To Hours In Effect", "Vehicle Color",
    "Unregistered Vehicle?", "Vehicle Year", "Meter Number", "Feet From Curb",
    "Violation Post Code", "Violation Description", "No Standing or Stopping Violation",
    "Hydrant Violation", "Double Parking Violation", "Latitude", "Longitude", "Community Board",
    "Community Council ", "Census Tract", "BIN", "BBL", "NTA",
]

# The header line exactly as it opens every delivered ticket file.
TICKET_HEADER_LINE = ",".join(TICKET_HEADER_FIELDS)

# Every header line starts with this text; line-based readers drop such lines wherever they sit.
HEADER_PREFIX = "Summons"


def clean_column_name(raw: str) -> str:
    """Header text to a column identifier: trim, lower case, drop '?', spaces to '_'."""
    return raw.strip().lower().replace("?", "").replace(" ", "_")


TICKET_COLUMNS = [clean_column_name(h) for h in TICKET_HEADER_FIELDS]

TICKET_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TICKET_COLUMNS])

# Positions of the fields the line-based jobs read (0-based).
POS_ISSUE_DATE = TICKET_COLUMNS.index("issue_date")
POS_VIOLATION_CODE = TICKET_COLUMNS.index("violation_code")
POS_VEHICLE_MAKE = TICKET_COLUMNS.index("vehicle_make")
POS_VIOLATION_TIME = TICKET_COLUMNS.index("violation_time")
POS_VIOLATION_COUNTY = TICKET_COLUMNS.index("violation_county")

# The five county codes of the city.
COUNTY_CODES = ["BX", "K", "NY", "Q", "R"]

# Order in which the text reports list counties, one line each.
REPORT_COUNTY_ORDER = ["R", "Q", "K", "NY", "BX"]

# Month number to the short name printed in reports.
MONTH_NAMES = {
    1: "Jan", 2: "Feb", 3: "Mar", 4: "Apr", 5: "May", 6: "Jun",
    7: "Jul", 8: "Aug", 9: "Sep", 10: "Oct", 11: "Nov", 12: "Dec",
}

# Issue years covered by the yearly jobs.
TICKET_YEARS = [2013, 2014, 2015, 2016, 2017]

# Years of the county-level census extracts.
CENSUS_YEARS = [2014, 2015, 2016, 2017]

# Census aspects, one file per aspect and year.
CENSUS_ASPECTS = ["population", "medianhouseholdincome", "poverty", "employmentstatus"]

# Lower-case county names that select the city's five counties in a census file.
CENSUS_CITY_COUNTY_NAMES = [
    "new york county, new york",
    "richmond county, new york",
    "queens county, new york",
    "kings county, new york",
    "bronx county, new york",
]

# Margin value the census uses when no margin is published.
CENSUS_MARGIN_SENTINEL = "-555555555.0"
