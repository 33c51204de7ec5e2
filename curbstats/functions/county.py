"""County normalisation.

Issuers write the county in many ways. Two job families read it differently, and both
readings shape published counts, so both are kept:

* the main reading (hour, month, monthly and most other reports) is case-sensitive and sends
  every spelling it does not know to New York county;
* the make report also accepts the four full county names in any letter case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstats.functions.parsing import ColumnOrName, col
from curbstats.schema import REPORT_COUNTY_ORDER

# Codes that already name a county and are kept as they are.
KEPT_CODES = ["BX", "NY", "K", "Q", "R"]

# Other exact spellings the main reading recognises, with the county code each stands for.
COUNTY_ALIASES = {"RICH": "R", "RC": "R", "QUEEN": "Q", "BRONX": "BX", "KINGS": "K", "KI": "K"}

# Full county names the make report accepts in any letter case, with their codes.
FULL_NAME_CODES = {"richmond": "R", "queens": "Q", "bronx": "BX", "kings": "K"}

# Where every unknown spelling goes.
UNKNOWN_COUNTY = "NY"


def known_spelling(raw: ColumnOrName) -> Column:
    """True when the main reading recognises the spelling instead of defaulting it."""
    r = col(raw)
    return r.isin(*KEPT_CODES, *COUNTY_ALIASES)


def county_code(raw: ColumnOrName, full_names: bool = False, unknown: str = UNKNOWN_COUNTY) -> Column:
    """Raw county text to one of the five codes; NULL for NULL or ''.

    With `full_names`, 'Richmond', 'Queens', 'Bronx' and 'Kings' in any case are recognised too.
    """
    r = col(raw)
    expr = F.when(r.isNull() | (r == ""), F.lit(None).cast("string"))
    expr = expr.when(r.isin(*KEPT_CODES), r)
    for alias, code in COUNTY_ALIASES.items():
        expr = expr.when(r == alias, F.lit(code))
    if full_names:
        low = F.lower(r)
        for name, code in FULL_NAME_CODES.items():
            expr = expr.when(low == name, F.lit(code))
    return expr.otherwise(F.lit(unknown))


def report_position(county: ColumnOrName) -> Column:
    """1-5 in the order the text reports print counties: R, Q, K, NY, BX."""
    c = col(county)
    expr = None
    for position, code in enumerate(REPORT_COUNTY_ORDER, start=1):
        expr = F.when(c == code, position) if expr is None else expr.when(c == code, position)
    return expr
