"""Column expressions that clean listing fields.

All are built-in Spark expressions, so they run inside generated code and
push no Python into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known postcode typos and their repairs (exact match on the stored text).
ZIPCODE_FIXES = {
    "2804": "28004",
    "2805": "28005",
    "2815": "28015",
    "280013": "28013",
    "28002\n20882": "28002",
    "28051\n28051": "28051",
}

SQFT_TO_SQM = 0.092903


def clean_zipcode(col: Column, fixes: dict[str, str] = ZIPCODE_FIXES, prefix: str = "28") -> Column:
    """Repair known typos, then null anything empty, '-', two characters long
    or not starting with ``prefix``; other codes are kept unchanged."""
    fixed = None
    for wrong, right in fixes.items():
        fixed = (F.when(col == wrong, F.lit(right)) if fixed is None
                 else fixed.when(col == wrong, F.lit(right)))
    fixed = fixed.otherwise(col) if fixed is not None else col
    bad =(fixed.isNull() | (fixed == "") | (fixed == "-") | (F.length(fixed) == 2)
           | ~fixed.startswith(prefix))
    return F.when(~bad, fixed)


def square_meters(square_feet: Column, lo: float = 20.0, hi: float = 199.0) -> Column:
    """Square feet to square metres, null outside [lo, hi] (so 0 becomes null)."""
    sqm = square_feet.cast("double") * SQFT_TO_SQM
    return F.when((sqm >= lo) & (sqm <= hi), sqm)


def null_outside(col: Column, lo: float, hi: float) -> Column:
    return F.when((col >= lo) & (col <= hi), col)


def parse_iso_date(col: Column) -> Column:
    """A date written exactly YYYY-MM-DD (after trimming), else null; impossible dates are null."""
    t = F.trim(col)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def days_until(col: Column, anchor: dt.date = dt.date(2017, 12, 31)) -> Column:
    """Signed days from the parsed date to ``anchor`` (negative after it)."""
    return F.datediff(F.lit(anchor), parse_iso_date(col)).cast("int")


def same_text(col: Column, value: str) -> Column:
    """Case- and surrounding-space-insensitive text equality."""
    return F.lower(F.trim(col)) == value.strip().lower()
