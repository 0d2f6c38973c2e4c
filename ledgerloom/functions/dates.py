"""Date column functions: the sales date layouts and invoice date normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; abbreviations are their first three letters.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]



def _abbr_map() -> Column:
    return F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(m[:3]), F.lit(i))])


def _month_map() -> Column:
    names = {name[:3]: i for i, name in enumerate(MONTH_NAMES, 1)} | {name: i for i, name in enumerate(MONTH_NAMES, 1)}
    return F.create_map(*[x for name, i in names.items() for x in (F.lit(name), F.lit(str(i)))])


# How the accepted sales date layouts are rewritten to year-month-day, in this order. A date with
# slashes is day/month/year, unless its second part can't be a month.
SALES_DATE_REWRITES = [
    (r"^([0-9]{1,2})/(1[3-9]|[2-9][0-9])/([0-9]{4})$", "$2/$1/$3"),
    (r"^([0-9]{1,2})([./-])([0-9]{1,2})\2([0-9]{4})$", "$4-$3-$1"),
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", "$1-$2-$3"),
]
_NAMED_LAYOUT = r"^([A-Za-z]+) ([0-9]{1,2}) ([0-9]{4})$"
_YEAR_MONTH_DAY = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_sales_date(raw: Column) -> Column:
    """Calendar date of a cleaned value that has one of the accepted layouts as a whole, else null.

    The value goes through one chain of rewrites, so each pattern is tried once a value.
    """
    numeric = raw
    for pattern, order in SALES_DATE_REWRITES:
        numeric = F.regexp_replace(numeric, pattern, order)
    named = F.concat(
        F.regexp_extract(raw, _NAMED_LAYOUT, 3), F.lit("-"),
        F.try_element_at(_month_map(), F.lower(F.regexp_extract(raw, _NAMED_LAYOUT, 1))), F.lit("-"),
        F.regexp_extract(raw, _NAMED_LAYOUT, 2),
    )
    iso = F.when(raw.rlike("^[A-Za-z]"), named).otherwise(numeric)
    return F.when(raw.rlike(_YEAR_MONTH_DAY), raw).otherwise(F.regexp_extract(iso, _YEAR_MONTH_DAY, 0)).try_cast("date")


_ISO_PREFIX = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
_MONTH_FIRST = r"^([A-Za-z]+)\.?\s+([0-9]{1,2}),?\s+([0-9]{4})"


def normalize_iso_date(raw: Column) -> Column:
    """ISO prefix kept; ``Month[.] d[,] yyyy`` rewritten to yyyy-MM-dd; else unchanged.

    There is no calendar check: the text only changes layout.
    """
    month = _abbr_map()[F.lower(F.substring(F.regexp_extract(raw, _MONTH_FIRST, 1), 1, 3))]
    rebuilt = F.format_string(
        "%04d-%02d-%02d",
        F.regexp_extract(raw, _MONTH_FIRST, 3).cast("int"),
        month,
        F.regexp_extract(raw, _MONTH_FIRST, 2).cast("int"),
    )
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(raw.rlike(_ISO_PREFIX), F.substring(raw, 1, 10))
        .when(raw.rlike(_MONTH_FIRST) & month.isNotNull(), rebuilt)
        .otherwise(raw)
    )
