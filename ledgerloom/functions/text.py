"""Text column functions: white-space cleaning, match keys, title case, e-mail shape.

All of them are JVM-side expressions except the match key, whose Unicode NFKD
step has no built-in; it runs as an Arrow-batched pandas UDF over *distinct*
values only (see :func:`with_match_key`).
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Every character Python's ``str.isspace`` treats as white space, as a Java
# regex class (Java's own ``\s`` misses the no-break space and U+001C..U+001F).
WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Words of characters that are surely no white space, with single spaces between them.
_CLEAN_WORDS = r"(?:[!-~\x{A1}-\x{167F}]++(?: [!-~\x{A1}-\x{167F}]++)*+)?+"
CLEAN_ALREADY = rf"^{_CLEAN_WORDS}\z"

# Cased letters (upper, lower and title case), the runs that title case acts on.
CASED_CLASS = r"[\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]"


def clean_text(col: Column) -> Column:
    """Null becomes ``""``; each white-space run becomes one space; ends trimmed."""
    cleaned = F.regexp_replace(F.regexp_replace(col, WS_CLASS + "+", " "), r"^ | $", "")
    return F.when(col.isNull(), F.lit("")).when(col.rlike(CLEAN_ALREADY), col).otherwise(cleaned)


def clean_texts(*cols: Column) -> Column:
    """Array of the columns as :func:`clean_text` leaves them; one look tells whether all are clean already."""
    all_clean = rf"^{_CLEAN_WORDS}(?:\n{_CLEAN_WORDS}){{{len(cols) - 1}}}\z"
    lines = F.concat(cols[0], *[x for c in cols[1:] for x in (F.lit("\n"), c)])  # null if one is null
    return F.when(lines.rlike(all_clean), F.array(*cols)).otherwise(F.transform(F.array(*cols), clean_text))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(col, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def blank_id(col: Column) -> Column:
    """A cleaned order id that is empty is reported as ``(blank)``."""
    return F.when(col == "", F.lit("(blank)")).otherwise(col)


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of cased letters, lower-case the rest.

    Any other character (digit, apostrophe, hyphen, uncased letter, combining
    mark) ends a run, so ``o'neil-smith`` becomes ``O'Neil-Smith``.
    """
    runs = F.regexp_extract_all(
        col, F.lit(f"({CASED_CLASS}+|[^\\p{{IsUppercase}}\\p{{IsLowercase}}\\p{{IsTitlecase}}]+)"), 1
    )
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(f"^{CASED_CLASS}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(fixed, "")


EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def email_is_valid(lowered: Column) -> Column:
    """True when the (cleaned, lower-cased) address has the shape ``x@y.z``."""
    return F.coalesce(lowered.rlike(EMAIL_SHAPE), F.lit(False))


# --- match key -------------------------------------------------------------

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def match_key_py(text: str | None) -> str | None:
    """Accent-, case- and punctuation-blind key (NFKD, ASCII only, a-z0-9 runs)."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    return _NON_ALNUM.sub(" ", folded.lower()).strip()


@pandas_udf(StringType())
def match_key_udf(values: pd.Series) -> pd.Series:
    return values.map(match_key_py)


def with_match_key(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target`` = match key of column ``source``.

    The key is computed once per distinct value (a partial aggregate shrinks
    the input before the Python step) and joined back on the value, so the
    Python worker sees each spelling once however many rows carry it.
    """
    keys = (
        df.select(F.col(source).alias("_mk_value"))
        .where(F.col("_mk_value").isNotNull())
        .distinct()
        .withColumn("_mk_key", match_key_udf(F.col("_mk_value")))
    )
    joined = df.join(keys, df[source].eqNullSafe(keys["_mk_value"]), "left")
    return joined.drop("_mk_value").withColumnRenamed("_mk_key", target)
