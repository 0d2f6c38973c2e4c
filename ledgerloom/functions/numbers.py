"""Numeric column functions: exact decimal rounding and the number parsers.

``round_money`` rounds the exact binary value of a double to a number of
decimal places, ties to even, like decimal arithmetic on the stored value
(Spark's ``round``/``bround`` round the decimal *approximation*, which moves
cent boundaries). It works natively in the JVM:

* p = x * 10^k is the rounded product; its exact error is recovered with
  Dekker's split (x = hi + lo with 26-bit halves, so hi*10^k and lo*10^k
  are exact);
* when p lands exactly on a half, the sign of the error says on which side
  the exact product lies; otherwise ``rint`` (half-even) is already right;
* dividing the integer by 10^k is correctly rounded by IEEE division.

The steps are a lambda over one value, so the input is evaluated once, and the
many steps stay out of the code that Spark generates for the rest of a query:
Java doesn't compile methods of that size and runs them many times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, Dekker's constant for doubles

# ASCII decimal with optional sign, fraction and exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Plain decimal without exponent, as money text becomes after separator clean-up.
PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def round_half_even_exact(x: Column, places: int = 2) -> Column:
    return F.transform(F.array(x), lambda value: _rounded_soon(value, places))[0]


def _rounded_soon(x: Column, places: int) -> Column:
    """The error of a product below 1e11 is far below 0.001, so only products that close to a half need the exact steps."""
    p = x * F.lit(float(10**places))
    clear = F.abs(p - F.floor(p) - F.lit(0.5)) > F.lit(0.001)
    return F.when((F.abs(p) < F.lit(1e11)) & clear, F.rint(p) / F.lit(float(10**places))).otherwise(_rounded(x, places))


def _rounded(x: Column, places: int) -> Column:
    scale = float(10**places)
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    fl = F.floor(p).cast("double")
    on_half = (p - fl) == F.lit(0.5)
    rounded = (
        F.when(on_half & (err > 0), fl + F.lit(1.0))
        .when(on_half & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return (
        F.when(x.isNull() | ~finite, F.lit(None).cast("double"))
        .when(F.abs(x) >= F.lit(2.0 ** (53 - (10**places).bit_length())), x)  # doubles are coarser than the last place
        .otherwise(rounded / F.lit(scale))
    )


def round_money(x: Column) -> Column:
    """Round to cents exactly (see module docstring); non-finite gives null."""
    return round_half_even_exact(x, 2)


def parse_decimal_literal(text: Column) -> Column:
    """Double of an ASCII decimal literal, else null (no nan, inf, ``_`` or ``0x``)."""
    return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))


def parse_quantity(raw: Column) -> Column:
    """Whole number within the bigint range, accepting ``3.0`` and ``1e3``.

    Without an exponent the digits themselves decide, so no value passes through a double.
    """
    return F.when(raw.rlike("^[0-9]{1,18}$"), raw.try_cast("long")).otherwise(F.transform(F.array(raw), _whole_number)[0])


def _whole_number(raw: Column) -> Column:
    plain = r"^([+-]?[0-9]*)(?:\.([0-9]*))?$"
    integer = F.regexp_extract(raw, plain, 1)
    exact = F.when(F.regexp_extract(raw, plain, 2).rlike("[1-9]"), F.lit(None).cast("long")).otherwise(
        F.when(integer.rlike("[0-9]"), integer.try_cast("long")).otherwise(F.lit(0).cast("long")))
    value = parse_decimal_literal(raw)
    whole = (
        value.isNotNull()
        & (F.rint(value) == value)
        & (value >= F.lit(-9.223372036854775808e18))
        & (value < F.lit(9.223372036854775808e18))
    )
    return F.when(value.isNotNull() & raw.rlike(plain), exact).when(whole, value.cast("long"))


def money_text_to_decimal(raw: Column) -> Column:
    """Rewrite money in US or European notation into a plain decimal string.

    Keeps ASCII digits, ``.``, ``,`` and ``-``. With both separators the later
    one is the decimal mark; with commas only, a final comma followed by one or
    two digits makes commas decimal marks, otherwise commas are dropped.
    """
    kept = F.regexp_replace(raw, r"[^0-9.,\-]", "")
    comma_is_mark = kept.rlike(r"\..*,[^.]*$|^[^.]*,[0-9]{1,2}$")
    return F.when(comma_is_mark, F.translate(kept, ",.", ".")).otherwise(F.translate(kept, ",", ""))


def parse_amount_unrounded(raw: Column) -> Column:
    """Money amount before rounding, or null when the text is not a number."""
    return F.regexp_extract(money_text_to_decimal(raw), PLAIN_DECIMAL, 0).try_cast("double")


def parse_listing_number(raw: Column) -> Column:
    """Listing price or rating: commas deleted, white space trimmed, rounded to cents."""
    from ledgerloom.functions.text import strip_ws

    return parse_decimal_literal(strip_ws(F.regexp_replace(raw, ",", "")))


def py_float_repr(x: Column) -> Column:
    """Shortest round-trip text of a double, as Python prints floats.

    Spark prints 1.2345678E7 where Python prints 12345678.0 and 1e+16 where
    Python prints 1e+16; the scientific forms are rewritten accordingly.
    """
    s = x.cast("string")
    mant = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 1)
    lead = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 2)
    frac = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 3)
    exp = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 4).try_cast("int")
    frac_trim = F.regexp_replace(frac, "0+$", "")
    digits = F.concat(lead, frac_trim)
    # plain form for 1e7 <= |x| < 1e16
    int_len = exp + F.lit(1)
    int_part = F.rpad(digits, int_len, "0")
    frac_part = F.when(F.length(digits) > int_len, F.substring(digits, int_len + 1, 400)).otherwise(F.lit("0"))
    frac_part = F.coalesce(F.nullif(frac_part, F.lit("")), F.lit("0"))
    plain = F.concat(sign, F.substring(int_part, 1, int_len), F.lit("."), frac_part)
    # Python scientific form: mantissa without trailing .0, exponent with sign and 2 digits
    mant_py = F.when(frac_trim == "", lead).otherwise(F.concat(lead, F.lit("."), frac_trim))
    exp_py = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    sci = F.concat(sign, mant_py, F.lit("e"), exp_py)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(mant == "", s)
        .when((exp >= 7) & (exp < 16), plain)
        .when((exp >= -4) & (exp < 0),
              F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
        .otherwise(sci)
    )
