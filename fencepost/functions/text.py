"""Text helpers as built-in Column expressions: number checks, number printing, JSON quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as text: optional sign, digits with an optional
# point (or a point and digits), optional exponent.  No spaces, no words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Printable ASCII: the characters a JSON string may carry unescaped
# (apart from the double quote and the backslash).
_PLAIN_ASCII = r"^[\x20-\x7e]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text) -> Column:
    """The double that ``text`` denotes, or null unless it is a finite decimal number."""
    t = _col(text)
    num = t.try_cast("double")
    ok = t.rlike(DECIMAL_PATTERN) & num.isNotNull() & ~F.isnan(num) & (F.abs(num) < F.lit(float("inf")))
    return F.when(ok, num)


def shortest_double_text(x) -> Column:
    """The shortest decimal text that reads back as the same double, never in exponent form.

    Spark already prints the shortest round-trip digits; it switches to
    exponent form (``1.0E-4``, ``1.0E7``) outside [1e-3, 1e7), and this
    rewrites those cases as plain decimals with at least one digit after the point.
    """
    s = _col(x).cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, parts, 1)
    lead = F.regexp_extract(s, parts, 2)
    frac = F.regexp_replace(F.regexp_extract(s, parts, 3), "0+$", "")
    exp = F.regexp_extract(s, parts, 4).try_cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    # Exponent >= 0: the point moves right by exp places.
    int_part = F.when(n <= exp + 1, F.rpad(digits, exp + 1, "0")).otherwise(F.substring(digits, F.lit(1), exp + 1))
    frac_part = F.when(n <= exp + 1, F.lit("0")).otherwise(F.substring(digits, exp + 2, n))
    positive = F.concat(sign, int_part, F.lit("."), frac_part)
    # Exponent < 0: zeros after the point, then the digits.
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.when(exp >= 0, positive).otherwise(negative)
    return F.when(s.contains("E") & ~s.contains("Infinity"), expanded).otherwise(s)


def text_or_nan(c) -> Column:
    """Cell text for a message: the value as text, or ``nan`` when missing."""
    return F.coalesce(_col(c).cast("string"), F.lit("nan"))


def json_string(text) -> Column:
    """``text`` written as a JSON string literal with outer double quotes.

    The double quote and the backslash get a backslash; control characters and
    every non-ASCII character become \\uXXXX with four lowercase hex digits per
    UTF-16 code unit.  Plain ASCII text takes the cheap path of two replaces;
    only other text is split into characters.
    """
    t = _col(text)
    simple = F.regexp_replace(F.regexp_replace(t, r"\\", r"\\\\"), '"', r'\\"')
    per_char = F.array_join(
        F.transform(
            F.split(t, ""),
            lambda ch: F.when(ch == F.lit("\\"), F.lit("\\\\"))
            .when(ch == F.lit('"'), F.lit('\\"'))
            .when(ch.rlike(_PLAIN_ASCII), ch)
            .otherwise(F.regexp_replace(F.lower(F.hex(F.encode(ch, "UTF-16BE"))), "(.{4})", r"\\u$1")),
        ),
        "",
    )
    body = F.when(t.rlike(_PLAIN_ASCII), simple).otherwise(per_char)
    return F.concat(F.lit('"'), body, F.lit('"'))
