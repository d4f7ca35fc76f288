"""Text rules: strict number parsing, name normalisation, e-mails, categories.

All functions build native Spark expressions, so they run inside whole-stage
code generation and never ship rows to Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.rules import DEFAULT_CATEGORY, EMAIL_DOMAIN, PROFESSION_CATEGORIES

# Control characters and the space, U+0000 to U+0020: what a JVM string trim
# removes.  Spark's own trim() removes only the space.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends (tabs included)."""
    return F.btrim(col(c), F.lit(CONTROL_AND_SPACE))


def empty_to_null(c: Column | str) -> Column:
    c = col(c)
    return F.when(c != "", c)


def strict_int(c: Column | str, dtype: str = "int", signed: bool = True) -> Column:
    """Integer when the text is an optional sign and ASCII digits within the
    range of ``dtype``; NULL otherwise (padding, decimals and letters fail)."""
    c = col(c)
    return F.when(c.rlike(SIGNED_DIGITS if signed else DIGITS), c.try_cast(dtype))


def is_strict_int(c: Column | str, dtype: str = "int") -> Column:
    """True when ``strict_int`` yields a value; false for NULL input."""
    return F.coalesce(strict_int(c, dtype).isNotNull(), F.lit(False))


def normalize_name(c: Column | str) -> Column:
    """Strip control characters and spaces, then upper-case (Unicode rules)."""
    return F.upper(strip_control(c))


def display_name(first: Column | str, last: Column | str, sep: str = " ") -> Column:
    """``first`` exactly as given, a separator, then the normalised ``last``."""
    return F.concat(col(first), F.lit(sep), normalize_name(last))


def merge_fields(*cols: Column | str, sep: str = " ") -> Column:
    """Join fields with a separator; NULL when any field is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col(c))
    return F.concat(*parts)


def capitalize_first(c: Column | str) -> Column:
    """Upper-case only the first character; the rest stays as it is."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))


def derive_email(name: Column | str, ident: Column | str, domain: str = EMAIL_DOMAIN) -> Column:
    """Mail id from a full name: stripped, first character upper-cased, spaces
    and hyphens turned into dots, then the id, '@' and the domain."""
    body = F.translate(capitalize_first(strip_control(name)), " -", "..")
    return F.concat(body, col(ident).cast("string"), F.lit("@" + domain))


def categorize(
    c: Column | str,
    groups: Mapping[str, Sequence[str]] = PROFESSION_CATEGORIES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Map a stripped value to the group that lists it exactly; else ``default``.
    NULL input gives the default."""
    key = strip_control(c)
    out: Column | None = None
    for group, members in groups.items():
        cond = key.isin(list(members))
        out = F.when(cond, F.lit(group)) if out is None else out.when(cond, F.lit(group))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def flag_contains(c: Column | str, text: str, null_as: bool | None = None) -> Column:
    """True when the value contains ``text`` (case-sensitive).  NULL input gives
    NULL, or ``null_as`` when that is given."""
    flag = col(c).contains(text)
    return flag if null_as is None else F.coalesce(flag, F.lit(null_as))


def keep_if_like(c: Column | str, pattern: str) -> Column:
    """The value itself when it matches a SQL LIKE pattern, else NULL."""
    c = col(c)
    return F.when(c.like(pattern), c)


def padding_lengths(c: Column | str) -> tuple[Column, Column]:
    """Raw length and space-trimmed length, to expose stray padding."""
    c = col(c)
    return F.length(c), F.length(F.trim(c))


def slice_field(c: Column | str, start: int, length: int) -> Column:
    """1-based substring by character."""
    return F.substring(col(c), start, length)


def salted_sha256(c: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` + value; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(salt), col(c)), 256)


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")
