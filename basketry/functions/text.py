"""Column expressions for reading the pipe-separated ticket text.

Everything here is a plain Spark Column built from built-in functions, so it
runs inside whole-stage code generation on the executors; no Python runs per
row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip()/str.split() understand it: ASCII
# white space, the information separators 0x1c-0x1f, NEL, no-break space and
# the Unicode space separators. Written as a Java regex character class body.
WHITESPACE_CLASS = (
    r"\t\n\u000b\f\r \u001c-\u001f\u0085\u00a0\u1680\u2000-\u200a"
    r"\u2028\u2029\u202f\u205f\u3000"
)
_SPACE_RUN = f"[{WHITESPACE_CLASS}]+"
_UNUSUAL_SPACE = f"[{WHITESPACE_CLASS.replace(' ', '')}]"
# The same white space as a plain set of characters, for trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

SIGNED_INT_PATTERN = r"^[+-]?[0-9]+$"
DIGITS_PATTERN = r"^[0-9]+$"
DATE_SHAPE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


@lru_cache(maxsize=1)
def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit (Unicode category Nd) and its ASCII value.

    Built from the Unicode database rather than written out, so scripts
    added by newer Unicode versions are covered automatically.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def strip(col: Column | str) -> Column:
    """Remove surrounding white space, carriage returns and tabs included."""
    return F.trim(_c(col), F.lit(WHITESPACE_CHARS))


def is_blank(col: Column | str) -> Column:
    """True for text of white space only; looks no further than the first other character."""
    return F.ltrim(_c(col), F.lit(WHITESPACE_CHARS)) == F.lit("")


def ascii_digits(col: Column | str) -> Column:
    """Rewrite decimal digits of any script (fullwidth, Arabic-Indic, ...) as 0-9.

    Only text with a non-ASCII character can hold such digits, so plain
    ASCII text, as long in bytes as in characters, skips the translation.
    """
    src, dst = _decimal_digit_table()
    c = _c(col)
    return F.when(F.octet_length(c) != F.char_length(c), F.translate(c, src, dst)).otherwise(c)


def split_fields(line: Column | str) -> Column:
    """Split a ticket line on '|' (literal), keeping empty fields."""
    return F.split(_c(line), r"\|", -1)


def split_tokens(col: Column | str) -> Column:
    """White-space separated tokens of a field; empty tokens never appear."""
    return F.filter(F.split(strip(col), _SPACE_RUN, -1), lambda t: t != F.lit(""))


def raw_tokens(col: Column | str) -> Column:
    """Tokens of a field, with empty strings where white space is doubled or
    outermost (callers drop tokens that are not digits anyway).

    Plain blanks are split without a regular expression, which is much faster.
    """
    c = _c(col)
    return F.when(c.rlike(_UNUSUAL_SPACE), F.split(c, _SPACE_RUN, -1)).otherwise(F.split(c, " ", -1))


def parse_int(col: Column | str, type_name: str) -> Column:
    """Trimmed optional sign plus decimal digits of any script, as an integer.

    Returns NULL when the text is not such a number or does not fit the type.
    """
    s = ascii_digits(strip(col))
    return F.when(s.rlike(SIGNED_INT_PATTERN), s.try_cast(type_name))


def parse_date(col: Column | str) -> Column:
    """A real calendar date written as 4-digit year, 1-2 digit month and day."""
    s = ascii_digits(strip(col))
    return date_from_ascii(s)


def int_from_ascii(s: Column, type_name: str) -> Column:
    """Like :func:`parse_int` for text already stripped with ASCII digits."""
    return F.when(s.rlike(SIGNED_INT_PATTERN), s.try_cast(type_name))


def date_from_ascii(s: Column) -> Column:
    """Like :func:`parse_date` for text already stripped with ASCII digits."""
    return F.when(s.rlike(DATE_SHAPE_PATTERN), s.try_cast("date"))


def values_of_ascii_digit_tokens(tokens: Column) -> Column:
    """Values of the tokens that consist of decimal digits only and fit BIGINT.

    Tokens are already written with ASCII digits. Others ('x', '12a', '-3',
    '+7', '3.5') are dropped; order and repeats are kept.
    """
    values = F.transform(tokens, lambda t: F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint")))
    return F.filter(values, lambda v: v.isNotNull())


def is_digit_token(token: Column) -> Column:
    """True when every character of the token is a decimal digit."""
    return ascii_digits(token).rlike(DIGITS_PATTERN)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
