"""Cleansing of legacy fields as native column expressions.

Each function maps a Column to a Column and runs inside generated code; apply any number
of them in one ``select`` and the feed is cleansed in a single pass.  Null input stays
null unless a function says otherwise.
"""

from __future__ import annotations

import unicodedata
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest free text kept by scrub_text, in characters.
SCRUB_MAX_CHARS = 32767
# Characters scrub_text turns into spaces, then characters it deletes.
SCRUB_TO_SPACE = "$_"
SCRUB_DELETE = '\\|,"}@'
# Markers scrub_text deletes, in this order: five spaces followed by four '?', then any '?',
# then the literal placeholder 'yyyymmdd'.
SCRUB_MARKERS = ("     ????", "?", "yyyymmdd")

# Missing-value markers of the legacy fields.
MISSING_ID_MARKERS = ("Null", "None", " " * 4, " " * 8, " " * 11)
MISSING_ID_DEFAULT = "9" * 15
MISSING_FOLIO_MARKERS = ("Null", "None", "", " " * 8)
MISSING_FOLIO_DEFAULT = "0"
MISSING_DATE_MARKERS = ("Null", "None", "", " " * 8, "00000000")
MISSING_DATE_DEFAULT = "99991231"
INVALID_DATE_DEFAULT = "19000101"

# Accepted date layouts: Spark pattern and the exact shape of the text.
DATE_FORMATS = (
    ("yyyyMMdd", r"^[0-9]{8}$"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
)

# Digits of the base-62 code, in value order 0..61.
BASE62_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Diacritics normalize_name removes from Latin letters: acute, grave, circumflex,
# diaeresis, tilde, ring above, cedilla.
NAME_MARKS = {"\u0301", "\u0300", "\u0302", "\u0308", "\u0303", "\u030a", "\u0327"}


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(c)


def scrub_text(c: Column) -> Column:
    """Scrub legacy junk from free text, step by step in a fixed order.

    Keep the first 32,767 characters; '$' and '_' become spaces; backslash, '|', ',', '"',
    '}' and '@' are deleted; then five spaces followed by '????', then any '?', then the
    placeholder 'yyyymmdd' are deleted (each left to right, without overlap); finally outer
    spaces are trimmed.
    """
    out = F.translate(F.substring(c, 1, SCRUB_MAX_CHARS), SCRUB_TO_SPACE + SCRUB_DELETE, " " * len(SCRUB_TO_SPACE))
    for marker in SCRUB_MARKERS:
        out = F.replace(out, F.lit(marker), F.lit(""))
    return F.trim(out)


def remove_commas(c: Column) -> Column:
    """Delete every comma."""
    return F.replace(c, F.lit(","), F.lit(""))


def remove_token(c: Column, token: str = "0353") -> Column:
    """Delete every occurrence of ``token``, in one left-to-right pass without overlap."""
    return F.replace(c, F.lit(token), F.lit(""))


def default_when_missing(c: Column, markers, default: str) -> Column:
    """``default`` when the text is null or exactly one of ``markers``; else the text."""
    return F.when(c.isNull() | c.isin(*markers), F.lit(default)).otherwise(c)


def default_missing_id(c: Column) -> Column:
    """Fifteen 9s for a missing id: null, 'Null', 'None', or exactly 4, 8 or 11 spaces."""
    return default_when_missing(c, MISSING_ID_MARKERS, MISSING_ID_DEFAULT)


def default_missing_folio(c: Column) -> Column:
    """'0' for a missing folio: null, 'Null', 'None', '' or exactly 8 spaces."""
    return default_when_missing(c, MISSING_FOLIO_MARKERS, MISSING_FOLIO_DEFAULT)


def default_missing_date(c: Column) -> Column:
    """'99991231' for a missing date: the folio markers and '00000000'; dates are not checked."""
    return default_when_missing(c, MISSING_DATE_MARKERS, MISSING_DATE_DEFAULT)


def is_real_date(c: Column, formats=DATE_FORMATS) -> Column:
    """True when the text is a real calendar date in exactly one of the accepted layouts."""
    test = F.lit(False)
    for pattern, shape in formats:
        test = test | (c.rlike(shape) & F.try_to_date(c, pattern).isNotNull())
    return F.coalesce(test, F.lit(False))


def default_invalid_date(c: Column, formats=DATE_FORMATS, default: str = INVALID_DATE_DEFAULT) -> Column:
    """The text when it is a real date in an accepted layout; otherwise, and for null, the default."""
    return F.when(is_real_date(c, formats), c).otherwise(F.lit(default))


def implied_decimal(c: Column, scale: int, precision: int = 38, result_scale: int = 12) -> Column:
    """Numeric text with an implied decimal point, divided by 10**scale, as an exact decimal.

    Readable text is an optional sign, ASCII digits and at most one '.' with digits; other
    text, empty text and null give null, never an error.
    """
    readable = c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    # The exponent moves the point before the text is read, so long amounts keep their digits.
    return F.when(readable, F.concat(c, F.lit(f"E{-scale}")).try_cast(f"decimal({precision},{result_scale})"))


def decode_base62(c: Column, digits: str = BASE62_DIGITS) -> Column:
    """The first three characters read as a base-62 number, divided by 100 (decimal(10,2)).

    Text shorter than three characters, another character among the first three, or null
    gives 0.00.
    """
    alphabet = F.lit(digits)
    valid = F.coalesce(c.rlike(r"^[0-9A-Za-z]{3}"), F.lit(False))
    value = F.lit(0)
    for pos, weight in ((1, 62 * 62), (2, 62), (3, 1)):
        digit = F.instr(alphabet, F.substring(c, pos, 1)) - 1
        value = value + digit * weight
    decoded = (value.cast("decimal(10,0)") / F.lit(Decimal(100))).cast("decimal(10,2)")
    return F.when(valid, decoded).otherwise(F.lit(Decimal("0.00")).cast("decimal(10,2)"))


def digits_or_zero(c: Column) -> Column:
    """The text when non-empty and all Unicode numbers (category N); other text gives '0'."""
    return F.when(c.isNull(), c).when(c.rlike(r"^\p{N}+\z"), c).otherwise(F.lit("0"))


def recode_value(c: Column, old: str = "0", new: str = "99") -> Column:
    """``new`` when the text is exactly ``old``; anything else, null included, unchanged."""
    return F.when(c == old, F.lit(new)).otherwise(c)


def add_prefix(c: Column, prefix: str = "RSUA") -> Column:
    """Prefix followed by the text; null stays null."""
    return F.concat(F.lit(prefix), c)


def _plain_letter_map() -> tuple[str, str]:
    """Latin letters with one of NAME_MARKS and their plain letters, derived from Unicode."""
    accented, plain = [], []
    for code in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(code)
        parts = unicodedata.normalize("NFD", ch)
        base, marks = parts[0], parts[1:]
        if marks and base.isascii() and base.isalpha() and all(m in NAME_MARKS for m in marks):
            accented.append(ch)
            plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED_LETTERS, PLAIN_LETTERS = _plain_letter_map()


def normalize_name(c: Column) -> Column:
    """Lower case, every space to '_', Latin letters with an accent mark to their plain letter."""
    return F.translate(F.replace(F.lower(c), F.lit(" "), F.lit("_")), ACCENTED_LETTERS, PLAIN_LETTERS)


def extract_between(c: Column, start: str = "[", end: str = "]") -> Column:
    """Text after the first ``start`` up to the next ``start`` or ``end`` (or the end), less quotes.

    No start mark, or null, gives null.
    """
    pos = F.instr(c, start)
    tail = F.substr(c, pos + F.lit(len(start)))
    cut = F.split_part(F.split_part(tail, F.lit(start), F.lit(1)), F.lit(end), F.lit(1))
    return F.when(pos > 0, F.replace(cut, F.lit("'"), F.lit("")))
