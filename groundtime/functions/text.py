"""Text cleaning expressions for feed cells, codes and rich text.

Every function maps Columns to a Column built from Spark built-ins, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U) the \s class also covers Unicode white space.
_OUTER_WS = r"(?U)^\s+|\s+$"
_BLANK = r"(?U)^\s*$"

# Placeholder values that mean "no code" in root-code and supplier cells.
NULL_SENTINELS = ["NOT CLASSIFIED", "N/A", "0", "NI"]

# Review-sheet flag texts read as true; everything else is false.
TRUE_FLAG_TEXTS = ["True", "true", "1", "Verdadeiro"]

# Longest description kept before line breaks become HTML.
DESCRIPTION_CAP = 40000


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, _OUTER_WS, "")


def is_blank(c: Column) -> Column:
    """True for null or white-space-only text."""
    return c.isNull() | c.rlike(_BLANK)


def clean_key(c: Column) -> Column:
    """Trimmed text, null when blank."""
    t = strip_ws(c)
    return F.when(t != "", t)


def first_non_blank(c: Column, fallback: Column) -> Column:
    """The value unless null or only white space, else the fallback."""
    return F.when(~is_blank(c), c).otherwise(fallback)


def text_to_html(c: Column) -> Column:
    """Cut to the description cap, drop carriage returns, line feeds to <br />."""
    cut = F.substring(c, 1, DESCRIPTION_CAP)
    return F.regexp_replace(F.regexp_replace(cut, "\r", ""), "\n", "<br />")


def html_to_text(c: Column) -> Column:
    """Line-break tags to ' // ', every other tag removed; null stays null."""
    breaks = F.regexp_replace(c, r"(?i)<br\s*/?>", " // ")
    return F.regexp_replace(breaks, r"<[^>\n]*>", "")


def null_sentinel(c: Column) -> Column:
    """Trim and upper-case a code name; blanks and placeholders become null."""
    t = F.upper(strip_ws(c))
    return F.when((t != "") & ~t.isin(*NULL_SENTINELS), t)


def null_placeholder_part(c: Column) -> Column:
    """Null a part or serial number made only of letters, '/', '-' and spaces.

    The class A-z deliberately spans '[', '\\', ']', '^', '_' and '`' too.
    """
    return F.when(~c.rlike(r"^[A-z\\/\- ]+\z") | c.isNull(), c)


def parse_flag(c: Column) -> Column:
    """True exactly for the accepted true texts; anything else is false."""
    return F.coalesce(c.isin(*TRUE_FLAG_TEXTS), F.lit(False))


def fold_ledger_name(c: Column) -> Column:
    """File name as the run ledger records it: 'ø' to 'o', '@' to 'a'."""
    return F.translate(c, "ø@", "oa")


def split_problem_action(narrative: Column) -> tuple[Column, Column]:
    """Split 'PROB: ... ACTION: ...' just before the first 'ACTION:'.

    Without both markers, both parts are the whole text; null stays null.
    """
    pos = F.instr(narrative, "ACTION:")
    both = (F.instr(narrative, "PROB:") > 0) & (pos > 0)
    description = F.when(both, narrative.substr(F.lit(1), pos - 1)).otherwise(narrative)
    action = F.when(both, narrative.substr(pos, F.length(narrative) - pos + 1)).otherwise(narrative)
    return description, action


def registration_with_prefix(c: Column, prefix: str) -> Column:
    """Trim; add the country prefix unless the value starts with its two letters."""
    t = clean_key(c)
    return F.when(t.startswith(prefix[:2]), t).otherwise(F.concat(F.lit(prefix), t))


def compact_registration(c: Column) -> Column:
    """Remove the first hyphen: 'PH-ABC' -> 'PHABC', 'A-B-C' -> 'AB-C'."""
    return F.regexp_replace(c, r"^([^-]*)-", "$1")


def strip_leading_zeros(c: Column) -> Column:
    """'05' -> '5', '00' -> '0'; other text unchanged."""
    return F.regexp_replace(c, r"^0+(?=\d)", "")


def chapter_number(c: Column) -> Column:
    """Integer chapter text without leading zeros ('05', '5.0' -> '5'), else null."""
    t = strip_ws(c)
    digits = F.regexp_extract(t, r"^(\d+)(\.0*)?$", 1)
    return F.when(t.rlike(r"^\d+(\.0*)?$"), strip_leading_zeros(digits))


def pad_chapter(c: Column) -> Column:
    """Integer part of a decimal chapter, one-digit values padded to two."""
    t = strip_ws(c)
    whole = strip_leading_zeros(F.regexp_extract(t, r"^(\d+)(\.\d*)?$", 1))
    ok = t.rlike(r"^\d+(\.\d*)?$")
    return F.when(ok, F.when(F.length(whole) == 1, F.concat(F.lit("0"), whole)).otherwise(whole))


def clean_work_order(c: Column) -> Column:
    """Work-order number without a trailing '.0'; null unless a positive integer."""
    t = F.regexp_replace(strip_ws(c), r"\.0+$", "")
    return F.when(t.rlike(r"^\d*[1-9]\d*$"), t)


def strip_station_suffix(c: Column) -> Column:
    """Remove one trailing '-H' from a station code."""
    return F.regexp_replace(c, r"-H$", "")
