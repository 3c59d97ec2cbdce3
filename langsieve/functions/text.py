"""Text column expressions: tokens, character n-grams, code normalisation.

All of these are built-in Spark SQL expressions, so they run inside the JVM
under whole-stage code generation; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for tokens: space, tab, line feed, vertical tab, form feed and
# carriage return (Java's \s). A no-break space is not white space.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Lower-case, then split at every white-space character.

    Null reads as ''. Leading and inner empty tokens stay and trailing ones
    are dropped, so '' gives [''] and non-empty text of only white space gives
    []. Lower-casing follows Unicode default rules ('İ' becomes 'i' + U+0307).
    """
    low = F.lower(F.coalesce(_col(text), F.lit("")))
    stripped = F.regexp_replace(low, WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when((low != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE_CLASS))
    )


def non_empty_tokens(words) -> Column:
    """Distinct-free filter that drops the empty token."""
    return F.filter(_col(words), lambda t: t != F.lit(""))


def is_blank(text) -> Column:
    """True for null text and for text made only of white space (or empty)."""
    c = _col(text)
    return c.isNull() | F.regexp_like(c, F.lit(r"^" + WHITESPACE_CLASS + r"*\z"))


def normalize_code(code) -> Column:
    """Language code trimmed of white space, lower-cased, null as 'unk'."""
    trimmed = F.regexp_replace(_col(code), r"^\s+|\s+\z", "")
    return F.coalesce(F.lower(trimmed), F.lit("unk"))


def normalize_verdict(verdict) -> Column:
    """Audit verdict trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(verdict), r"^\s+|\s+\z", ""))


def gram_text(text, max_chars: int | None = None) -> Column:
    """Text prepared for character n-grams.

    The whole text, or its first ``max_chars`` code points, lower-cased,
    with every maximal run of non-letters (anything outside Unicode category L)
    turned into one space.
    """
    head = _col(text) if max_chars is None else F.substring(_col(text), 1, max_chars)
    return F.regexp_replace(F.lower(head), r"\P{L}+", " ")


def char_grams(prepared, sizes=(1, 2, 3)) -> Column:
    """All overlapping substrings of the given lengths, in code points.

    Grams made only of spaces are dropped. Null text has no grams.
    """
    s = F.coalesce(_col(prepared), F.lit(""))
    # A zero-width look-ahead capturing n code points matches at every
    # position, giving all overlapping grams of length n in one regex scan.
    # The prepared text holds only letters and spaces, so '.' sees no line
    # terminators.
    parts = [F.regexp_extract_all(s, F.lit("(?=(" + "." * n + "))"), 1) for n in sizes]
    allg = F.flatten(F.array(*parts))
    # A look-ahead can start inside a letter beyond U+FFFF; such half letters come
    # out as '?', which prepared text never holds.
    return F.filter(allg, lambda g: (F.trim(g) != F.lit("")) & ~F.contains(g, F.lit("?")))


def contains_any(text, needles) -> Column:
    """True when lower-cased text (null as '') contains one of the needles."""
    low = F.lower(F.coalesce(_col(text), F.lit("")))
    cond = F.lit(False)
    for needle in needles:
        cond = cond | F.contains(low, F.lit(needle))
    return cond
