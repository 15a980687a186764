"""Regular-expression rules for contact names and mail addresses.

Spark uses Java regular expressions. Their ``\\w``, ``\\d`` and ``\\s`` are ASCII-only by default,
and ``$`` and ``.`` treat CR and other characters as line ends. The rules below spell out the
Unicode classes instead and use UNIX_LINES mode ``(?d)``, so that only a line feed ends a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: any Unicode letter or number, or the underscore.
WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"
# Unicode whitespace (the White_Space property) and decimal digits of any script.
SPACE = r"\p{IsWhite_Space}"
DIGIT = r"\p{Nd}"
VOWELS = r"[aeiou]"

# Mail providers matched by the domain rule, and the start and end letters of the name rule.
MAIL_PROVIDERS = ("yahoo.com", "outlook.com")
NAME_START, NAME_END = "J", "e"
VOWEL_MASK = "X"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_word(c: str | Column) -> Column:
    """The run of word characters ending the text (or ending before one final line feed).

    NULL when the text is NULL, empty, or its last character is not a word character.
    """
    return F.regexp_substr(_col(c), F.lit(f"(?d){WORD}+$"))


def strip_whitespace(c: str | Column) -> Column:
    """Remove every Unicode whitespace character."""
    return F.regexp_replace(_col(c), SPACE, "")


def mentions_any(c: str | Column, needles: tuple[str, ...] = MAIL_PROVIDERS) -> Column:
    """Case-sensitive literal substring test, OR across needles; NULL text never matches."""
    c = _col(c)
    cond = None
    for needle in needles:
        hit = F.coalesce(c.contains(needle), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return cond


def starts_and_ends(c: str | Column, start: str = NAME_START, end: str = NAME_END) -> Column:
    """Text begins with ``start`` and ends with ``end`` on one line (a final line feed is allowed)."""
    pattern = f"(?d)^{_quote(start)}.*{_quote(end)}$"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def mask_vowels(c: str | Column, mask: str = VOWEL_MASK) -> Column:
    """Replace each lower-case ASCII vowel with the mask letter."""
    return F.regexp_replace(_col(c), VOWELS, mask)


def has_digit(c: str | Column) -> Column:
    """Text holds a decimal digit of any script; NULL text never matches."""
    return F.coalesce(_col(c).rlike(DIGIT), F.lit(False))


def replace_non_word(c: str | Column, replacement: str = " ") -> Column:
    """Replace each character that is not a word character with one space."""
    return F.regexp_replace(_col(c), NON_WORD, replacement)


def has_two_words(c: str | Column) -> Column:
    """A word character, exactly one whitespace character and a word character in a row."""
    return F.coalesce(_col(c).rlike(WORD + SPACE + WORD), F.lit(False))


def contains_any(c: str | Column, terms: tuple[str, ...]) -> Column:
    """Case-sensitive substring test for category lists; NULL never matches."""
    return mentions_any(c, terms)


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
