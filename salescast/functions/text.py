"""Expressions for shop, item and category names.

Names are mostly Cyrillic, and Java's shorthand character classes only match ASCII, so every pattern
here uses explicit Unicode properties.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"


def strip_punctuation(text: Column) -> Column:
    """Keep only letters, numbers, whitespace and underscores."""
    return F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}_{_SPACE}]+", "")


def strip_digits(text: Column) -> Column:
    """Remove Unicode decimal digits, keeping other numerals such as superscripts and fractions."""
    return F.regexp_replace(text, r"\p{Nd}+", "")


def strip_space(text: Column) -> Column:
    """Trim surrounding whitespace, including the tabs and no-break spaces that ``trim`` ignores."""
    return F.regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def clean_name(name: Column) -> Column:
    """Normalize a name to lowercase words so that variants of the same name compare equal."""
    return strip_space(strip_digits(strip_punctuation(F.lower(name))))


def first_token(text: Column) -> Column:
    """Return the text before the first space, or the whole text if it has no spaces."""
    return F.substring_index(text, " ", 1)


def first_keyword(text: Column, keywords: Sequence[str], default: str) -> Column:
    """Return the first listed keyword found in the text, or ``default``. Nulls are preserved."""
    matches = [F.when(text.contains(keyword), keyword) for keyword in keywords]
    return F.coalesce(*matches, F.when(text.isNotNull(), default))


def hyphenate_after(text: Column, phrase: str) -> Column:
    """Insert a space and a hyphen after every occurrence of a literal phrase."""
    return F.replace(text, F.lit(phrase), F.lit(f"{phrase} -"))


def split_on_hyphens(text: Column) -> Column:
    """Split on every ASCII hyphen, keeping empty strings."""
    return F.split(text, "-")
