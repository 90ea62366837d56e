"""Clean titles and names, and normalize them into match keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    translate,
    trim,
)

from recolake.functions.characters import without_marks

TRADEMARK_SIGNS = "®™"

# Title keys drop this punctuation and replace subtitle separators with a single space.
TITLE_PUNCTUATION = r" :|[.,']"
SUBTITLE_SEPARATORS = r": | - "


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def file_name(url: Column | str) -> Column:
    """Return the part of a URL after the last slash, or null if it is empty."""
    return null_if_empty(substring_index(url, "/", -1))


def clean_title(title: Column | str) -> Column:
    """Remove trademark symbols and leading and trailing spaces from a store title."""
    return trim(translate(title, TRADEMARK_SIGNS, ""))


def folded_key(text: Column | str) -> Column:
    """Build a match key that ignores case, accents and trailing spaces."""
    return rtrim(lower(without_marks(text)))


def _strip_whitespace(text: Column) -> Column:
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def title_key(title: Column | str) -> Column:
    """Build a match key for a title by normalizing case and punctuation."""
    stripped = regexp_replace(lower(title), TITLE_PUNCTUATION, "")
    normalized = regexp_replace(stripped, SUBTITLE_SEPARATORS, " ")
    return _strip_whitespace(replace(normalized, lit("&"), lit("and")))


def alias_key(alias: Column | str) -> Column:
    """Build a stricter match key for an alias, preserving all punctuation except colons."""
    return _strip_whitespace(replace(lower(alias), lit(":"), lit("")))
