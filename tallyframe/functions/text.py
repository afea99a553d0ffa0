"""Text cleaning for short posts and review bodies.

Patterns are Java regular expressions, evaluated by Spark's ``regexp_replace`` on the JVM.
In Java, ``\\s`` is exactly the six ASCII white-space characters (space, tab, newline,
vertical tab, form feed, carriage return); a no-break space is not white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A lower-case http or https scheme and the non-white-space run that follows it.
URL_PATTERN = r"https?://\S+"
# Any character that is neither an ASCII letter nor white space.
NON_LETTER_PATTERN = r"[^A-Za-z\s]"
# A run of white space.
WHITESPACE_RUN_PATTERN = r"\s+"
# A hashtag: '#' and a greedy run of ASCII letters, digits or underscores (group 1).
HASHTAG_PATTERN = r"#([A-Za-z0-9_]+)"
# A word of cleaned, lower-cased text.
WORD_PATTERN = r"[a-z]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(text: ColumnOrName = "tweet") -> Column:
    """Deletes each lower-case ``http://``/``https://`` link with the non-blank run after it."""
    return F.regexp_replace(_col(text), URL_PATTERN, "")


def keep_letters(text: ColumnOrName = "tweet") -> Column:
    """Deletes everything but ASCII letters and white space; no trim, no case change."""
    return F.regexp_replace(_col(text), NON_LETTER_PATTERN, "")


def collapse_whitespace(text: ColumnOrName = "tweet") -> Column:
    """Turns each white-space run into one space. Edge runs become one space, not nothing."""
    return F.regexp_replace(_col(text), WHITESPACE_RUN_PATTERN, " ")


def clean_text(text: ColumnOrName = "tweet") -> Column:
    """Links out, then non-letters out, then white space collapsed, as one expression."""
    return collapse_whitespace(keep_letters(strip_urls(text)))


def text_length(text: ColumnOrName = "tweet") -> Column:
    """Number of Unicode code points; an emoji outside the basic plane counts once."""
    return F.length(_col(text))


def words(text: ColumnOrName = "tweet") -> Column:
    """Array of lower-cased words of the cleaned text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(clean_text(text)), F.lit(WORD_PATTERN), 0)


def hashtags(text: ColumnOrName = "tweet") -> Column:
    """Array of lower-cased hashtags without '#', in order of occurrence, repeats kept."""
    tags = F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 1)
    return F.transform(tags, lambda t: F.lower(t))
