"""Text cleaning and tokenisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, newline, carriage return, form feed, vertical tab.
# Spelt out, because "\s" differs between regex engines.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"

# Word tokens: runs of ASCII word characters, or runs of the 33 Russian letters.
WORD_PATTERN = "[a-z0-9_]+|[а-яё]+"

# Separators for language-chosen tokenising: Russian text splits on anything
# that is not a Russian letter, other text on anything that is not a word character.
RUSSIAN_SEPARATOR = "[^а-яё]+"
DEFAULT_SEPARATOR = "[^a-zA-Z0-9_]+"

# The strict cleaner keeps only ASCII word characters, Russian letters and whitespace.
STRIP_PATTERN = "[^a-zA-Z0-9_а-яА-ЯёЁ \\t\\n\\r\\f\\x0B]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True when the text is null or has no character besides ASCII whitespace."""
    t = _col(text)
    return t.isNull() | t.rlike(f"^{WHITESPACE_CLASS}*\\z")


def normalize_text(text: Column | str) -> Column:
    """Collapse each whitespace run to one space, trim, and lower-case."""
    collapsed = F.regexp_replace(_col(text), f"{WHITESPACE_CLASS}+", " ")
    return F.lower(F.trim(collapsed))


def strip_text(text: Column | str) -> Column:
    """Delete every character except word characters, Russian letters and
    whitespace, then normalise as :func:`normalize_text`."""
    return normalize_text(F.regexp_replace(_col(text), STRIP_PATTERN, ""))


def whitespace_tokens(normalized: Column | str) -> Column:
    """Tokens of already-normalised text: split at single spaces, punctuation
    attached.  Empty text gives an empty array."""
    t = _col(normalized)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " "))


def word_tokens(text: Column | str) -> Column:
    """Maximal runs of ``[a-z0-9_]`` or of Russian letters in the lower-cased
    text, in order.  Null text gives an empty array."""
    found = F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def language_tokens(text: Column | str, lang: Column | str) -> Column:
    """Split the lower-cased text at a separator chosen by language and drop
    empty pieces.  Null text gives an empty array."""
    lowered = F.lower(_col(text))
    pieces = F.when(_col(lang) == "ru", F.split(lowered, RUSSIAN_SEPARATOR)) \
        .otherwise(F.split(lowered, DEFAULT_SEPARATOR))
    return F.coalesce(F.array_remove(pieces, ""), F.array().cast("array<string>"))
