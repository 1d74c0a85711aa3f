"""Clean and tokenize titles and headlines for word counts and co-occurrence.

Stop words and numbers are treated as regular tokens here. See ``normalization`` for the stricter
preprocessing used for bag-of-words features.
"""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

from newstide.functions.arrays import ColumnOrName

# Possessive suffixes and hyphens are treated as word boundaries.
WORD_BREAKS = ("'s", "’s", "-")

# List characters explicitly: Java matches them with one table lookup, but checks ranges sequentially.
_DISALLOWED_CHARS_PATTERN = (
    f"[^{string.ascii_letters}{string.digits}_{string.whitespace}]"
)


def clean_text(text: ColumnOrName) -> Column:
    """Replace word breaks with spaces, then keep only ASCII letters, digits, ``_`` and whitespace.

    Case and spacing are preserved. Other characters are removed outright: ``wait...what`` becomes ``waitwhat``.
    """
    for word_break in WORD_BREAKS:
        text = replace(text, lit(word_break), lit(" "))
    return regexp_replace(text, _DISALLOWED_CHARS_PATTERN, "")


def tokenize(cleaned_text: ColumnOrName, separator: str = r"\s") -> Column:
    """Split text into lowercase, non-empty tokens, preserving order. Null text returns an empty array."""
    return array_remove(split(lower(coalesce(cleaned_text, lit(""))), separator), "")


def distinct_token_set(cleaned_text: ColumnOrName, separator: str = " ") -> Column:
    """Return the distinct tokens used to build co-occurrence matrices.

    By default the text is split on spaces only, so a word adjacent to a tab or line break is
    included in word counts but not in co-occurrence pairs.
    """
    return array_distinct(tokenize(cleaned_text, separator))


def words(text: ColumnOrName) -> Column:
    """Clean and tokenize raw text, preserving order and duplicates."""
    return tokenize(clean_text(text))


def word_set(text: ColumnOrName, stop_words: Collection[str] = ()) -> Column:
    """Return the distinct words in raw text, excluding ``stop_words``."""
    distinct_words = array_distinct(words(text))
    return (
        F.filter(distinct_words, lambda word: ~word.isin(*stop_words))
        if stop_words
        else distinct_words
    )


def ngrams(tokens: ColumnOrName, n: int) -> Column:
    """Return all n-grams of ``tokens`` as space-separated strings, including overlapping ones."""
    # The lookahead captures the full n-gram while the match consumes only its first token.
    ngram_pattern = " ".join([r"\S+"] * n)
    return regexp_extract_all(
        array_join(tokens, " "), lit(rf"(?<!\S)(?=({ngram_pattern}))\S+"), 1
    )
