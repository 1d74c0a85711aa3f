"""Text normalization for bag-of-words features. Removed text is not replaced with a space."""

import re
from collections.abc import Callable, Iterable
from functools import partial
from itertools import groupby

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from newstide.functions.arrays import ColumnOrName, as_column

# Words excluded from the features in addition to the English stop words.
EXTRA_STOP_WORDS = ("economy", "next", "break", "else", "terms", "while")
MIN_TERM_LENGTH = 4

# Words in Spark's English stop word list that are not in the Snowball list.
_NOT_IN_SNOWBALL = ("can", "don", "just", "now", "s", "t", "will")

# U+10000 already matches as a letter, but listing it makes Java's lookbehind use code points, not UTF-16 units.
_WORD_CHAR_PATTERN = "[\\p{L}\\p{M}\\p{Nd}_\U00010000]"


def english_stop_words() -> list[str]:
    """Return the Snowball stop words, for use as a default list. Requires an active Spark session."""
    return sorted(
        set(StopWordsRemover.loadDefaultStopWords("english")) - set(_NOT_IN_SNOWBALL)
    )


def lowercase(text: ColumnOrName) -> Column:
    return lower(text)


def remove_handles(text: ColumnOrName) -> Column:
    """Remove each ``@`` and the letters and digits that follow it."""
    return regexp_replace(text, r"@[\p{L}\p{Nd}]*", "")


def remove_urls(text: ColumnOrName) -> Column:
    """Remove each ``http`` and the characters that follow it, up to the next whitespace."""
    return regexp_replace(text, r"http\S+", "")


def remove_angle_spans(text: ColumnOrName) -> Column:
    """Remove everything from the first ``<`` to the last ``>``, including the text between tags."""
    return regexp_replace(text, r"(?s)\A([^<]*+)<.+>", "$1")


def remove_stopwords(text: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Remove stop words not adjacent to a letter, mark, digit or ``_``, preferring the longest match."""
    pattern = _build_longest_match_pattern(sorted(set(stop_words) - {""}))
    if not pattern:
        return as_column(text)
    return regexp_replace(
        text, f"(?<!{_WORD_CHAR_PATTERN})(?:{pattern})(?!{_WORD_CHAR_PATTERN})", ""
    )


def _build_longest_match_pattern(sorted_words: list[str]) -> str:
    """Build a regex alternation of the words, grouped by first character to try fewer branches per position."""
    alternatives = []
    for first_char, group in groupby(sorted_words, key=lambda word: word[0]):
        suffixes = sorted((word[1:] for word in group), key=len, reverse=True)
        alternatives.append(
            f"{re.escape(first_char)}(?:{'|'.join(map(re.escape, suffixes))})"
        )
    return "|".join(alternatives)


def remove_punctuation(text: ColumnOrName) -> Column:
    """Remove ASCII punctuation and symbols, including underscores."""
    return regexp_replace(text, r"\p{Punct}+", "")


def remove_numbers(text: ColumnOrName) -> Column:
    """Remove the digits 0 to 9, including those inside words."""
    return regexp_replace(text, r"\d+", "")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    return regexp_replace(text, r"\s+", " ")


def steps(stop_words: Iterable[str]) -> dict[str, Callable[[ColumnOrName], Column]]:
    """Return the named steps in order. Stop words must be removed before punctuation so contractions match."""
    return {
        "lowercase": lowercase,
        "remove_handles": remove_handles,
        "remove_urls": remove_urls,
        "remove_angle_spans": remove_angle_spans,
        "remove_stopwords": partial(remove_stopwords, stop_words=stop_words),
        "remove_punctuation": remove_punctuation,
        "remove_numbers": remove_numbers,
        "collapse_whitespace": collapse_whitespace,
    }


def normalize(text: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Apply all normalization ``steps``. Null input returns null."""
    for step in steps(stop_words).values():
        text = step(text)
    return text


def terms(
    text: ColumnOrName, stop_words: Iterable[str], min_length: int = MIN_TERM_LENGTH
) -> Column:
    """Return the normalized tokens with at least ``min_length`` code points, including duplicates."""
    normalized = normalize(coalesce(text, lit("")), stop_words)
    return regexp_extract_all(normalized, lit(f"[^ ]{{{min_length},}}"), 0)
