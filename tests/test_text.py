import re
from collections import Counter

import regex
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from newstide.functions import normalization
from newstide.functions.arrays import element_counts
from newstide.functions.text import (
    clean_text,
    distinct_token_set,
    ngrams,
    word_set,
    words,
)
from tests.frames import evaluate_expression

STOP_WORDS = ["the", "of", "up", "i", "i'm", "don't", "c++"]

# Synthetic fragments that exercise edge cases in the text cleaning rules.
FRAGMENTS = [
    *STOP_WORDS,
    *"aS7_-'’@<>. \t\n\x0b\xa0éİΣ\u0301\u0663𝐀📈",
    "'s",
    "http",
    "...",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=60,
    max_size=60,
)
fast_hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate]
)


def test_tokenization_examples(spark):
    examples = {
        "Bank's half-year plan": ["bank", "half", "year", "plan"],
        "O'Neil’s U.S. café": ["oneil", "us", "caf"],
        "wait...what": ["waitwhat"],
        "'stimulus' BOARD'S": ["timulus", "boards"],
        "$1,200.50 a_b": ["120050", "a_b"],
        " a\x0bb\xa0c ": ["a", "bc"],
        "": [],
        None: [],
    }
    assert evaluate_expression(spark, words("value"), examples) == list(
        examples.values()
    )


def test_distinct_token_set_splits_only_on_spaces(spark):
    assert evaluate_expression(
        spark, distinct_token_set(clean_text("value")), ["A\nb  c c"]
    ) == [["a\nb", "c"]]


def test_word_set_and_ngrams(spark):
    assert evaluate_expression(
        spark, word_set("value", ["the"]), ["The cat the cat", None]
    ) == [["cat"], []]
    bigrams = evaluate_expression(
        spark, ngrams("value", 2), [["a", "a", "a"], ["a"], []], "array<string>"
    )
    assert bigrams == [["a a", "a a"], [], []]


def test_normalization_examples(spark):
    examples = {
        "Rates don't rise 25% via @desk_7 http://example.org/a": "rates rise via ",
        "up <b>rates</b> fall": " fall",
        "state-of-the-art half-year plan": "stateart halfyear plan",
        "The bank's Q3 growth": " banks q growth",
        "I'm éthe 𝐀the c++ <> x": " éthe 𝐀the x",
        None: None,
    }
    normalized = normalization.normalize("value", STOP_WORDS)
    assert evaluate_expression(spark, normalized, examples) == list(examples.values())


def test_term_length_is_measured_in_code_points(spark):
    terms = evaluate_expression(
        spark, normalization.terms("value", []), ["📈📈📈 📈📈📈📈 abc abcd the"]
    )
    assert terms == [["📈📈📈📈", "abcd"]]


def test_default_stop_words_are_snowball_list(spark):
    stop_words = normalization.english_stop_words()
    assert len(stop_words) == 174 and "don't" in stop_words and "will" not in stop_words


@fast_hypothesis_settings
@given(TEXTS_STRATEGY)
def test_word_counts_match_python_reference(spark, texts):
    def reference_word_counts(text):
        cleaned = re.sub(r"[^\w\s]", "", re.sub("['’]s|-", " ", text), flags=re.ASCII)
        return sorted(Counter(cleaned.lower().split()).items())

    actual = evaluate_expression(spark, element_counts(words("value")), texts)
    assert [list(map(tuple, counts)) for counts in actual] == list(
        map(reference_word_counts, texts)
    )


@fast_hypothesis_settings
@given(TEXTS_STRATEGY)
def test_stop_word_removal_matches_python_reference(spark, texts):
    stop_word_pattern = "|".join(
        map(regex.escape, sorted(STOP_WORDS, key=len, reverse=True))
    )
    word_char_pattern = r"[\p{L}\p{M}\p{Nd}_]"
    expected = [
        regex.sub(
            f"(?<!{word_char_pattern})({stop_word_pattern})(?!{word_char_pattern})",
            "",
            text,
        )
        for text in texts
    ]
    assert (
        evaluate_expression(
            spark, normalization.remove_stopwords("value", STOP_WORDS), texts
        )
        == expected
    )


def test_long_text_is_not_truncated(spark):
    text = "< filler " * 50_000 + "finale"
    (counts,) = evaluate_expression(
        spark, element_counts(normalization.terms("value", STOP_WORDS)), [text]
    )
    assert list(map(tuple, counts)) == [("filler", 50_000), ("finale", 1)]
