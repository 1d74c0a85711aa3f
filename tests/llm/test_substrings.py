from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newstide.llm import substrings
from newstide.llm.fm_index import FmIndex, WaveletTree
from newstide.llm.substrings import remove_repeated_passages
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    BLANK_TEXTS,
    CONFLICTING_COLUMNS,
    ProseGenerator,
    create_documents_df,
    split_words,
)


def brute_force_substring_dedup(rows, window_size):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for _, words in tokenized_docs
    ]
    counts = Counter(passage for doc_windows in windows for passage in doc_windows)
    for (doc_id, words), doc_windows in zip(tokenized_docs, windows):
        removed_positions = {
            i + n
            for i, passage in enumerate(doc_windows)
            if counts[passage] > 1
            for n in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=25), st.booleans()),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_return_longest_repeated_match_lengths(rows):
    texts, duplicate_flags = zip(*rows)
    counts = Counter()
    for text, is_duplicated in rows:
        counts.update(
            [text[start:end] for end in range(len(text) + 1) for start in range(end)]
            * (1 + is_duplicated)
        )
    expected = [
        sum(counts[text[start:end]] > 1 for end in range(start + 1, len(text) + 1))
        for text in texts
        for start in range(len(text))
    ]
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1]
    lengths = np.array(list(map(len, texts)))
    index = FmIndex(symbols, lengths, np.array(duplicate_flags))
    assert (
        index.matching_statistics(symbols, lengths, occurrences=2).tolist() == expected
    )


def test_wavelet_tree_rank_is_exact_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    sequence = np.unique(rng.zipf(1.5, 50_000) * 7919 % 10_007, return_inverse=True)[1]
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 200)
    positions = rng.integers(0, 50_001, 200)
    assert tree.rank(symbols, positions).tolist() == [
        (sequence[:p] == s).sum() for s, p in zip(symbols, positions)
    ]
    probabilities = np.bincount(sequence) / len(sequence)
    assert tree.bits.nbytes * 8 / len(sequence) < 1.5 * (
        2 - (probabilities * np.log2(probabilities)).sum()
    )


@pytest.mark.parametrize(("window", "crowded"), [(35, False), (35, True), (3, False)])
def test_substring_deduplication_matches_brute_force(
    spark, monkeypatch, window, crowded
):
    if crowded:
        monkeypatch.setattr(substrings, "WORDS_PER_ANCHOR", 150)
        monkeypatch.setattr(substrings, "WORDS_PER_SHARD", 2000)
        monkeypatch.setattr("newstide.operators.joins.BROADCAST_BYTES", -1)
    prose = ProseGenerator(5)
    passages = [prose.text(n) for n in (12, 34, 35, 36, 80)]
    duplicated_text = prose.text(50)
    texts = [
        *(
            f"{prose.text(n % 40)} a{n} {passages[n % 5]}\nb{n} {prose.text(n % 23)}"
            for n in range(100)
        ),
        f"{prose.text(20_000)} {passages[4]} {prose.text(9)} {passages[2]} {prose.text(20_000)}",
        *(
            prose.text(40).join(("", " between ", "")),
            "echo " * 36,
            "solo " * 35,
            passages[4].upper(),
            duplicated_text,
        ),
        *(
            " ".join((prose.words(period) * 40)[: 34 + period + extra])
            for period in range(2, 40)
            for extra in (0, 1)
        ),
        *BLANK_TEXTS * 2,
    ]
    rows = [
        *enumerate(texts),
        (None, duplicated_text),
        (1, prose.text(60)),
        *[(500, prose.text(45))] * 2,
    ]
    result_rows = remove_repeated_passages(
        create_documents_df(spark, rows), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    ]
    assert_rows_equal(actual, brute_force_substring_dedup(rows, window))


def test_preserves_whitespace_and_other_columns(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a\n\nb x y z c\td"), (2, "e x y  z"), (3, " as  it is "), (4, None)],
    )
    result_df = remove_repeated_passages(
        docs_df.withColumn("n_words", docs_df.text), window=3
    )
    assert result_df.columns == [*docs_df.columns, "n_words", "n_removed", "removed"]
    assert sorted(result_df.collect()) == [
        (1, "a\n\nb c\td", *CONFLICTING_COLUMNS, 7, 3, [(2, 5)]),
        (2, "e", *CONFLICTING_COLUMNS, 4, 3, [(1, 4)]),
        (3, " as  it is ", *CONFLICTING_COLUMNS, 3, 0, []),
        (4, None, *CONFLICTING_COLUMNS, 0, 0, []),
    ]


@pytest.mark.parametrize("texts", [[], BLANK_TEXTS])
def test_empty_table_and_blank_texts(spark, texts):
    result_df = remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        result_df.select("text", "n_words", "n_removed"),
        [(text, 0, 0) for text in texts],
    )
