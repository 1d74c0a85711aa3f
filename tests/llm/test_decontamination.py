from itertools import combinations

import pytest
import regex

from newstide.llm import decontamination
from newstide.llm.decontamination import (
    SpacedSeedFamily,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from tests.comparison import assert_rows_equal, get_query_plan
from tests.frames import create_df
from tests.llm.corpora import (
    BLANK_TEXTS,
    CONFLICTING_COLUMNS,
    ProseGenerator,
    create_documents_df,
)

BENCHMARK_TEXT = (
    "one two three four five six seven eight nine ten eleven twelve thirteen"
)


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def brute_force_contamination(docs, items):
    """Find overlaps by comparing every benchmark item with every document at every offset."""
    overlaps = set()
    for doc_id, text in docs:
        for item_id, item_text in items:
            doc_words, item_words = (
                regex.findall(r"[\p{L}\p{M}\p{N}]+", (value or "").lower())
                for value in (text, item_text)
            )
            min_matches = max(8, min(11, len(item_words)))
            for offset in range(-len(item_words), len(doc_words)):
                matches = [
                    pos
                    for pos, word in enumerate(item_words, offset)
                    if 0 <= pos < len(doc_words) and doc_words[pos] == word
                ]
                window_starts = [
                    i
                    for i in range(len(matches) - min_matches + 1)
                    if matches[i + min_matches - 1] - matches[i] < 13
                ]
                if window_starts:
                    span_matches = matches[
                        window_starts[0] : window_starts[-1] + min_matches
                    ]
                    overlaps.add(
                        (
                            doc_id,
                            item_id,
                            span_matches[0],
                            span_matches[-1] + 1,
                            len(span_matches),
                        )
                    )
    return overlaps


def test_overlaps_match_brute_force(spark, either_size, monkeypatch):
    monkeypatch.setattr(decontamination, "SIEVE_SLOTS", 16)
    prose = ProseGenerator(7)
    passages = [prose.text(n) for n in (7, 8, 10, 11, 13, 20, 45)] + ["ha " * 15]
    items = [
        *enumerate([*passages, *BLANK_TEXTS]),
        (6, passages[6]),
        (None, passages[5]),
    ]
    texts = [
        *(
            f"{prose.text(n % 5)} {prose.edited(passages[n % 8], n % 7)} {prose.text(n % 3)}"
            for n in range(170)
        ),
        f"{prose.text(5000)} {passages[6].upper().replace(' ', ',\n')}",
        " ".join(passages[6].split()[10:21]),
        *BLANK_TEXTS,
    ]
    docs = [*enumerate(texts), (None, passages[4]), (None, passages[4])]
    assert_rows_equal(
        find_benchmark_overlaps(
            create_documents_df(spark, docs), create_benchmark_df(spark, items)
        ),
        brute_force_contamination(docs, items),
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [
        positions for n in (2, 3) for positions in combinations(range(13), n)
    ]
    texts = [
        " ".join(
            "other" if i in positions else w
            for i, w in enumerate(BENCHMARK_TEXT.split())
        )
        for positions in substitutions
    ]
    report_df = contamination_report(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
    )
    assert_rows_equal(
        report_df,
        [
            (n, True, 1, 11) if len(p) == 2 else (n, False, 0, 0)
            for n, p in enumerate(substitutions)
        ],
    )


def test_preserves_clean_rows_and_uses_no_python_udfs(spark):
    docs_df = create_documents_df(
        spark, [(1, BENCHMARK_TEXT), (1, "clean"), (2, None), (2, None)]
    )
    benchmark_df = create_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df),
        [(1, "clean", *CONFLICTING_COLUMNS), *[(2, None, *CONFLICTING_COLUMNS)] * 2],
    )
    assert not regex.search(
        "Python|Pandas|Arrow",
        get_query_plan(find_benchmark_overlaps(docs_df, benchmark_df)),
    )


def test_empty_tables(spark):
    assert (
        contamination_report(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
        ).count()
        == 0
    )
    assert_rows_equal(
        contamination_report(
            create_documents_df(spark, [(1, BENCHMARK_TEXT)]),
            create_benchmark_df(spark, []),
        ),
        [(1, False, 0, 0)],
    )


def test_rejects_seed_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        SpacedSeedFamily(masks=("#######",))
