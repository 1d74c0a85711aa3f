from random import Random

import pytest

from newstide.llm import components, near_duplicates
from newstide.llm.bottom_k import SimilarityConfig
from newstide.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from newstide.llm.workspace import Workspace
from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.brute_force import (
    brute_force_duplicate_groups,
    find_connected_components,
)
from tests.llm.corpora import (
    BLANK_TEXTS,
    CONFLICTING_COLUMNS,
    ProseGenerator,
    create_documents_df,
)


def generate_near_duplicate_texts():
    """Generate copies above and below the similarity threshold, a chain of edits, boilerplate and edge cases."""
    prose = ProseGenerator(1)
    original = prose.text(300)
    boilerplate = prose.text(120)
    long_text = prose.text(30_000)
    edit_chain = [prose.text(200)]
    while len(edit_chain) < 40:
        edit_chain.append(prose.edited(edit_chain[-1], 2))
    texts = [
        *(prose.edited(original, n % 9) for n in range(150)),
        *(f"{boilerplate} {prose.text(n)}" for n in range(3, 70)),
        *edit_chain,
        *(prose.text(n) for n in range(1, 40)),
        *(long_text, prose.edited(long_text, 300), prose.edited(long_text, 900)),
        *(
            "One two",
            "one\tTWO ",
            "one two three",
            "É a",
            "é a",
            "a " * 9,
            "a " * 5,
            "a " * 4,
        ),
        *BLANK_TEXTS * 2,
    ]
    prose.chance.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force(spark):
    rows = generate_near_duplicate_texts()
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, rows)),
        brute_force_duplicate_groups(rows, 80),
    )


def test_preserves_edges_when_groups_span_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODES_PER_BLOCK", 7)
    monkeypatch.setattr("newstide.operators.joins.BROADCAST_BYTES", -1)
    rows = generate_near_duplicate_texts()
    assert_rows_equal(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), SimilarityConfig(0.85)
        ),
        brute_force_duplicate_groups(rows, 85),
    )


def test_inclusive_threshold_and_grouping_of_null_and_duplicate_ids(spark):
    words = ProseGenerator(2).words(104)
    other_words = ProseGenerator(3).words(104)
    rows = [
        *(
            (1, " ".join(words)),
            (2, " ".join(words[:89])),
            (3, " ".join(other_words)),
            (4, " ".join(other_words[:88])),
        ),
        *((5, "twice"), (5, "twice"), (None, "twice"), (None, "alone"), (5, "same id")),
    ]
    assert_rows_equal(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), SimilarityConfig(0.85)
        ),
        [
            *(
                (1, 100, 1, True),
                (2, 85, 1, False),
                (3, 100, 3, True),
                (4, 84, 4, True),
            ),
            *(
                (5, 1, 5, True),
                (5, 1, 5, True),
                (None, 1, 5, False),
                (None, 1, None, True),
                (5, 1, 5, True),
            ),
        ],
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = create_documents_df(
        spark, [(7, "a b"), (7, "a b"), (8, "A  B"), (9, None), (10, None), (11, "c")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [(7, "a b"), (9, None), (10, None), (11, "c")]
        ],
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_finds_connected_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    nodes = Random(4).sample(range(1000), 70)
    edges = [*zip(nodes[:24], nodes[1:25]), *((nodes[30], leaf) for leaf in nodes[31:])]
    with Workspace(spark, "test") as workspace:
        edges_df = workspace.store(
            create_df(spark, "node long, hub long", edges).repartition(4)
        )
        components_df = components.connected_components(edges_df, workspace)
        assert_rows_equal(
            components_df,
            [
                edge
                for edge in find_connected_components(nodes, edges).items()
                if edge[0] != edge[1]
            ],
        )


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.1, sketch_size=16)
