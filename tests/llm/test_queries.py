"""Tests for the predefined queries, run against the sample tables."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from newstide.llm import queries
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.brute_force import (
    find_exact_neighbours,
    brute_force_duplicate_groups,
    compute_recall,
)
from tests.llm.corpora import TOKENIZER_MODEL_PATH, split_words


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def hash_bucket(doc_id, n_buckets):
    return zlib.crc32(str(doc_id).encode()) % n_buckets


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "statement", "name"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL, "pages"),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, "documents"),
    ],
    ids=["url_verdicts", "repeated_passages"],
)
def test_matches_reference_sql(spark, sample_dir, query, statement, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        result_df = query(spark, sample_dir)
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_near_duplicates(spark, sample_dir, texts):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir),
        brute_force_duplicate_groups(texts, 85),
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(spark, data_root, query, label):
    labels = dict(table(data_root / "sf0.1", "labels", "doc_id", label))
    scored_rows = query(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (hash_bucket(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in scored_rows
    )
    for true_label in (0, 1):
        is_correct = [
            row.predicted == true_label
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == true_label
        ]
        assert np.mean(is_correct) > 0.9


def test_license_findings(spark, sample_dir, texts):
    notices = [
        "MIT License",
        "Apache License",
        "General Public License",
        "CC BY",
        "All rights reserved",
    ]
    expected = [
        (doc_id, sum(text.count(notice) for notice in notices))
        for doc_id, text in texts
    ]
    assert_rows_equal(
        queries.license_findings(spark, sample_dir).select("doc_id", "n_findings"),
        expected,
    )


def test_language_model_scores(spark, sample_dir, texts):
    tokens_by_doc = {
        doc_id: [*split_words(text, lower=True), None] for doc_id, text in texts
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc
        if hash_bucket(doc_id, 7) != 2
        for token in tokens_by_doc[doc_id]
    )
    n_tokens, vocab_size = counts.total(), len(counts)
    expected = [
        (
            doc_id,
            hash_bucket(doc_id, 7) == 2,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            n_tokens,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (n_tokens + vocab_size + 1))
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens_by_doc.items()
    ]
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_rows_equal(scores_df.drop("score"), expected)
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_nearest_neighbours(spark, data_root):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                table(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
            )
        ]
    )
    expected = list(find_exact_neighbours(matrix, range(0, len(matrix), 50)))
    actual = collect_rows(queries.nearest_neighbours(spark, str(data_root / "sf0.1")))
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9


def test_benchmark_contamination(spark, sample_dir, texts):
    items = [text for (text,) in table(sample_dir, "benchmark", "text")]
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_tokenizer_round_trip(spark, sample_dir, texts):
    reference = SentencePieceProcessor(model_file=str(TOKENIZER_MODEL_PATH))
    expected = []
    for doc_id, text in texts:
        ids = reference.encode(text, add_bos=True, add_eos=True)
        payloads = [np.array(ids, "<u4").tobytes(), reference.decode(ids).encode()]
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(queries.piece_round_trip(spark, sample_dir), expected)
