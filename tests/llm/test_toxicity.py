"""Tests for the toxicity classifier. All insults, obfuscated variants and surrounding texts are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from newstide.llm.string_kernel import SubsequenceKernel
from newstide.llm.toxicity import fit_toxicity
from tests.frames import evaluate_expression, create_df
from tests.llm.corpora import BLANK_TEXTS, ProseGenerator

INSULTS = ["nitwit", "buffoon", "dimwit", "numbskull", "blockhead"]


def generate_toxic_text(prose, insult, n_sentences):
    words = prose.sentences(n_sentences).split()
    words.insert(prose.chance.randrange(len(words)), insult)
    return " ".join(words)


def generate_labelled_texts(seed, n_texts, n_sentences):
    prose = ProseGenerator(seed)
    return [
        (
            (prose.sentences(n_sentences), 0)
            if i % 4
            else (generate_toxic_text(prose, INSULTS[i % 5], n_sentences), 1)
        )
        for i in range(n_texts)
    ]


def fit_toxicity_model(spark, rows, **options):
    return fit_toxicity(
        create_df(spark, "text string, label int", rows).withColumn("draw", lit(1)),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        spark,
        [*generate_labelled_texts(1, 800, 12), (None, 1), ("", 1), ("no label", None)],
        max_rows=700,
    )


def test_kernel_matches_brute_force_subsequence_sum():
    def compute_features(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            if (gap := positions[2] - positions[0] - 2) <= 3:
                weights[tuple(f" {word} "[i] for i in positions)] += 0.7**gap
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    words = ["", "a", "ab", "nitwit", "nitxwit", "banana", "bandana", "größe", "中文字"]
    expected = [
        [
            sum(
                v * compute_features(b).get(key, 0)
                for key, v in compute_features(a).items()
            )
            ** 2
            for b in words
        ]
        for a in words
    ]
    actual = SubsequenceKernel(decay=0.7, max_gap=3, degree=2).matrix(
        pa.array(words), pa.array(words)
    )
    assert actual == pytest.approx(np.array(expected), abs=1e-6)


def test_classifies_unseen_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts(2, 300, 25))
    assert (
        np.mean(
            (np.array(evaluate_expression(spark, model.score("value"), texts)) >= 0.5)
            == labels
        )
        >= 0.98
    )


def test_generalises_from_single_sentence_training_samples(spark):
    texts, labels = zip(*generate_labelled_texts(3, 200, 5))
    scores = fit_toxicity_model(
        spark, generate_labelled_texts(4, 600, 1)
    ).probabilities(pa.array(texts))
    assert np.mean((scores >= 0.5) == labels) >= 0.98


@pytest.mark.parametrize(
    "disguise",
    ["NITWIT", "n i t w i t", "b.u.f.f.o.o.n", "numbskulll", "blockxhead", "diimwit"],
)
def test_detects_obfuscated_insults(model, disguise):
    assert (
        model.probabilities(
            pa.array([generate_toxic_text(ProseGenerator(5), disguise, 6)])
        )
        >= 0.5
    )


def test_scores_edge_case_texts(spark, model):
    long_prose = ProseGenerator(6).sentences(10_000)
    texts = [
        *BLANK_TEXTS,
        long_prose,
        "x" * 100_000,
        "1 2 3 !",
        "bake " * 5000,
        f"{long_prose} buffoon",
    ]
    scores = evaluate_expression(spark, model.score("value"), texts)
    assert scores[:3] == [0, 0, 0] and max(scores[3:-1]) < 0.5 <= scores[-1]
    assert evaluate_expression(spark, model.score("value"), []) == []


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("kind words", 0)] * 2,
        [("same", 0), ("same", 1), ("other", 0)],
        [("1", 0), ("2. 3", 1)],
    ],
)
def test_predicts_non_toxic_for_uninformative_training_data(spark, rows):
    [score] = evaluate_expression(
        spark, fit_toxicity_model(spark, rows).score("value"), ["a plain text"]
    )
    assert 0 < score < 0.5
