import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from newstide.llm import katz
from newstide.llm.katz import fit_and_score, fit_katz, good_turing_discounts
from tests.comparison import assert_rows_equal
from tests.llm.corpora import BLANK_TEXTS, create_documents_df, split_words

START, END = 0, 1


class ReferenceKatzModel:
    """Reference implementation of the Katz backoff recursion, using in-memory n-gram counts."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.tokens(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.n_with_count = Counter(
            (len(c), count)
            for c, word_counts in self.after.items()
            for count in word_counts.values()
        )
        self.weights = cache(self._weights)

    def tokens(self, text):
        padded = [*[START] * (self.order - 1), *split_words(text, lower=True), END]
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def discounted(self, context, count):
        n = {r: self.n_with_count[len(context), r] for r in range(1, 7)}
        if count > 5 or n[1] in (0, 6 * n[6]):
            return count
        cutoff_correction = 6 * n[6] / n[1]
        discount = (
            (count + 1) * n[count + 1] / (count * n[count]) - cutoff_correction
        ) / (1 - cutoff_correction)
        return count * discount if 0 < discount < 1 else count

    def _weights(self, context):
        word_counts = self.after[context]
        discounted_total = sum(
            self.discounted(context, count) for count in word_counts.values()
        )
        total = word_counts.total() + (discounted_total == word_counts.total())
        return total, (1 - discounted_total / total) / (
            1 - sum(self.lower(context, word) for word in word_counts)
        )

    def lower(self, context, word):
        return (
            self.probability(context[1:], word)
            if context
            else float(word not in self.after[()])
        )

    def probability(self, context, word):
        if context not in self.after:
            return self.lower(context, word)
        (total, backoff), count = self.weights(context), self.after[context][word]
        return (
            self.discounted(context, count) / total
            if count
            else backoff * self.lower(context, word)
        )

    def row(self, doc_id, text):
        tokens = self.tokens(text)
        unigrams = self.after[()]
        add_one_total = unigrams.total() + len(unigrams) + 1
        return (
            doc_id,
            len(tokens),
            sum(word in unigrams for _, word in tokens),
            sum(math.log10((unigrams[word] + 1) / add_one_total) for _, word in tokens),
            sum(math.log10(self.probability(*token)) for token in tokens),
        )


def generate_zipf_texts(seed, lengths):
    rng = np.random.default_rng(seed)
    return [" ".join(f"W{word}" for word in rng.zipf(1.4, n)) for n in lengths]


TRAINING_TEXTS = [
    *generate_zipf_texts(1, [*range(1, 80), 20_000]),
    *BLANK_TEXTS,
    *["always these"] * 7,
]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 5000)
    rows = [
        *enumerate(
            [*TRAINING_TEXTS, *generate_zipf_texts(2, range(30)), "always Ünseen"]
        ),
        (None, "w1"),
        (None, "w1"),
    ]
    model = fit_katz(create_documents_df(spark, enumerate(TRAINING_TEXTS)), order)
    reference = ReferenceKatzModel(TRAINING_TEXTS, order)
    assert (model.n_tokens, model.n_distinct) == (
        reference.after[()].total(),
        len(reference.after[()]),
    )
    assert_rows_equal(
        model.score(create_documents_df(spark, rows)),
        [reference.row(*row) for row in rows],
    )


def test_held_out_rows_do_not_leak_into_model(spark):
    rows = [
        *enumerate([*TRAINING_TEXTS, *generate_zipf_texts(2, range(30))]),
        (None, "w1 unseen"),
    ]
    docs_df = create_documents_df(spark, rows)
    reference = ReferenceKatzModel(TRAINING_TEXTS, 2)
    model, scores_df = fit_and_score(
        docs_df, learns=docs_df.doc_id < len(TRAINING_TEXTS)
    )
    assert_rows_equal(scores_df, [reference.row(*row) for row in rows])
    assert_rows_equal(model.score(docs_df), [reference.row(*row) for row in rows])


def test_reference_probabilities_sum_to_one_for_seen_and_unseen_contexts():
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    for context in [
        (START, START),
        ("w1", "w1"),
        ("w9", "w2"),
        (START, "always"),
        ("new", "w1"),
        ("new", "new"),
    ]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.after[()], "the unknown word"]
        )
        assert total == pytest.approx(1, abs=1e-9)


def test_total_discounted_mass_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 45}
    discounts = good_turing_discounts(count_of_counts, reliable=5)
    assert sum(
        n * count * (1 - discounts[count]) for count, n in count_of_counts.items()
    ) == pytest.approx(1000)


def test_empty_tables_and_passthrough_columns(spark):
    model = fit_katz(create_documents_df(spark, []))
    scores_df = model.score(
        create_documents_df(spark, [(1, "a b"), (2, None)]),
        carried=["doc_id", "block", "score"],
    )
    assert_rows_equal(
        scores_df, [(1, "block", 3, 0, 0.0, 0.0), (2, "block", 1, 0, 0.0, 0.0)]
    )
    assert model.score(create_documents_df(spark, [])).count() == 0
