import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from newstide.llm.quality import FEATURE_NAMES, extract_quality_features, fit_quality
from tests.frames import evaluate_expression, create_df
from tests.llm.corpora import BLANK_TEXTS, ProseGenerator, generate_quality_samples


def fit_quality_model(spark, rows, **options):
    return fit_quality(
        create_df(spark, "text string, label int", rows).withColumn("total", lit(1)),
        **options
    )


def test_features_match_hand_computed_values():
    [row] = extract_quality_features(
        pa.array(["padding", "Go go go go go, on 4 go go go\n#hash"])[1:]
    )
    actual = dict(zip(FEATURE_NAMES, [*np.expm1(row[:2]), *np.sin(row[2:]) ** 2]))
    char_level_counts = {
        "capitals": 1,
        "digits": 1,
        "prose_marks": 1,
        "symbols": 1,
        "line_breaks": 1,
    }
    word_level_counts = {
        "word_length": 25,
        "short_words": 10,
        "doubled_words": 5,
        "top_word": 5,
        "worn_trigrams": 1,
    }
    expected = {"words": 11} | {name: n / 35 for name, n in char_level_counts.items()}
    expected |= {name: n / 11 for name, n in word_level_counts.items()}
    assert actual == pytest.approx(expected)


def test_scores_match_regularised_gaussian_posteriors_and_classify_unseen_texts(spark):
    training_rows, (texts, labels) = generate_quality_samples(1, 300), zip(
        *generate_quality_samples(2, 200)
    )
    model = fit_quality_model(
        spark,
        [*training_rows, (None, 1), ("no label", None), ("odd label", 7)],
        pooling=0.2,
        shrinkage=0.3,
    )
    scores = np.array(evaluate_expression(spark, model.score("value"), texts))
    assert np.mean((scores >= 0.5) == labels) >= 0.98

    class_features = [
        extract_quality_features(
            pa.array([text for text, label in training_rows if label == c])
        )
        for c in (0, 1)
    ]
    class_covariances = [np.cov(features.T, bias=True) for features in class_features]
    log_joint = []
    for features, covariance in zip(class_features, class_covariances):
        pooled_cov = 0.8 * covariance + 0.1 * sum(class_covariances)
        shrunk_cov = 0.7 * pooled_cov + np.diag(0.3 * np.diag(pooled_cov) + 1e-4)
        centred = extract_quality_features(pa.array(texts)) - features.mean(axis=0)
        squared_distances = (centred * np.linalg.solve(shrunk_cov, centred.T).T).sum(
            axis=1
        )
        log_joint.append(
            np.log(len(features) + 1)
            - (squared_distances + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    assert np.log(scores) == pytest.approx(
        log_joint[1] - np.logaddexp(*log_joint), abs=1e-6
    )


def test_scores_edge_case_texts(spark):
    score_col = fit_quality_model(spark, generate_quality_samples(1, 300)).score(
        "value"
    )
    long_prose = ProseGenerator(3).sentences(5000)
    texts = [*BLANK_TEXTS, long_prose, long_prose, long_prose + " BUY!!" * 10**5]
    *blank_scores, clean_score, duplicate_score, spam_score = evaluate_expression(
        spark, score_col, texts
    )
    assert blank_scores == [
        0,
        0,
        0,
    ] and spam_score < 0.5 < clean_score == pytest.approx(duplicate_score)
    assert evaluate_expression(spark, score_col, []) == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], 1 / 2), ([("a", 1)] * 2, 3 / 4), ([("a", 0), ("a", 1)], 1 / 2)],
)
def test_score_equals_prior_for_uninformative_training_data(spark, rows, expected):
    assert evaluate_expression(
        spark, fit_quality_model(spark, rows).score("value"), ["some text"]
    ) == [pytest.approx(expected)]
