"""Predefined queries, each applying one corpus operator to a full table with production parameters."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from newstide.llm.bottom_k import SimilarityConfig
from newstide.llm.decontamination import contamination_report
from newstide.llm.katz import fit_and_score
from newstide.llm.licenses import find_licenses
from newstide.llm.near_duplicates import find_near_duplicate_groups
from newstide.llm.neighbours import build_multi_index
from newstide.llm.pieces import SentencePieceTokenizer
from newstide.llm.quality import QualityModel, fit_quality
from newstide.llm.substrings import remove_repeated_passages
from newstide.llm.tables import (
    in_fold,
    is_held_out,
    read_corpus_table,
    select_training_texts,
)
from newstide.llm.toxicity import ToxicityModel, fit_toxicity
from newstide.llm.url_filter import ALLOW, BLOCK, build_url_filter

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
TOKENIZER_MODEL = "piece_bpe_32k.model"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at a 0.85 similarity threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(threshold=0.85),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _with_predictions(
        docs, fit_toxicity(select_training_texts(docs, labels, "toxic")), MIN_TOXICITY
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _with_predictions(
        docs, fit_quality(select_training_texts(docs, labels, "quality")), MIN_QUALITY
    )


def _with_predictions(
    docs: DataFrame, model: QualityModel | ToxicityModel, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, along with the matching notices."""
    findings = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", find_licenses("text").alias("findings")
    )
    licenses = array_sort(array_distinct("findings.license"))
    return findings.select(
        "doc_id",
        size("findings").alias("n_findings"),
        licenses.alias("licenses"),
        "findings",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["host", "path", "verdict"])
    )
    verdicts = build_url_filter(rules).judge(
        read_corpus_table(spark, data_dir, "pages")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules (host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC, length(r.host) DESC) = 1
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz bigram model trained on six of seven folds."""
    texts = read_corpus_table(spark, data_dir, "documents")
    docs = texts.select("doc_id", in_fold(2, 7).alias("held_out"), "text")
    model, scores = fit_and_score(
        docs, learns=~col("held_out"), carried=["doc_id", "held_out"]
    )
    scores = scores.withColumn("train_tokens", lit(model.n_tokens).cast("long"))
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_multi_index(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a repeated 35-word window, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeats AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row_no) GROUP BY row_no, doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 11 of 13 consecutive words with a benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = SentencePieceTokenizer(TOKENIZER_MODEL).encode(
        docs, as_bytes=True, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        expr("length(ids) DIV 4 AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
