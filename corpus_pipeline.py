"""Preprocess raw documents into token ids for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark``
tables. All stages except the last preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    when,
)

from newstide.llm.decontamination import drop_contaminated
from newstide.llm.near_duplicates import drop_near_duplicates
from newstide.llm.pieces import SentencePieceTokenizer
from newstide.llm.quality import fit_quality
from newstide.llm.queries import MIN_QUALITY, TOKENIZER_MODEL
from newstide.llm.substrings import remove_repeated_passages
from newstide.llm.tables import read_corpus_table, select_training_texts
from newstide.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    model = fit_quality(
        select_training_texts(
            docs, read_corpus_table(spark, sf_dir, "labels"), "quality"
        )
    )
    return docs.filter(model.score("text") >= MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Identical rows are deduplicated too."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified texts. Other documents, including blank ones, are unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    # Use a generator instead of a filter: predicate pushdown would evaluate the passage removal twice per text.
    output_rows = when(col("n_removed") == 0, array("original")).when(
        col("text") != "", array(updated_row)
    )
    return deduped_df.select(inline(output_rows))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and blank texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and round-trip check. Null text is treated as empty."""
    texts_df = docs.select(
        "doc_id", sha2(coalesce("text", lit("")), 256).alias("digest"), "text"
    )
    encoded_df = SentencePieceTokenizer(TOKENIZER_MODEL).encode(
        texts_df, carried=["doc_id", "digest"], with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (sha2("decoded", 256) == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
