"""Helpers for reading and splitting the corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from newstide.operators.joins import fits_broadcast
from newstide.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is ``fold`` modulo ``n_folds``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from classifier training."""
    return in_fold(0, 5)


def select_training_texts(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return the ``text`` and ``label`` of the labelled documents outside the holdout set.

    Labels are deduplicated per document, and documents with conflicting labels are dropped.
    """
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )
    doc_labels = train_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    doc_labels = doc_labels.filter("label = highest").drop("highest")
    joined = docs.select("doc_id", "text").join(
        broadcast(doc_labels) if fits_broadcast(train_labels) else doc_labels, "doc_id"
    )
    return joined.select("text", "label")
