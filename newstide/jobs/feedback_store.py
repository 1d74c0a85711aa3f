"""Persistent feedback table with upserts from newly arrived files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, concat, lit

from newstide.operators.joins import join_summary
from newstide.operators.merging import make_keep_last_merge
from newstide.operators.series import pack_slices
from newstide.schemas import SLICE_COUNT
from newstide.sources import feedback_files
from newstide.sources.stored import MergedTable, StoredTable

PARTITION_COLUMNS = ["platform", "topic"]
KEY = [*PARTITION_COLUMNS, "id_link"]


class FeedbackStore:
    """Merge-on-read table of packed series, partitioned by platform and topic.

    The initial load is never rewritten. Upserts are stored separately and override its rows at read
    time, so the cost of a merge depends only on the size of its input.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "platform string, topic string, id_link bigint, slices array<bigint>"
        self.loaded = StoredTable(
            spark, f"{base_dir}/loaded", schema, partition_by=PARTITION_COLUMNS
        )
        self.merged = MergedTable(
            spark,
            f"{base_dir}/merged",
            f"{schema}, merge_no bigint",
            make_keep_last_merge(KEY, ["merge_no"]),
            partition_by=PARTITION_COLUMNS,
            sort_by=["id_link"],
        )

    def initialize(self, feedback_df: DataFrame) -> None:
        """Load wide-format feedback rows, unless the table already exists."""
        if not self.loaded.exists():
            self.loaded.replace(pack_slices(feedback_df))

    def read(self) -> DataFrame:
        """Return all series with their ``origin``: ``kept`` (from the initial load), ``updated`` or ``inserted``."""
        # Partition paths don't distinguish empty strings from nulls, and these two columns are never null.
        base_df, upserts_df = (
            table.read().fillna("", PARTITION_COLUMNS)
            for table in (self.loaded, self.merged)
        )
        unchanged_df = join_summary(
            base_df, upserts_df.select(KEY), KEY, "left_anti"
        ).withColumn("origin", lit("kept"))
        base_keys_df = (
            base_df.select(KEY).distinct().withColumn("origin", lit("updated"))
        )
        return unchanged_df.unionByName(
            upserts_df.drop("merge_no")
            .join(base_keys_df, KEY, "left")
            .fillna("inserted", "origin")
        )

    def merge_files(self, input_dir: str) -> None:
        """Upsert the feedback files under ``input_dir``. Ties on slice count go to the last file in path order."""
        lines_df = feedback_files.validate_lines(
            feedback_files.scan_lines(self.loaded.spark, input_dir)
        )
        self.merge(
            feedback_files.select_accepted(lines_df), order=["file_path", "line_id"]
        )

    def merge(self, lines_df: DataFrame, order: Sequence[str] = ("line_id",)) -> None:
        """Upsert valid lines, replacing all stored rows with the same platform, topic and item id.

        Lines are deduplicated by key, keeping the one with the most slices, then the last by ``order``.
        The merge is idempotent.
        """
        deduplicated_df = make_keep_last_merge(KEY, ["n_slices", *order])(lines_df)
        padding = array_repeat(lit(None).cast("long"), SLICE_COUNT)
        resized_slices = F.slice(concat("slices", padding), 1, SLICE_COUNT).alias(
            "slices"
        )
        self.merged.append(
            deduplicated_df.select(
                *KEY, resized_slices, lit(self.merged.state().version).alias("merge_no")
            )
        )
