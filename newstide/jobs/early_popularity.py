"""Compute first-hour and first-day mean popularity from raw feedback files."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from newstide.jobs.layouts import HORIZONS, write_means
from newstide.operators.series import early_means
from newstide.schemas import PLATFORMS, SLICES_PER_DAY, SLICES_PER_HOUR
from newstide.session import checkpoint
from newstide.sources import feedback_files
from newstide.sources.csv_files import write_csv
from newstide.sources.stored import VersionedOutput

log = logging.getLogger(__name__)


def narrow_files(lines_df: DataFrame, hour_slices: int, day_slices: int) -> DataFrame:
    """Return one row per file and horizon where the file has fewer slices than the horizon requires."""
    required_slices = map_from_arrays(
        lit(list(HORIZONS)), lit([hour_slices, day_slices])
    )
    files_df = feedback_files.get_file_metadata(lines_df)
    checks_df = files_df.select(
        "file_path", "n_slices", explode(required_slices).alias("horizon", "needed")
    )
    return checks_df.filter(col("n_slices") < col("needed"))


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    platforms: Collection[str] = PLATFORMS,
    topics: Collection[str] | None = None,
    hour_slices: int = SLICES_PER_HOUR,
    day_slices: int = SLICES_PER_DAY,
    values_only: bool = False,
) -> DataFrame:
    """Publish ``means`` and the ``narrow_files`` report, and return the means for each valid line."""
    compute_means = partial(early_means, hour_slices=hour_slices, day_slices=day_slices)
    lines_df = feedback_files.scan_lines(
        spark, input_dir, platforms, topics, compute_means
    )
    means_df = feedback_files.select_accepted(
        feedback_files.validate_lines(lines_df, platforms)
    ).drop("file_path", "line_id")
    missing_slices_df = checkpoint(narrow_files(lines_df, hour_slices, day_slices))

    def write_outputs(path: str) -> None:
        write_means(means_df, f"{path}/means", values_only)
        write_csv(missing_slices_df, f"{path}/narrow_files")

    published_path = VersionedOutput(spark, output_dir).publish(write_outputs)
    if means_df.isEmpty():
        log.warning(
            "No usable line for the requested platforms and topics in %s", input_dir
        )
    if not missing_slices_df.isEmpty():
        log.warning(
            "Some files have too few slices for a mean; see %s/narrow_files",
            published_path,
        )
    return means_df
