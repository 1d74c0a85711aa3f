"""Gap filling and correction of popularity series, so that an outage isn't mistaken for zero popularity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from newstide.operators.series import SERIES_KEY, merge_duplicate_series, pack_slices
from newstide.schemas import NOT_OBSERVED, SLICE_COUNT

NEVER_OBSERVED = "never_observed"


def repair_series(feedback: DataFrame) -> DataFrame:
    """Return one complete, non-decreasing series per item and platform, with ``n_raised`` and ``n_filled``.

    Observed slices are raised to the running maximum. Gaps are linearly interpolated, starting from
    level 0 at publication, and the last observed level is forward-filled. A series with no observed
    slices can't be repaired and is returned with a ``reason`` and null ``slices``.
    """
    repair_udf = arrow_udf(
        _repair_slices, "slices array<double>, n_raised int, n_filled int"
    )
    repaired = pack_slices(merge_duplicate_series(feedback)).select(
        *SERIES_KEY, repair_udf("slices").alias("repaired")
    )
    was_observed = col("n_filled") < SLICE_COUNT
    return repaired.select(*SERIES_KEY, "repaired.*").withColumns(
        {
            "slices": when(was_observed, col("slices")),
            "reason": when(~was_observed, NEVER_OBSERVED),
        }
    )


def _repair_slices(slices: pa.Array) -> pa.Array:
    # Spark has no running maximum for arrays, and emulating one would take quadratic time per series.
    levels = (
        slices.flatten().fill_null(NOT_OBSERVED).to_numpy().reshape(-1, SLICE_COUNT)
    )
    levels = np.pad(levels, ((0, 0), (1, 0)))
    is_observed = levels >= 0
    running_max = np.maximum.accumulate(levels, axis=1)

    slice_no = np.arange(SLICE_COUNT + 1)
    sentinel = SLICE_COUNT + 1
    prev_idx = np.maximum.accumulate(np.where(is_observed, slice_no, 0), axis=1)
    next_idx = np.minimum.accumulate(
        np.where(is_observed, slice_no, sentinel)[:, ::-1], axis=1
    )[:, ::-1]
    next_idx = np.where(next_idx == sentinel, prev_idx, next_idx)
    slope = (
        np.take_along_axis(running_max, next_idx, axis=1) - running_max
    ) / np.maximum(next_idx - prev_idx, 1)
    repaired = (running_max + slope * (slice_no - prev_idx))[:, 1:]

    columns = {
        "slices": pa.FixedSizeListArray.from_arrays(repaired.ravel(), SLICE_COUNT).cast(
            pa.list_(pa.float64())
        ),
        "n_raised": pa.array(
            (is_observed & (running_max > levels)).sum(axis=1), pa.int32()
        ),
        "n_filled": pa.array((~is_observed).sum(axis=1), pa.int32()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
