"""Truncated SVD of a tall matrix, such as the bag-of-words feature table."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame

from newstide.functions.arrays import sparse_to_dense
from newstide.operators.bag_of_words import FeatureTable

# Up to this many columns, the Gramian matrix takes at most 32 MiB.
MAX_SQUARED_WIDTH = 2_048

# Singular values below this fraction of the largest are rounding error; the cutoff gives the numerical rank.
_RANK_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TruncatedSVD:
    """Singular ``values`` in descending order, and the right singular ``vectors`` as columns."""

    values: np.ndarray
    vectors: np.ndarray


def compute_truncated_svd(rows: DataFrame, n_cols: int, k: int) -> TruncatedSVD:
    """Compute up to ``k`` SVD components of the matrix stored in the sparse ``entries`` column of ``rows``.

    Rows are never collected to the driver. For a narrow matrix, the Gramian is computed in one pass and
    eigendecomposed; a wide matrix needs one matrix-vector product per Lanczos iteration.
    """
    if rows.isEmpty():
        return TruncatedSVD(np.zeros(0), np.zeros((n_cols, 0)))
    vectors = rows.select(
        array_to_vector(sparse_to_dense("entries", n_cols).cast("array<double>")).alias(
            "row"
        )
    )
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors), numCols=n_cols)
    if n_cols > MAX_SQUARED_WIDTH:
        svd = matrix.computeSVD(min(k, n_cols), rCond=_RANK_TOLERANCE)
        return TruncatedSVD(svd.s.toArray(), svd.V.toArray())
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.computeGramianMatrix().toArray())
    top_indices = np.flatnonzero(eigenvalues > eigenvalues[-1] * _RANK_TOLERANCE**2)[
        ::-1
    ][:k]
    return TruncatedSVD(np.sqrt(eigenvalues[top_indices]), eigenvectors[:, top_indices])


def compute_term_loadings(table: FeatureTable, k: int = 10) -> DataFrame:
    """Return each term's ``loading`` on the top ``k`` SVD components of a feature table."""
    terms = table.terms
    svd = compute_truncated_svd(table.sparse_rows(), len(terms), k)
    loadings = pa.table(
        {
            "component": np.repeat(np.arange(1, len(svd.values) + 1), len(terms)),
            "term": terms * len(svd.values),
            "singular_value": np.repeat(svd.values, len(terms)),
            "loading": svd.vectors.T.ravel(),
        }
    )
    schema = "component int, term string, singular_value double, loading double"
    return table.items.sparkSession.createDataFrame(loadings, schema)
