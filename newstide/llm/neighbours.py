"""Approximate nearest neighbour search by cosine, using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of centroids is the vector's
*cell*. A query probes cells in order of the summed distance of both halves until it has collected *budget*
candidates, which are then reranked by exact cosine similarity.

Cells are concatenated and split into equal-sized shards, so a skewed cell spans several shards. Each task
processes one shard and one block of the queries that probe it, and returns only the top k per query.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newstide.llm.arrays import (
    ArrowColumn,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from newstide.llm.sampling import sample_by_hash
from newstide.llm.tasks import Columns, arrow_schema, map_cogroups
from newstide.llm.workspace import Workspace
from newstide.operators.ordering import top_rows

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 1024
COMPONENTS_PER_SHARD = 1 << 20
QUERIES_PER_BLOCK = 4096

_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class ProductQuantiser:
    """A product quantiser with one codebook for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of the normalised vectors to that half's centroids."""
        return list(
            map(
                _squared_distances,
                _normalise_and_split(vectors),
                (self.first, self.second),
            )
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The heap holds the next cell of each first-half centroid reached so far."""
        half_dists = [distances[0] for distances in self.distances(vector[None])]
        rows, columns = (
            np.argsort(distances, kind="stable").tolist() for distances in half_dists
        )
        row_dists, column_dists = (
            np.sort(distances).tolist() for distances in half_dists
        )
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``entries`` holds the ``vec_id``, ``embedding`` and ``cell`` of each indexed vector."""

    quantiser: ProductQuantiser
    cell_sizes: np.ndarray
    entries: DataFrame

    @property
    def dimensions(self) -> int:
        return self.quantiser.first.shape[1] + self.quantiser.second.shape[1]

    def search(
        self, queries: DataFrame, k: int, budget: int | None = None
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema as the indexed rows, and invalid ones are dropped. The entry with the
        query's own id is excluded, and ties go to the smaller id. A query returns fewer than ``k`` rows only
        if the index has no more entries. If ``budget`` is omitted, it is estimated with ``budget_for``.
        """
        budget = self.budget_for(queries, k) if budget is None else budget
        return self._search(
            _select_valid_vectors(queries, self.dimensions), k, budget
        ).drop("cell")

    def budget_for(
        self, queries: DataFrame, k: int, recall: float = 0.97, sample_size: int = 200
    ) -> int:
        """Return the minimum candidate budget that achieves the target ``recall`` on a sample of the queries.

        The ground truth comes from a brute-force search of the sample against every entry.
        """
        sample = _sample_vectors(
            _select_valid_vectors(queries, self.dimensions), sample_size
        )
        sample_queries = queries.sparkSession.createDataFrame(
            sample, "vec_id long, embedding array<double>"
        )
        ground_truth = self._search(
            sample_queries, k, int(self.cell_sizes.sum())
        ).toArrow()
        budgets = [0]
        for query_id, vector in zip(
            sample["vec_id"].to_pylist(), _to_matrix(sample["embedding"])
        ):
            first_dists, second_dists = self.quantiser.distances(vector[None])
            distances = np.add.outer(first_dists[0], second_dists[0]).ravel()
            cells = np.asarray(ground_truth["cell"])[
                np.asarray(ground_truth["query_id"]) == query_id
            ]
            budgets += [
                self.cell_sizes[distances <= distances[cell]].sum()
                - self.cell_sizes[cell]
                for cell in cells
            ]
        return int(np.quantile(budgets, recall, method="higher")) + 1

    def _search(self, queries: DataFrame, k: int, budget: int) -> DataFrame:
        cell_offsets = lengths_to_offsets(self.cell_sizes)
        shard_size = max(1, COMPONENTS_PER_SHARD // self.dimensions)

        def assign_shards(cells: pa.Array, salts: pa.Array) -> pa.Array:
            starts = cell_offsets[np.asarray(cells)]
            ends = cell_offsets[np.asarray(cells) + 1]
            return pa.array(
                (starts + np.asarray(salts) % (ends - starts)) // shard_size
            )

        n_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
        probes = _plan_cell_probes(
            queries, self.quantiser, cell_offsets, shard_size, max(budget, k + 1)
        )
        probes = probes.withColumn("block", pmod(F.hash("query_id"), lit(n_blocks)))
        entries = self.entries.withColumn(
            "shard", arrow_udf(assign_shards, "long")("cell", xxhash64("vec_id"))
        )
        entries = entries.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        schema = "query_id long, vec_id long, score double, cell int"
        shard_top_k = map_cogroups(
            entries,
            probes,
            ["shard", "block"],
            lambda *tables: _rerank(*tables, k),
            schema,
        )
        ranked = top_rows(shard_top_k, ["query_id"], [desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score", "cell")


def build_multi_index(vectors: DataFrame, sample_size: int = 20_000) -> MultiIndex:
    """Index every valid row of ``vec_id`` and ``embedding``. The codebooks are fitted on ``sample_size`` rows.

    A row is invalid if its id or vector is null, or if the vector is zero, has a null or non-finite component,
    or does not have the most common length. Duplicate ids keep the lexicographically smallest vector.
    """
    length_counts = (
        vectors.filter(_VALID_VECTOR_SQL)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    dimensions, n_rows = most_common or (1, 0)
    valid_df = _select_valid_vectors(vectors, dimensions)
    sample = (
        _to_matrix(_sample_vectors(valid_df, sample_size)["embedding"])
        if n_rows
        else np.ones((1, dimensions))
    )
    n_centroids = min(MAX_CENTROIDS, math.isqrt(n_rows // ENTRIES_PER_CELL) + 1)
    quantiser = ProductQuantiser(
        *(_fit_centroids(half, n_centroids) for half in _normalise_and_split(sample))
    )

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells(_to_matrix(embeddings)), pa.int32())

    entries = valid_df.withColumn("cell", arrow_udf(assign_cells, "int")("embedding"))
    entries = Workspace(vectors.sparkSession, "multi-index").store(entries)
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(quantiser.first) * len(quantiser.second), np.int64)
    cell_sizes[np.asarray(cell_counts["cell"])] = cell_counts["count"]
    return MultiIndex(quantiser, cell_sizes, entries)


_VALID_VECTOR_SQL = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


def _select_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = vectors.filter(_VALID_VECTOR_SQL).filter(
        F.size("embedding") == dimensions
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    return sample_by_hash(vectors, xxhash64("vec_id"), size).toArrow().sort_by("vec_id")


def _to_matrix(embeddings: ArrowColumn) -> np.ndarray:
    return (
        flatten_lists(embeddings)
        .astype(float)
        .reshape(len(embeddings), -1 if len(embeddings) else 0)
    )


def _normalise_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 2, axis=1
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.square(points).sum(axis=1, keepdims=True)
    distances += np.square(centroids).sum(axis=1)
    return distances


def _fit_centroids(points: np.ndarray, n: int) -> np.ndarray:
    """Run Lloyd's k-means, initialised from distinct points so that duplicate vectors seed only one centroid."""
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:n]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        order = np.argsort(labels, kind="stable")
        starts, sizes = runs(labels[order])
        centroids[labels[order][starts]] = (
            np.add.reduceat(points[order], starts) / sizes[:, None]
        )
    return centroids


def _plan_cell_probes(
    queries: DataFrame,
    quantiser: ProductQuantiser,
    cell_offsets: np.ndarray,
    shard_size: int,
    budget: int,
) -> DataFrame:
    """Return one row per query and probed shard, listing the ``cells`` to probe in that shard."""
    schema = "query_id long, query array<double>, shard long, cells array<int>"
    batch_schema = arrow_schema(schema)

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_sizes = np.diff(cell_offsets).tolist()
        for batch in batches:
            for i, vector in enumerate(_to_matrix(batch["embedding"])):
                cells = _select_cells_within_budget(
                    quantiser.walk(vector), cell_sizes, budget
                )
                first_shards = cell_offsets[cells] // shard_size
                n_shards = (
                    (cell_offsets[cells + 1] - 1) // shard_size - first_shards + 1
                )
                shards = concat_ranges(first_shards, n_shards)
                run_starts, _ = runs(shards)
                cell_lists = pa.ListArray.from_arrays(
                    np.append(run_starts, len(shards)), np.repeat(cells, n_shards)
                )
                query_rows = batch.take(np.full(len(run_starts), i))
                yield pa.record_batch(
                    [*query_rows.columns, shards[run_starts], cell_lists],
                    schema=batch_schema,
                )

    return queries.mapInArrow(plan_probes, schema)


def _select_cells_within_budget(
    probe_order: Iterator[int], sizes: list[int], budget: int
) -> np.ndarray:
    """Take non-empty cells in probe order until their total size reaches ``budget``, and return them sorted by id."""
    cells = []
    for cell in probe_order:
        if sizes[cell]:
            cells.append(cell)
            budget -= sizes[cell]
            if budget <= 0:
                break
    return np.sort(np.array(cells, np.int64))


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> Columns:
    """Return each query's top ``k`` entries from its probed cells, by exact cosine similarity."""
    entries = entries.sort_by("cell")
    ids = np.asarray(entries["vec_id"])
    cells = np.asarray(entries["cell"])
    vectors = _to_matrix(entries["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    query_ids, neighbour_indices, scores = [], [], []
    for query_id, query, probed in zip(
        probes["query_id"].to_pylist(), _to_matrix(probes["query"]), probes["cells"]
    ):
        starts = np.searchsorted(cells, probed.values)
        candidates = concat_ranges(
            starts, np.searchsorted(cells, probed.values, "right") - starts
        )
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, einsum rounds equal vectors identically in any row, so ties are preserved.
        cosines = np.einsum("ij,j->i", vectors[candidates], query) / (
            norms[candidates] * math.hypot(*query)
        )
        shortlist = (
            np.flatnonzero(cosines >= np.partition(cosines, -k)[-k])
            if len(candidates) > k
            else np.arange(len(candidates))
        )
        top_k = shortlist[
            np.lexsort((ids[candidates[shortlist]], -cosines[shortlist]))[:k]
        ]
        query_ids += [query_id] * len(top_k)
        neighbour_indices += candidates[top_k].tolist()
        scores += cosines[top_k].tolist()
    return [query_ids, ids[neighbour_indices], scores, cells[neighbour_indices]]
