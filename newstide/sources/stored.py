"""Versioned outputs and tables with atomic commits, so an interrupted job exposes no partial data.

Each write goes to a new subdirectory, then adds a numbered JSON file to ``_commits`` that lists the
active subdirectories. Readers follow the latest commit, so changes become visible atomically.
Nothing is overwritten or deleted in place; ``superseded`` lists what a retention job may clean
up. Each directory supports one writer at a time.

Subdirectories aren't named like Hive partitions, so reading the root directly can't mix versions.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newstide.sources.filesystem import FileSystemDirectory

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A snapshot of a versioned directory. Version 0 is the empty state before the first write."""

    version: int = 0
    parts: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class VersionedDirectory:
    """A directory whose contents are defined by its latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = FileSystemDirectory(spark, path)
        self.path = self._folder.path
        self._commits = FileSystemDirectory(spark, f"{self.path}/_commits")

    def state(self, version: int | None = None) -> Commit:
        """Return the commit for ``version``, or the latest commit by default."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Commit()
        return Commit(**json.loads(self._commits.read_text(_commit_file_name(version))))

    def exists(self) -> bool:
        return self.state().version > 0

    def superseded(self) -> list[str]:
        """Return the write directories the latest commit doesn't reference, including in-progress ones.

        Earlier versions remain readable only while these are retained.
        """
        active_write_ids = set(map(_get_write_id, self.state().parts))
        write_dirs = self._folder.find("write-*")
        return [
            f"{self.path}/{name}" for name in write_dirs if name not in active_write_ids
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which works because versions are contiguous."""
        latest, step = 0, 1
        while step:
            if self._commits.has(_commit_file_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _new_part(self, base: Commit) -> str:
        return f"write-{base.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, base: Commit, parts: list[str], notes: dict) -> None:
        commit = Commit(base.version + 1, parts, notes)
        self._commits.create_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )


class VersionedOutput(VersionedDirectory):
    """An output in any file format that each run replaces in full."""

    def current(self) -> str:
        """Return the path of the most recently published output."""
        parts = self.state().parts
        if not parts:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return f"{self.path}/{parts[0]}"

    def publish(
        self, write_fn: Callable[[str], None], signature: str | None = None
    ) -> str:
        """Call ``write_fn`` with a new path, commit it as the current output and return the path.

        ``signature`` identifies the inputs. If it matches the current output's, the write is skipped.
        """
        base = self.state()
        if signature is not None and base.notes.get("signature") == signature:
            (part,) = base.parts
        else:
            part = self._new_part(base)
            write_fn(f"{self.path}/{part}")
            self._commit(base, [part], {"signature": signature})
        log.info("Current files: %s/%s", self.path, part)
        return f"{self.path}/{part}"


class StoredTable(VersionedDirectory):
    """A versioned Parquet table, partitioned by the ``partition_by`` columns.

    The table is empty until the first write. Extra keyword arguments to a write are stored as
    commit metadata in ``notes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)

    def read(self, version: int | None = None) -> DataFrame:
        return self._scan(self.state(version).parts)

    def replace(self, rows: DataFrame, **notes) -> None:
        base = self.state()
        self._commit(base, self._write(base, rows), notes)

    def append(self, rows: DataFrame, batch_id: int | None = None, **notes) -> None:
        """Append rows. Streaming jobs pass ``batch_id`` to make replayed micro-batches idempotent."""
        base = self.state()
        if not _is_batch_committed(base, batch_id):
            retained_parts, rows = self._prepare_append(base, rows)
            notes = {
                **base.notes,
                **notes,
                **({} if batch_id is None else {"batch": batch_id}),
            }
            self._commit(base, retained_parts + self._write(base, rows), notes)

    def replace_partitions(
        self, rows: DataFrame, emptied: Iterable[str] = (), **notes
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Partitions in ``emptied``, such as ``day=2016-01-31``, are cleared even if absent from ``rows``.
        """
        base = self.state()
        new_parts = self._write(base, rows)
        replaced_partitions = {*emptied, *map(_get_partition_path, new_parts)}
        retained_parts = [
            part
            for part in base.parts
            if _get_partition_path(part) not in replaced_partitions
        ]
        self._commit(base, retained_parts + new_parts, notes)

    def _prepare_append(
        self, base: Commit, rows: DataFrame
    ) -> tuple[list[str], DataFrame]:
        """Return the existing parts to retain and the rows to write."""
        return base.parts, rows

    def _write(self, base: Commit, rows: DataFrame) -> list[str]:
        part = self._new_part(base)
        rows = rows.to(self.schema)
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{part}")
        return self._folder.find(
            "/".join([part, *(f"{name}=*" for name in self.partition_by)])
        )

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema).filter("false")
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*(f"{self.path}/{part}" for part in parts)).select(
            self.schema.names
        )


class MergedTable(StoredTable):
    """A merge-on-read table with one row per key, where upsert cost scales with the update size.

    ``merge`` reduces rows to one per key, for example by summing counts or keeping the latest
    version, and must be commutative and associative. Each update is appended as a new part and
    merged with earlier ones at read time. Compaction is tiered: every ``fan_in`` updates are
    compacted into one part, every ``fan_in`` such parts into a larger one and so on, so both the
    part count and write amplification grow only logarithmically. Compacted parts are sorted by
    ``sort_by`` to enable data skipping for lookups on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self._order = [*partition_by, *sort_by]
        self._merge = merge
        self._fan_in = fan_in

    def read(
        self,
        version: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the merged rows. The ``only`` filter is applied first to reduce the merge input."""
        parts = self.state(version).parts
        rows = self._scan(parts) if only is None else only(self._scan(parts))
        return self._merge(rows) if len(set(map(_get_write_id, parts))) > 1 else rows

    def written_between(self, start_version: int, end_version: int) -> DataFrame:
        """Return unmerged rows covering at least the updates in (``start_version``, ``end_version``]."""
        start_parts = set(self.state(start_version).parts)
        return self._scan(
            [part for part in self.state(end_version).parts if part not in start_parts]
        )

    def _prepare_append(
        self, base: Commit, rows: DataFrame
    ) -> tuple[list[str], DataFrame]:
        # With fan_in=8, version 24 compacts the updates since version 16, and version 64 compacts all.
        version, span = base.version + 1, 1
        while version % (span * self._fan_in) == 0:
            span *= self._fan_in
        older_parts = set(self.state(version - span).parts)
        parts_to_compact = [part for part in base.parts if part not in older_parts]
        if not parts_to_compact:
            return base.parts, self._merge(rows)
        merged_df = self._merge(rows.unionByName(self._scan(parts_to_compact)))
        retained_parts = [part for part in base.parts if part in older_parts]
        return retained_parts, (
            merged_df.orderBy(self._order) if self._order else merged_df
        )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _is_batch_committed(commit: Commit, batch_id: int | None) -> bool:
    return batch_id is not None and commit.notes.get("batch", -1) >= batch_id


def _get_write_id(part: str) -> str:
    return part.partition("/")[0]


def _get_partition_path(part: str) -> str:
    return part.partition("/")[2]
