"""URL allowlists and blocklists, indexed as a memory-mapped array of sorted digests.

Spark sorts the rules by their 64-bit xxHash and writes them as segments. Every executor fetches the
segments once and memory-maps them, so all its tasks share the pages. A URL is classified by hashing the
few candidate rules that could match it and looking them up by binary search, so URLs are never shuffled.
Each hit is verified against the stored rule string, so hash collisions can't change a verdict.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    split,
    translate,
    when,
)

from newstide.functions.arrays import ColumnOrName
from newstide.llm.arrays import concat_ranges
from newstide.llm.words import hash_strings
from newstide.session import create_scratch_dir
from newstide.sources.filesystem import FileSystemDirectory

ALLOW, BLOCK = "allow", "block"
SEGMENT_BYTES = 64 << 20
MAX_INDEX_BYTES = 16 << 30

_BYTES_PER_RULE = 13
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return _lower_ascii(coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 1), lit("")))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit(""))


def _lower_ascii(text: ColumnOrName) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digests(rules: pa.Array) -> pa.Array:
    return pa.array(hash_strings(rules).view(np.int64))


@dataclass(frozen=True)
class UrlFilter:
    """A rule index: its segment files, and the host label counts and path lengths that determine the lookup keys."""

    segments: tuple[str, ...]
    host_labels: tuple[int, ...]
    path_lengths: tuple[int, ...]

    def judge(
        self, rows: DataFrame, url: ColumnOrName = "url", default: str = ALLOW
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule`` and ``verdict`` columns, replacing existing columns with those names.

        A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
        rule wins, with ties broken by the longer host. If no rule matches, ``rule`` is null and the
        verdict is ``default``. A null URL, or one without ``://``, has an empty host and path.
        """

        def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return self._strongest_rules(hosts, paths)

        host, path = url_host(url), url_path(url)
        matched = arrow_udf(match_rules, "rule string, blocks boolean")(host, path)
        verdict = (
            when(matched["blocks"], BLOCK)
            .when(~matched["blocks"], ALLOW)
            .otherwise(default)
        )
        return rows.withColumns(
            {"host": host, "path": path, "rule": matched["rule"], "verdict": verdict}
        )

    def _strongest_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.StructArray:
        mapped_files = [pa.memory_map(SparkFiles.get(name)) for name in self.segments]
        segments = [pa.ipc.open_stream(file).read_next_batch() for file in mapped_files]
        best_rules = np.full(len(hosts), None, object)
        best_lengths = np.zeros(len(hosts), int)
        is_blocked = np.zeros(len(hosts), bool)
        for url_indices, rules in self._candidates(hosts, paths):
            digests = np.asarray(_digests(rules))
            lengths = np.asarray(pc.utf8_length(rules))
            for segment in segments:
                hits, verdicts = _search(segment, digests, rules)
                is_best = lengths[hits] >= best_lengths[url_indices[hits]]
                hits, updated = hits[is_best], url_indices[hits[is_best]]
                best_rules[updated], best_lengths[updated], is_blocked[updated] = (
                    rules.take(hits),
                    lengths[hits],
                    verdicts[is_best],
                )
        fields = [pa.array(best_rules, pa.string()), pa.array(is_blocked)]
        return pa.StructArray.from_arrays(
            fields, ["rule", "blocks"], mask=pa.array(best_lengths == 0)
        )

    def _candidates(
        self, hosts: pa.Array, paths: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield eligible URL indices and their candidate rules per label count and path length, shorter hosts first."""
        path_lengths = np.asarray(pc.utf8_length(paths))
        labels = pc.split_pattern(pc.utf8_reverse(hosts), ".")
        for n_labels in self.host_labels:
            domains = pc.utf8_reverse(
                pc.binary_join(pc.list_slice(labels, 0, n_labels), ".")
            )
            for length in self.path_lengths:
                url_indices = np.flatnonzero(path_lengths >= length)
                prefixes = pc.utf8_slice_codeunits(paths.take(url_indices), 0, length)
                yield url_indices, pc.binary_join_element_wise(
                    domains.take(url_indices), prefixes, ""
                )


def _search(
    segment: pa.RecordBatch, digests: np.ndarray, rules: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``rules`` found in the segment, and whether each is a block rule."""
    keys = segment["digest"].to_numpy()
    in_range = np.flatnonzero((keys[0] <= digests) & (digests <= keys[-1]))
    starts = np.searchsorted(keys, digests[in_range])
    n_matches = np.searchsorted(keys, digests[in_range], "right") - starts
    rule_indices = np.repeat(in_range, n_matches)
    matches = segment.take(concat_ranges(starts, n_matches))
    is_exact_match = np.asarray(
        pc.equal(matches["rule"], rules.take(rule_indices)), bool
    )
    return (
        rule_indices[is_exact_match],
        np.asarray(matches["blocks"], bool)[is_exact_match],
    )


def build_url_filter(rules: DataFrame) -> UrlFilter:
    """Build an index from rows of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    A null path is treated as empty and matches every path; other paths get a leading slash if missing. Rows
    without a host or a valid verdict are ignored, and block takes precedence when rules conflict. Every executor
    stores the index on disk, so an index larger than ``MAX_INDEX_BYTES`` (about 400 million rules) is rejected.
    """
    valid_df = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (F.length("host") > 0)
    ).select(
        _lower_ascii("host").alias("host"),
        regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/").alias("path"),
        (col("verdict") == BLOCK).alias("blocks"),
    )
    rule = concat("host", "path").alias("rule")
    n_bytes, host_labels, path_lengths = valid_df.agg(
        F.sum(octet_length(rule) + _BYTES_PER_RULE),
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
    ).first()
    if n_bytes is None:
        return UrlFilter((), (), ())
    if n_bytes > MAX_INDEX_BYTES:
        raise ValueError(
            f"the rules take {n_bytes} bytes; at most {MAX_INDEX_BYTES} can be indexed"
        )

    entries_df = valid_df.groupBy(rule).agg(F.max("blocks").alias("blocks"))
    entries_df = entries_df.withColumn("digest", arrow_udf(_digests, "long")("rule"))
    segments = _write_segments(entries_df, math.ceil(n_bytes / SEGMENT_BYTES))
    return UrlFilter(segments, tuple(sorted(host_labels)), tuple(sorted(path_lengths)))


def _write_segments(entries_df: DataFrame, n_segments: int) -> tuple[str, ...]:
    """Write each digest range as an Arrow IPC stream, which can be memory-mapped without decoding."""

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            segment = pa.concat_batches(buffered)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, segment.schema) as writer:
                writer.write_batch(segment)
            yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    spark = entries_df.sparkSession
    output_dir = FileSystemDirectory(
        spark, f"{create_scratch_dir(spark, 'url-rules')}/segments"
    )
    sorted_df = entries_df.repartitionByRange(
        n_segments, "digest"
    ).sortWithinPartitions("digest")
    # The text writer stores bytes unchanged on any file system. Arrow readers stop before the trailing newline.
    sorted_df.mapInArrow(serialise, "content binary").select(
        col("content").cast("string")
    ).write.text(output_dir.path, compression="none")
    names = tuple(
        name
        for name in output_dir.find("part-*")
        if FileSystemDirectory(spark, f"{output_dir.path}/{name}").size()
    )
    for name in names:
        spark.sparkContext.addFile(f"{output_dir.path}/{name}")
    return names
