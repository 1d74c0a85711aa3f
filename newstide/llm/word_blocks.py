"""A corpus stored as dictionary-encoded blocks of documents.

A per-word lookup would normally shuffle one row per word, which is many times the size of the text.
Instead, a block makes one request per *distinct* word, sends its requests as one array per shard, and
matches the responses by position. The blocks are bucketed, so only requests and responses are shuffled,
and even the most frequent word in a corpus is looked up at most once per block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from newstide.llm.arrays import list_lengths, runs, to_list_array
from newstide.llm.packing import (
    pack_dictionary_indices,
    pack_strings,
    unpack_dictionary_indices,
    unpack_strings,
)
from newstide.llm.tasks import Columns, map_batches, map_cogroups, iter_batch_slices
from newstide.llm.words import Words, hash_strings
from newstide.llm.workspace import Workspace


@dataclass(frozen=True)
class Block(Words):
    """The words and passthrough columns of the documents in one block."""

    rows: pa.StructArray
    number: int

    def parcels(
        self, keys: np.ndarray, n_shards: int, *values: np.ndarray | pa.Array
    ) -> Columns:
        """Partition ``values``, which must be aligned with the sorted ``keys``, into (block, shard, arrays) rows."""
        shards = _assign_shards(keys, n_shards)
        starts, lengths = runs(shards)
        return [
            np.full(len(starts), self.number),
            shards[starts],
            *(to_list_array(column, lengths) for column in values),
        ]


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition signed 64-bit keys into equal-width shards, which preserves their sort order."""
    return (((keys >> 32) + (1 << 31)) * n_shards) >> 32


@dataclass(frozen=True)
class WordBlocks:
    """A ``table`` with one row per block, holding its words and, in ``rows``, its passthrough columns."""

    table: DataFrame

    @classmethod
    def store(
        cls,
        docs_df: DataFrame,
        passthrough_cols: Sequence[str],
        tokenize: Callable[[pa.Array], pa.ListArray],
        words_per_block: int,
        workspace: Workspace,
        hashed: bool = False,
    ) -> "WordBlocks":
        """Tokenize each ``text`` and store the words in blocks. A document never spans blocks.

        With ``hashed``, the dictionaries hold signed 64-bit word hashes instead of strings.
        """
        texts_df = docs_df.select(struct(*passthrough_cols).alias("row"), "text")
        schema = StructType.fromDDL(
            "n_words long, n_distinct long, slots binary, lengths array<int>"
        )
        schema.add("distinct", ArrayType(LongType()) if hashed else BinaryType())
        schema.add("rows", ArrayType(texts_df.schema["row"].dataType.toNullable()))

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            rows, word_lists, size = [], [], 0
            for batch in batches:
                for batch_slice in iter_batch_slices(batch["text"]):
                    # Copy the rows, since a slice would keep the whole batch and its texts in memory.
                    rows.append(pa.concat_arrays([batch["row"][batch_slice]]))
                    word_lists.append(tokenize(batch["text"][batch_slice]))
                    size += len(word_lists[-1].values) + len(word_lists[-1])
                    if size >= words_per_block:
                        yield _pack_block(rows, word_lists, hashed)
                        rows, word_lists, size = [], [], 0
            if rows:
                yield _pack_block(rows, word_lists, hashed)

        blocks_df = map_batches(texts_df, build_blocks, schema).withColumn(
            "block", monotonically_increasing_id()
        )
        return cls(workspace.store_bucketed(blocks_df, "block"))

    def total(self, column: str) -> int:
        """Sum ``n_words`` or ``n_distinct`` over all blocks."""
        return self.table.agg(F.sum(column)).first()[0] or 0

    def ask(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                func(_unpack_block(batch.slice(i, 1)))
                for batch in batches
                for i in range(len(batch))
            )

        return map_batches(self.table, map_blocks, schema)

    def combine(
        self,
        responses_df: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each block with its responses, sorted by ``shard``, and apply ``func``."""

        def process_block(block: pa.Table, responses: pa.Table) -> Columns:
            return func(_unpack_block(block), responses.sort_by("shard"))

        return map_cogroups(self.table, responses_df, ["block"], process_block, schema)

    def per_document(
        self,
        responses_df: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like ``combine``, with one row per document. Passthrough columns not in ``schema`` are prepended."""
        result_schema = StructType.fromDDL(schema)
        passthrough_schema = self.table.schema["rows"].dataType.elementType
        retained_fields = [
            field
            for field in passthrough_schema
            if field.name.lower() not in result_schema.names
        ]

        def process_block(block: Block, responses: pa.Table) -> Columns:
            return [
                *(block.rows.field(field.name) for field in retained_fields),
                *func(block, responses),
            ]

        return self.combine(
            responses_df, process_block, StructType([*retained_fields, *result_schema])
        )


def _pack_block(
    rows: list[pa.Array], word_lists: list[pa.ListArray], hashed: bool
) -> Columns:
    encoded = (
        pa.chunked_array([words.flatten() for words in word_lists])
        .dictionary_encode()
        .combine_chunks()
    )
    lengths = list_lengths(pa.chunked_array(word_lists))
    dictionary = encoded.dictionary
    return [
        [len(encoded)],
        [len(dictionary)],
        [pack_dictionary_indices(np.asarray(encoded.indices))],
        to_list_array(lengths, [len(lengths)]),
        (
            to_list_array(hash_strings(dictionary).view(np.int64), [len(dictionary)])
            if hashed
            else [pack_strings(dictionary)]
        ),
        to_list_array(pa.concat_arrays(rows), [len(lengths)]),
    ]


def _unpack_block(block: pa.RecordBatch | pa.Table) -> Block:
    dictionary, indices, lengths, rows = (
        block[name][0] for name in ("distinct", "slots", "lengths", "rows")
    )
    return Block(
        (
            unpack_strings(dictionary.as_py())
            if dictionary.type == pa.binary()
            else dictionary.values
        ),
        unpack_dictionary_indices(indices.as_py()),
        np.asarray(lengths.values, np.int64),
        rows.values,
        block["block"][0].as_py(),
    )
