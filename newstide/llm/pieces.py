"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

SentencePiece represents whitespace with the marker ``▁``. If no piece in a model has a marker after another
character, then no piece can span two *chunks*, where a chunk is a word with its leading markers. Each distinct
chunk in the corpus is therefore encoded only once, and the token ids are reassembled by position. The result
is identical to encoding each full text with the library.
"""

import math
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from newstide.functions.arrays import ColumnOrName
from newstide.llm.arrays import to_utf8_bytes, lengths_to_offsets, to_list_array
from newstide.llm.packing import (
    pack_integers,
    pack_strings,
    unpack_integers,
    unpack_strings,
)
from newstide.llm.tasks import Columns, map_groups
from newstide.llm.word_blocks import Block, WordBlocks
from newstide.llm.words import Words, hash_strings
from newstide.llm.workspace import Workspace

CHUNKS_PER_BLOCK = 2_000_000
CHUNKS_PER_SHARD = 250_000

_CHUNKS_PER_BATCH = 20_000
_WHITESPACE_MARKER = "▁"
# Appending these bytes to a serialised model overrides three normaliser fields, disabling the character map,
# the dummy prefix and whitespace removal. Chunks come from text that has already been normalised.
_NO_NORMALISATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


class SentencePieceTokenizer:
    """A trained SentencePiece model. The model file is read on the driver and serialised with the tasks."""

    def __init__(self, model: str, model_dir: str | None = None):
        """Load ``model``, either a path or a file name in ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
        model_proto = Path(
            model_dir or os.environ.get("TOKENIZER_DIR", ""), model
        ).read_bytes()
        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISATION
        )
        for piece in self._processor.id_to_piece(
            list(range(self._processor.vocab_size()))
        ):
            if re.search(f"[^{_WHITESPACE_MARKER}]{_WHITESPACE_MARKER}", piece):
                raise ValueError(f"the piece {piece!r} crosses a word boundary")

    def encode(
        self,
        docs: DataFrame,
        carried: Sequence[str] = ("doc_id",),
        begin_and_end: bool = True,
        as_bytes: bool = False,
        with_decoded: bool = False,
    ) -> DataFrame:
        """Return the ``carried`` columns and the token ``ids`` of the full ``text`` for each row of ``docs``.

        The token ids are an array or, with ``as_bytes``, little-endian 32-bit integers in the format training
        jobs read. ``with_decoded`` adds the round-tripped text as ``decoded``, more cheaply than calling ``decode``.

        A null text is treated as empty and yields only the BOS and EOS ids. Rows are not joined on any key,
        so document ids may be null or duplicated. Empty input gives an empty result.
        """
        processor = self._processor
        segmenter = self._segmenter
        special_ids = [processor.bos_id(), processor.eos_id()] if begin_and_end else []
        if any(token_id < 0 for token_id in special_ids):
            raise ValueError("the model has no begin and end ids")
        workspace = Workspace(docs.sparkSession, "chunks")
        blocks = WordBlocks.store(
            docs,
            carried,
            lambda texts: _split_into_chunks(processor, texts),
            CHUNKS_PER_BLOCK,
            workspace,
        )
        n_shards = max(1, math.ceil(blocks.total("n_distinct") / CHUNKS_PER_SHARD))

        def build_requests(chunks: Block) -> Columns:
            keys, order = _sort_chunk_keys(chunks)
            *routing_cols, chunk_lists = chunks.parcels(
                keys, n_shards, chunks.distinct.take(order)
            )
            return [
                *routing_cols,
                [pack_strings(chunk_list.values) for chunk_list in chunk_lists],
            ]

        def assemble_documents(chunks: Block, responses: pa.Table) -> Columns:
            ids = _assemble_document_ids(chunks, responses, special_ids)
            decoded = [_decode(processor, ids)] if with_decoded else []
            return [_to_binary_array(ids) if as_bytes else ids, *decoded]

        requests = blocks.ask(build_requests, "block long, shard long, chunks binary")
        response_schema = "block long, shard long, lengths binary, ids binary"
        responses = map_groups(
            requests,
            ["shard"],
            lambda shard: _encode_shard(segmenter, shard),
            response_schema,
        )
        schema = ("ids binary" if as_bytes else "ids array<int>") + (
            ", decoded string" if with_decoded else ""
        )
        return blocks.per_document(responses, assemble_documents, schema)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text. Return null if the array is null or has a null or unknown id."""
        processor = self._processor

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return _decode(processor, id_lists)

        return arrow_udf(decode_batch, "string")(ids)


def _decode(processor: SentencePieceProcessor, id_lists: pa.ListArray) -> pa.Array:
    def decode_row(ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        values = ids.to_numpy()
        if not len(values):
            return ""
        in_vocab = 0 <= values.min() and values.max() < processor.vocab_size()
        return processor.decode(values.astype(np.int32)) if in_vocab else None

    return pa.array([decode_row(row.values) for row in id_lists], pa.string())


def _split_into_chunks(
    processor: SentencePieceProcessor, texts: pa.Array
) -> pa.ListArray:
    """Apply the model's normalisation to each text and split it before every run of whitespace markers."""
    normalised = [
        processor.normalize(text or b"") for text in np.asarray(texts.cast(pa.binary()))
    ]
    content, n_bytes = to_utf8_bytes(pa.array(normalised, pa.binary()))
    first_byte, second_byte, third_byte = _WHITESPACE_MARKER.encode()
    markers = np.flatnonzero(content == first_byte)
    markers = markers[
        (content[markers + 1] == second_byte) & (content[markers + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[markers[np.diff(markers, prepend=markers[:1]) != 3]] = True
    is_boundary[lengths_to_offsets(n_bytes)] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return to_list_array(
        chunks, np.diff(np.searchsorted(offsets, lengths_to_offsets(n_bytes)))
    )


def _sort_chunk_keys(chunks: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash keys of a block's distinct chunks and their corresponding dictionary indices."""
    keys = hash_strings(chunks.distinct).view(np.int64)
    order = np.argsort(keys, kind="stable")
    return keys[order], order


def _encode_shard(segmenter: SentencePieceProcessor, shard: pa.Table) -> Columns:
    """Encode each distinct chunk in a shard once, and return the token ids for every requesting block."""
    requests = [unpack_strings(packed) for packed in shard["chunks"].to_pylist()]
    requested_chunks = pa.concat_arrays(requests).dictionary_encode()
    encoded = []
    for start in range(0, len(requested_chunks.dictionary), _CHUNKS_PER_BATCH):
        chunks = np.asarray(
            requested_chunks.dictionary[start : start + _CHUNKS_PER_BATCH]
        ).tolist()
        encoded.append(
            pa.array(segmenter.encode(chunks, num_threads=1), pa.list_(pa.int32()))
        )
    lookup = pa.concat_arrays(encoded)
    responses = [
        row.values
        for row in to_list_array(
            lookup.take(requested_chunks.indices), list(map(len, requests))
        )
    ]
    lengths = [pack_integers(response.value_lengths()) for response in responses]
    return [
        shard["block"],
        shard["shard"],
        lengths,
        [pack_integers(response.flatten()) for response in responses],
    ]


def _assemble_document_ids(
    chunks: Words, responses: pa.Table, special_ids: list[int]
) -> pa.ListArray:
    """Return each document's token ids, wrapped in the BOS and EOS ids from ``special_ids`` if given."""
    ids, lengths = (
        list(map(unpack_integers, responses[name].to_pylist()))
        for name in ("ids", "lengths")
    )
    # BOS and EOS are two extra lookup table entries that every document references.
    lookup = to_list_array(
        np.concatenate([*ids, np.int32(special_ids)]),
        np.concatenate([*lengths, [len(special_ids) // 2] * 2]),
    )
    doc_offsets = lengths_to_offsets(chunks.lengths)
    indices = np.argsort(_sort_chunk_keys(chunks)[1]).astype(np.int32)[chunks.slots]
    indices = np.insert(
        indices,
        doc_offsets.repeat(2)[1:-1],
        [len(lookup) - 2, len(lookup) - 1] * len(chunks.lengths),
    )
    ids_per_chunk = lookup.take(indices)
    return pa.ListArray.from_arrays(
        ids_per_chunk.offsets.take(lengths_to_offsets(chunks.lengths + 2)),
        ids_per_chunk.values,
    )


def _to_binary_array(id_lists: pa.ListArray) -> pa.Array:
    offsets = id_lists.offsets.to_numpy() * 4
    ids = np.asarray(id_lists.values, "<i4")
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
