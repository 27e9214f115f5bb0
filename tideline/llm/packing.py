"""Pack tokenized documents into as few training sequences as possible, splitting only when needed.

`tokenize_and_split` produces the pieces, `pack_pieces` assigns each a sequence and offset, and
`assemble_sequences` concatenates the ids. Token ids are stored as binary, four little-endian bytes
each.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import (
    Ragged,
    from_binary,
    slice_batches,
    lengths_to_offsets,
    ragged_arange,
    release_memory,
)
from tideline.llm.bin_completion import pack_sizes
from tideline.llm.vocabularies import WordVocabulary, broadcast_encoder
from tideline.llm.words import find_words
from tideline.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 3 * 2**20


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`.
    `tokenizer_path` points to a `tokenizers` file that drops whitespace. Every row is a document,
    even with a null or duplicate id. Null or empty text yields only `end_id`. Other columns are
    ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, WordVocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            words = find_words(from_binary(batch["text"]))
            ids = get_encoder().encode(words.dictionary(), words.offsets)
            yield _split_into_pieces(batch["doc_id"], ids, capacity, end_id)
            release_memory()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(tokenize, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = 20_000, max_steps: int = 300_000
) -> DataFrame:
    """Bin-pack rows by `length` without gaps, adding or replacing `sequence_id` and `offset`.

    Only the lengths are hash-partitioned into groups of about `group_size`, so each group has the
    corpus's mix of long and short pieces regardless of input layout. Each group is packed by bin
    completion, which returns its best solution after `max_steps`. Every row is assigned, including
    duplicates, and equal lengths are assigned in input order. Rows whose length is null or outside
    1 to `capacity` cannot be packed and get nulls.
    """
    input_rows = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        input_rows.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
        )
    )
    n_groups = max(1, math.ceil(indexed.count() / group_size))
    assignments = (
        indexed.select("row", F.col("piece.length").cast("long").alias("length"))
        .where(F.col("length").between(1, capacity))
        .groupBy(F.pmod(F.xxhash64("row"), n_groups).alias("group"))
        .applyInArrow(
            lambda key, rows: _pack_group(key[0].as_py(), rows, capacity, max_steps),
            "row long, sequence_id long, offset long",
        )
    )
    return indexed.join(assignments, "row", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one row per `sequence_id` with `length`, `ids` and its pieces' `doc_ids` and `offsets`.

    The offsets mark the piece boundaries that a trainer uses for attention masking.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: Ragged, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = ids.lengths + 1
    piece_indices = ragged_arange(
        np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
    )
    doc_indices = piece_indices.row_numbers()
    starts = piece_indices.values * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    tokens = Ragged(
        np.insert(ids.values, ids.offsets[1:], end_id), lengths_to_offsets(lengths)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.values.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": tokens.to_binary(),
        }
    )


def _pack_group(
    group_id: int, pieces: pa.Table, capacity: int, max_steps: int
) -> pa.Table:
    pieces = pieces.sort_by([("length", "ascending"), ("row", "ascending")])
    bins = pack_sizes(pieces["length"].to_pylist(), capacity, max_steps)
    slots = Ragged(
        np.array(list(chain(*bins))), lengths_to_offsets([len(sizes) for sizes in bins])
    )
    bin_indices = slots.row_numbers()
    prefix_sums = lengths_to_offsets(slots.values)
    length_order = np.argsort(slots.values, kind="stable")
    return pa.table(
        {
            "row": pieces["row"],
            "sequence_id": (group_id << 32) + bin_indices[length_order],
            "offset": (prefix_sums[:-1] - prefix_sums[slots.offsets[bin_indices]])[
                length_order
            ],
        }
    )
