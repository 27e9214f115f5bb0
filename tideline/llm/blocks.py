"""Block storage for texts, with corpus-wide document frequencies joined back to each block.

Hashed keys are pre-aggregated per block, so even a hot key found in a third of all texts sends only
one record per block to its bucket. Counts are returned only for keys that occur in multiple texts,
and neither shuffle carries document ids.
"""

import math
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import (
    Ragged,
    SparseTable,
    dense_ranks,
    slice_batches,
    lexicographic_argsort,
)
from tideline.llm.parcels import (
    build_message_schema,
    get_record_senders,
    decode_messages,
    encode_messages,
)
from tideline.sources.scratch import materialize

_KEYS_PER_BUCKET = 2**19
# Hashing makes many passes over a text, so it is fastest on slices that fit in the CPU cache.
_SLICE_BYTES = 2**17
_COUNTS_SCHEMA = build_message_schema("key", "holders")
_HALF_WORD_BITS = np.uint64(32)

DocFrequencyLookup = Callable[[np.ndarray], np.ndarray]


class Blocks(NamedTuple):
    """Stored blocks: their `rows` (`block`, `payload`) and total text `size` in bytes."""

    rows: DataFrame
    size: int

    def map_with_counts(
        self,
        extract_keys: Callable[[pa.RecordBatch], Ragged],
        bytes_per_key: float,
        transform: Callable[[pa.RecordBatch, DocFrequencyLookup], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `transform` to all rows, passing it a lookup from key to document frequency.

        `extract_keys` returns each row's hashed keys, about one per `bytes_per_key`. A key found in
        only one row is reported as 0. Keys are truncated to 32 bits within a bucket, so collisions
        inflate about one count in 8000. Counts are never too low and are consistent across rows.
        """
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        num_buckets = np.uint64(
            max(math.ceil(self.size / bytes_per_key / _KEYS_PER_BUCKET), parallelism)
        )

        def to_bucketed_keys(keys: np.ndarray) -> np.ndarray:
            return (
                keys >> _HALF_WORD_BITS
            ) % num_buckets << _HALF_WORD_BITS | keys.astype(np.uint32)

        def count_block_keys(row: dict[str, Any]) -> pa.Table:
            key_arrays = [
                extract_keys(batch).distinct().values
                for batch in _iter_block_slices(row["payload"])
            ]
            keys, doc_counts = np.unique(
                to_bucketed_keys(np.concatenate(key_arrays)), return_counts=True
            )
            return encode_messages(
                row["block"],
                keys >> _HALF_WORD_BITS,
                {"key": keys.astype("u4"), "holders": doc_counts},
            )

        def transform_block(block: pa.Table, parcels: pa.Table) -> pa.Table:
            totals = decode_messages(parcels, "key", "holders")
            keys = (
                get_record_senders(parcels).astype(np.uint64) << _HALF_WORD_BITS
                | totals["key"]
            )
            frequency_table = SparseTable(keys, totals["holders"])

            def get_doc_frequencies(query_keys: np.ndarray) -> np.ndarray:
                # Look up keys in ascending order for better cache locality.
                bucketed_keys = to_bucketed_keys(query_keys)
                counts = np.empty(len(query_keys), np.uint64)
                order = lexicographic_argsort(bucketed_keys)
                counts[order] = frequency_table[bucketed_keys[order]]
                return counts

            slices = _iter_block_slices(block["payload"][0].as_py())
            return pa.Table.from_batches(
                [transform(batch, get_doc_frequencies) for batch in slices]
            )

        partial_counts = flat_map_rows(self.rows, count_block_keys, _COUNTS_SCHEMA)
        global_counts = partial_counts.groupBy("address").applyInArrow(
            _aggregate_key_counts, _COUNTS_SCHEMA
        )
        return cogroup_with_messages(self.rows, global_counts, transform_block, schema)


def store_in_blocks(
    df: DataFrame,
    block_bytes: int,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> Blocks:
    """Serialize `df` into compressed blocks, each with about `block_bytes` of binary `text`."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in slice_batches(batches, max_bytes=block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            size = pc.sum(pc.binary_length(batch["text"]), min_count=0).as_py()
            yield pa.record_batch(
                {"size": [size], "payload": [sink.getvalue().to_pybytes()]}
            )

    serialized_df = df.mapInArrow(serialize_blocks, "size long, payload binary")
    stored_df = store(
        serialized_df.withColumn("block", F.monotonically_increasing_id())
    )
    return Blocks(
        stored_df.select("block", "payload"),
        stored_df.agg(F.sum("size")).first()[0] or 0,
    )


def deserialize_block(payload: bytes) -> pa.RecordBatch:
    """Deserialize a block's Arrow IPC payload into a record batch."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload, options=options).read_next_batch()


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each row and flatten the results. Intended for a few large rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from func(batch.slice(i, 1).to_pylist()[0]).to_batches()

    return df.mapInArrow(map_batches, schema)


def cogroup_with_messages(
    df: DataFrame,
    parcels: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each `block` of `df` and the messages in `parcels` addressed to it."""
    return (
        df.groupBy("block")
        .cogroup(parcels.groupBy("address"))
        .applyInArrow(func, schema)
    )


def text_digest() -> Column:
    """Return the binary SHA-256 hash of `text` as a `digest` column."""
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _iter_block_slices(payload: bytes) -> Iterator[pa.RecordBatch]:
    return slice_batches([deserialize_block(payload)], max_bytes=_SLICE_BYTES)


def _aggregate_key_counts(parcels: pa.Table) -> pa.Table:
    partial_counts = decode_messages(parcels, "key", "holders")
    key_ranks = dense_ranks(partial_counts["key"])
    totals = np.bincount(key_ranks, partial_counts["holders"].astype(float))[key_ranks]
    is_shared = totals > 1
    shared_counts = {
        "key": partial_counts["key"][is_shared],
        "holders": totals[is_shared],
    }
    return encode_messages(
        parcels["address"][0].as_py(),
        get_record_senders(parcels)[is_shared],
        shared_counts,
    )
