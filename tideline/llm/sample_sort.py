"""Distributed sample sort that range-partitions the records of all blocks, one task per range."""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideline.llm.arrays import dense_ranks, lengths_to_offsets
from tideline.llm.blocks import flat_map_rows
from tideline.llm.parcels import (
    Records,
    build_message_schema,
    select,
    get_record_senders,
    decode_messages,
    encode_messages,
)

RANGE_RECORDS = 2**18
# Limits the collected sample to 200 MB and the broadcast splitters to 8 MB.
MAX_RANGES = 2**17
_SAMPLES_PER_RANGE = 24


class SampleSort(NamedTuple):
    """A sort of at most `size` records with `fields`, extracted from `rows` by `records_of`.

    `keys_of` maps any n records to order-preserving integer sort keys less than n. The ranges are
    sorted in `waves` passes, so that only a fraction of the records is on disk at a time.
    """

    rows: DataFrame
    size: int
    fields: Sequence[str]
    records_of: Callable[[dict], Records]
    keys_of: Callable[[Records], np.ndarray]
    waves: int = 1

    def map_ranges(
        self,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
        persist: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `func` to each range's messages and persist the result.

        Records that compare equal are assigned to the same range.
        """
        rows, _, fields, extract_records, compute_keys, num_waves = self
        broadcast_splitters = rows.sparkSession.sparkContext.broadcast(
            self._splitters()
        )

        def partition_records(wave: int, row: dict) -> pa.Table:
            splitters = broadcast_splitters.value
            records = extract_records(row)
            keys = compute_keys(
                {f: np.concatenate([splitters[f], records[f]]) for f in fields}
            )
            splitter_keys, record_keys = np.split(keys, [len(splitters[fields[0]])])
            range_ids = lengths_to_offsets(
                np.bincount(splitter_keys, minlength=len(keys))
            )[record_keys]
            wave_indices = np.flatnonzero(range_ids % num_waves == wave)
            return encode_messages(
                row["block"], range_ids[wave_indices], select(records, wave_indices)
            )

        def run_wave(wave: int) -> DataFrame:
            messages = flat_map_rows(
                rows, partial(partition_records, wave), build_message_schema(*fields)
            )
            return persist(messages.groupBy("address").applyInArrow(func, schema))

        return reduce(DataFrame.union, map(run_wave, range(num_waves)))

    def ranks(self, persist: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return persisted messages, addressed by block, with the record rank at each `place`.

        Ranks follow the sort order and tie for equal records, but are not dense. A message's
        sender is the base rank of its range, and its records' ranks are relative to that base.
        """
        _, size, fields, _, compute_keys, _ = self

        def rank_range(messages: pa.Table) -> pa.Table:
            records = decode_messages(messages, *fields)
            rank_records = {"place": records["place"], "rank": compute_keys(records)}
            return encode_messages(
                messages["address"][0].as_py() * size,
                get_record_senders(messages),
                rank_records,
            )

        return self.map_ranges(
            rank_range, build_message_schema("place", "rank"), persist
        )

    def _splitters(self) -> Records:
        rows, size, fields, extract_records, compute_keys, _ = self
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_ranges = min(max(math.ceil(size / RANGE_RECORDS), parallelism), MAX_RANGES)

        def sample_block(row: dict) -> pa.Table:
            records = extract_records(row)
            random_values = np.random.default_rng(row["block"]).random(
                len(records["place"])
            )
            indices = np.flatnonzero(
                random_values * size < num_ranges * _SAMPLES_PER_RANGE
            )
            return encode_messages(
                row["block"], np.zeros_like(indices), select(records, indices)
            )

        sampled = decode_messages(
            flat_map_rows(rows, sample_block, build_message_schema(*fields)).toArrow(),
            *fields
        )
        order = np.argsort(compute_keys(sampled))
        return select(sampled, order[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])


def decode_ranks_by_position(messages: pa.Table) -> np.ndarray:
    """Decode a block's `SampleSort.ranks` messages into an array indexed by `place`.

    The block's `place` values must be contiguous and start at 0.
    """
    records = decode_messages(messages, "place", "rank")
    ranks = np.empty(len(records["rank"]), np.uint64)
    ranks[records["place"].view(np.int64)] = (
        get_record_senders(messages).view(np.uint64) + records["rank"]
    )
    return ranks


def compute_tuple_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Return `SampleSort` keys that order records lexicographically by `columns`."""
    return dense_ranks(*columns)
