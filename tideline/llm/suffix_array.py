"""Build a global suffix array over text blocks with the distributed difference-cover algorithm DC3.

Based on Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006:

1. Sort the triples at the sample positions (those not divisible by three) and name them by rank.
2. Recurse on the string of names, which is two thirds as long, to rank the sample suffixes.
3. Merge in the remaining suffixes: any two suffixes both reach sample positions within two symbols.

Each block is an independent string that exchanges only triples and ranks with other blocks, through
range-partitioned sorts. The recursion stops once a triple of names covers the requested depth. Ties
at that depth are broken randomly, which avoids skew by spreading a very common string over many
range partitions.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideline.llm.arrays import dense_ranks, from_binary, lexicographic_argsort
from tideline.llm.blocks import Blocks, cogroup_with_messages, deserialize_block
from tideline.llm.parcels import (
    Records,
    numbers_from_bytes,
    numbers_to_bytes,
    select,
    get_record_senders,
    decode_messages,
)
from tideline.llm.sample_sort import (
    SampleSort,
    decode_ranks_by_position,
    compute_tuple_sort_keys,
)
from tideline.llm.workspace import workspace
from tideline.sources.scratch import materialize

_TRIPLE_FIELDS = ("first", "second", "third")
# A suffix's position, first two symbols, and ranks at the next positions that are 1 and 2 modulo 3.
_SUFFIX_FIELDS = ("place", "first", "second", "rank_1", "rank_2")
# Merges run in waves because they shuffle the most records, and the widest ones.
_MERGE_WAVES = 2


class _RecursionLevel(NamedTuple):
    """The input strings for one level of the DC3 recursion.

    There are `size` symbols in total, each representing `span` bytes. `read` decodes a block's
    symbols from its payload.
    """

    rows: DataFrame
    read: Callable[[bytes], np.ndarray]
    size: int
    span: int


def map_sorted_suffixes(
    blocks: Blocks,
    depth: int,
    select_suffixes: Callable[[pa.RecordBatch], Records],
    extra_fields: Sequence[str],
    func: Callable[[Records], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each range partition of the suffix array, sorted on the first `depth` bytes.

    `select_suffixes` returns the suffixes to include from a block, as offsets (`place`) into its
    concatenated texts plus any `extra_fields`. Each suffix must be at least `depth` bytes long.
    `func` receives these fields, each suffix's `block`, and the partition index in `stretch`.
    """

    def extract_suffixes(row: dict) -> Records:
        selected = select_suffixes(deserialize_block(row["payload"]))
        records = _build_suffix_records(
            _read_text_symbols(row["payload"]), row["ranks"], selected["place"]
        )
        return records | {
            field: selected[field].astype(np.uint64) for field in extra_fields
        }

    def sort_and_apply(messages: pa.Table) -> pa.Table:
        order = lexicographic_argsort(
            _compute_merge_positions(decode_messages(messages, *_SUFFIX_FIELDS))
        )
        range_ids = np.full(len(order), messages["address"][0].as_py())
        records = decode_messages(messages, "place", *extra_fields) | {
            "block": get_record_senders(messages)
        }
        return func(select(records, order) | {"stretch": range_ids})

    with workspace(blocks.rows.sparkSession) as persist:
        ranked = _with_sample_ranks(
            _RecursionLevel(blocks.rows, _read_text_symbols, blocks.size, span=1), depth
        )
        fields = (*_SUFFIX_FIELDS, *extra_fields)
        suffix_sort = SampleSort(
            ranked,
            blocks.size,
            fields,
            extract_suffixes,
            _compute_merge_positions,
            _MERGE_WAVES,
        )
        return suffix_sort.map_ranges(sort_and_apply, schema, persist)


def _with_sample_ranks(level: _RecursionLevel, depth: int) -> DataFrame:
    """Add a `ranks` column with the ranks of each block's sample suffixes."""

    def append_ranks(block: pa.Table, messages: pa.Table) -> pa.Table:
        return block.append_column(
            "ranks", pa.array([numbers_to_bytes(decode_ranks_by_position(messages))])
        )

    with workspace(level.rows.sparkSession) as persist:
        with workspace(level.rows.sparkSession) as persist_ranks:
            ranks = _build_suffix_sort(_name_triples(level), depth).ranks(persist_ranks)
        return persist(
            cogroup_with_messages(
                level.rows,
                ranks,
                append_ranks,
                "block long, payload binary, ranks binary",
            )
        )


def _name_triples(level: _RecursionLevel) -> _RecursionLevel:
    """Build the next level from the lexicographic names of each block's sample triples."""
    rows, read_symbols, size, span = level
    reduced_size = math.ceil(2 * size / 3)
    if span == 1:
        return _RecursionLevel(rows, _encode_byte_triples, reduced_size, span=3)

    def rank_local_triples(payload: bytes) -> tuple[list[np.ndarray], np.ndarray]:
        triples = _get_sample_triples(read_symbols(payload))
        return triples, dense_ranks(*triples)

    def deduplicate_triples(row: dict) -> Records:
        triples, local_ranks = rank_local_triples(row["payload"])
        unique_indices = np.empty(local_ranks.max(initial=-1) + 1, np.int64)
        unique_indices[local_ranks] = np.arange(len(local_ranks))
        positions = {"place": np.arange(len(unique_indices), dtype=np.uint64)}
        return positions | select(dict(zip(_TRIPLE_FIELDS, triples)), unique_indices)

    def apply_global_ranks(block: pa.Table, messages: pa.Table) -> pa.Table:
        ranks = decode_ranks_by_position(messages)[
            rank_local_triples(block["payload"][0].as_py())[1]
        ]
        return pa.table({"block": block["block"], "payload": [numbers_to_bytes(ranks)]})

    ranks = _build_lexicographic_sort(
        rows, reduced_size, _TRIPLE_FIELDS, deduplicate_triples
    ).ranks(materialize)
    reduced = materialize(
        cogroup_with_messages(
            rows, ranks, apply_global_ranks, "block long, payload binary"
        )
    )
    return _RecursionLevel(reduced, numbers_from_bytes, reduced_size, 3 * span)


def _build_suffix_sort(level: _RecursionLevel, depth: int) -> SampleSort:
    """Build a level's suffix sort: by prefix if three symbols cover `depth`, else by DC3 merge."""
    rows, read_symbols, size, span = level
    key_fields = _TRIPLE_FIELDS[: math.ceil(depth / span)]

    def extract_prefixes(row: dict) -> Records:
        symbols = read_symbols(row["payload"])
        positions = np.arange(len(symbols), dtype=np.uint64)
        padded = _pad_symbols(symbols)
        prefixes = {
            field: padded[i : i + len(symbols)] for i, field in enumerate(key_fields)
        }
        tiebreakers = np.random.default_rng([row["block"], 1]).integers(
            0, 2**24, len(positions), np.uint64
        )
        return {"place": positions, **prefixes, "lot": tiebreakers}

    def extract_suffixes(row: dict) -> Records:
        symbols = read_symbols(row["payload"])
        return _build_suffix_records(symbols, row["ranks"], np.arange(len(symbols)))

    if 3 * span >= depth:
        return _build_lexicographic_sort(
            rows, size, (*key_fields, "lot"), extract_prefixes
        )
    ranked = _with_sample_ranks(level, depth)
    return SampleSort(
        ranked,
        size,
        _SUFFIX_FIELDS,
        extract_suffixes,
        _compute_merge_positions,
        _MERGE_WAVES,
    )


def _build_lexicographic_sort(
    rows: DataFrame,
    size: int,
    fields: Sequence[str],
    extract_records: Callable[[dict], Records],
) -> SampleSort:
    def compute_keys(records: Records) -> np.ndarray:
        return compute_tuple_sort_keys(*(records[field] for field in fields))

    return SampleSort(rows, size, ("place", *fields), extract_records, compute_keys)


def _read_text_symbols(payload: bytes) -> np.ndarray:
    return from_binary(deserialize_block(payload)["text"]).values.astype(np.uint64)


def _encode_byte_triples(payload: bytes) -> np.ndarray:
    """Pack each sample triple into an integer. This preserves order, so no ranking is needed."""
    first, second, third = _get_sample_triples(_read_text_symbols(payload))
    return first << np.uint64(16) | second << np.uint64(8) | third


def _pad_symbols(symbols: np.ndarray) -> np.ndarray:
    return np.concatenate([symbols, np.zeros(2, np.uint64)])


def _get_sample_triples(symbols: np.ndarray) -> list[np.ndarray]:
    padded = _pad_symbols(symbols)
    shifted = (padded[offset : offset + len(symbols)] for offset in range(3))
    return [np.concatenate([column[1::3], column[2::3]]) for column in shifted]


def _build_suffix_records(
    symbols: np.ndarray, sample_ranks: bytes, positions: np.ndarray
) -> Records:
    padded = _pad_symbols(symbols)
    split_indices = [(len(symbols) + 1) // 3]
    ranks_1, ranks_2 = map(
        _pad_symbols, np.split(numbers_from_bytes(sample_ranks), split_indices)
    )
    return {
        "place": positions.astype(np.uint64),
        "first": padded[positions],
        "second": padded[positions + 1],
        "rank_1": ranks_1[(positions + 1) // 3],
        "rank_2": ranks_2[positions // 3],
    }


def _compute_merge_positions(suffixes: Records) -> np.ndarray:
    """Return each suffix's zero-based position in the merged sort order.

    No single sort key orders all three residue classes (position modulo 3), but each pair of
    classes has one. Each suffix is therefore ranked within its own class and one other, then offset
    by the number of suffixes in the third class that precede it.
    """
    residues = suffixes["place"] % np.uint64(3)
    class_indices = [np.flatnonzero(residues == residue) for residue in range(3)]
    positions = np.zeros(len(residues), np.int64)
    # After the listed symbols, the left class is at position 1 and the right at 2, modulo 3.
    for left, right, symbol_fields in (
        (class_indices[0], class_indices[1], ["first"]),
        (class_indices[1], class_indices[2], []),
        (class_indices[2], class_indices[0], ["first", "second"]),
    ):
        indices = np.concatenate([left, right])
        ranks = np.concatenate([suffixes["rank_1"][left], suffixes["rank_2"][right]])
        order = lexicographic_argsort(
            *(suffixes[field][indices] for field in symbol_fields), ranks
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        positions[left] += inverse_order[: len(left)]
        positions[right] += np.cumsum(order < len(left))[inverse_order[len(left) :]]
    return positions
