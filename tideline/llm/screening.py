"""Prefilter texts to the excerpts that may share a byte window with another text.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings. Identical
windows have identical anchors, so a window whose anchor occurs in no other text must be unique.
Adjacent windows usually share a short anchor, which makes a first pass over all the data cheap. A
second pass with window-length anchors trims the remaining excerpts. There are no false negatives:
every shared window is retained.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideline.llm.arrays import Ragged, from_binary, ragged_arange, run_starts
from tideline.llm.blocks import DocFrequencyLookup, store_in_blocks
from tideline.llm.hashing import mix64, hash_windows_fast
from tideline.llm.workspace import workspace

_EXCERPTS_SCHEMA = "digest binary, owner long, start long, text binary"
_KEYS_PER_BLOCK = 2**19
# Excerpts are also split by content-defined chunking, so near duplicates yield identical excerpts.
_MEAN_WINDOWS = 512
_MIN_WINDOWS = 64
_MAX_WINDOWS = 2**16


class _Anchors(NamedTuple):
    """Runs of windows that share an anchor: their `keys` per text and start and stop offsets."""

    keys: Ragged
    starts: np.ndarray
    stops: np.ndarray


def find_shared_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Return candidate excerpts of `texts` (`digest`, `owner`, binary `text`) with `start` offsets.

    Any window shared by two texts is fully contained in one excerpt of each. Every text must be at
    least `window` bytes long.
    """
    excerpts = _to_full_text_excerpts(texts)
    for anchor_bytes in sorted({max(window * 2 // 3 // 8 * 8, min(window, 8)), window}):
        excerpts = _screen(
            excerpts, window, anchor_bytes, may_cut=anchor_bytes == window
        )
    return excerpts


def trim_to_shared_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Return excerpts like `find_shared_excerpts`, but in a single pass and without chunking.

    Intended for short texts with high overlap.
    """
    return _screen(_to_full_text_excerpts(texts), window, window, may_cut=False)


def _to_full_text_excerpts(texts: DataFrame) -> DataFrame:
    return texts.selectExpr("digest", "owner", "0L AS start", "text")


def _screen(
    texts: DataFrame, window: int, anchor_bytes: int, may_cut: bool
) -> DataFrame:
    def extract_excerpts(
        batch: pa.RecordBatch, doc_freq: DocFrequencyLookup
    ) -> pa.RecordBatch:
        anchors = _compute_anchors(from_binary(batch["text"]), window, anchor_bytes)
        shared_runs = np.flatnonzero(doc_freq(anchors.keys.values) > 1)
        return _build_excerpts(batch, anchors, shared_runs, window, may_cut)

    bytes_per_key = (window - anchor_bytes + 2) / 2
    with workspace(texts.sparkSession) as persist:
        excerpts = store_in_blocks(
            texts, int(_KEYS_PER_BLOCK * bytes_per_key)
        ).map_with_counts(
            lambda batch: _compute_anchors(
                from_binary(batch["text"]), window, anchor_bytes
            ).keys,
            bytes_per_key,
            extract_excerpts,
            _EXCERPTS_SCHEMA,
        )
        return persist(excerpts)


def _compute_anchors(texts: Ragged, window: int, anchor_bytes: int) -> _Anchors:
    min_hashes = hash_windows_fast(texts.values, anchor_bytes)
    width = 1
    while width <= window - anchor_bytes:
        step = min(width, window - anchor_bytes + 1 - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    is_run_start = run_starts(min_hashes)
    is_run_start[texts.offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    runs = Ragged(min_hashes[starts], np.searchsorted(starts, texts.offsets))
    limits = np.repeat(texts.offsets[1:] - window + 1, runs.lengths)
    stops = np.minimum(np.append(starts[1:], len(min_hashes)), limits)
    in_bounds = starts < stops
    keys = runs.where(in_bounds)
    return _Anchors(
        Ragged(mix64(keys.values), keys.offsets), starts[in_bounds], stops[in_bounds]
    )


def _build_excerpts(
    batch: pa.RecordBatch,
    anchors: _Anchors,
    shared_runs: np.ndarray,
    window: int,
    may_cut: bool,
) -> pa.RecordBatch:
    """Merge adjacent `shared_runs` of windows into excerpts, chunking them if `may_cut` is set."""
    texts = from_binary(batch["text"])
    starts = anchors.starts[shared_runs]
    stops = anchors.stops[shared_runs]
    is_start = starts != np.roll(stops, 1)
    if may_cut:
        splits = np.flatnonzero(
            anchors.keys.values[shared_runs] % np.uint64(_MEAN_WINDOWS) == 0
        )
        is_start[splits[np.diff(starts[splits], prepend=0) >= _MIN_WINDOWS]] = True
        is_start |= (
            starts - np.maximum.accumulate(starts * is_start)
        ) % _MAX_WINDOWS == 0
    starts = starts[is_start]
    stops = stops[np.roll(is_start, -1)] + window - 1
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    positions = ragged_arange(starts, stops - starts)
    return pa.record_batch(
        {
            "digest": batch["digest"].take(row_indices),
            "owner": batch["owner"].take(row_indices),
            "start": batch["start"].to_numpy()[row_indices]
            + starts
            - texts.offsets[row_indices],
            "text": Ragged(
                texts.values[positions.values], positions.offsets
            ).to_binary(),
        }
    )
