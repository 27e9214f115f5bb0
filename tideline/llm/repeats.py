"""Exact substring deduplication across documents (Lee et al., "Deduplicating training data").

Identical windows are adjacent in the suffix array, so comparing adjacent prefixes groups them into
runs. Within a run, the window is removed from all but the earliest document. Sorting shuffles about
100 bytes per suffix, so three steps first reduce the input without changing the result:

1. Use hashes to filter out text that provably shares no window with another text.
2. Deduplicate identical passages, indexing each only for the earliest document that contains it.
3. Filter again, because deduplication leaves many windows unique.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import from_binary, ragged_arange, run_starts
from tideline.llm.blocks import (
    Blocks,
    cogroup_with_messages,
    store_in_blocks,
    text_digest,
    deserialize_block,
)
from tideline.llm.hashing import hash_windows
from tideline.llm.parcels import (
    Records,
    build_message_schema,
    decode_messages,
    encode_messages,
)
from tideline.llm.screening import find_shared_excerpts, trim_to_shared_excerpts
from tideline.llm.suffix_array import map_sorted_suffixes
from tideline.llm.workspace import workspace
from tideline.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_SUFFIX_BLOCK_BYTES = 3 * 2**17


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from `text` every `window`-byte substring that also occurs under a lower `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` (`start`,
    `stop`) and the remaining bytes in `kept`, which may end mid-character. Windows are matched
    against the original text and never cross document boundaries. Null text is treated as empty,
    and texts shorter than a window are unchanged. Rows with the same ID are not deduplicated
    against each other, and null IDs sort last. Other columns are ignored. Adjacent prefixes are
    compared by 64-bit fingerprints.
    """
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("owner")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    rows = docs.select(F.col("doc_id").cast("long"), owner, text).select(
        "*", text_digest()
    )
    with workspace(docs.sparkSession) as persist:
        removals = persist(
            _find_spans_to_remove(rows.where(F.length("text") >= window), window)
        )
    joined = rows.join(removals, "digest", "left")
    return joined.select(
        "doc_id", "text", _get_removed_spans(F.length("text")).alias("spans")
    ).mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    )


def _find_spans_to_remove(rows: DataFrame, window: int) -> DataFrame:
    """Return the `first_owner` of each text `digest` and the `spans` to remove from that owner."""
    excerpts = find_shared_excerpts(_deduplicate_by_digest(rows), window).select(
        F.col("digest").alias("text_digest"), "owner", "start", "text", text_digest()
    )
    passages = store_in_blocks(
        trim_to_shared_excerpts(_deduplicate_by_digest(excerpts), window),
        _SUFFIX_BLOCK_BYTES,
    )
    passage_spans = materialize(
        _with_first_owners(excerpts, _find_repeated_spans(passages, window))
    )
    bounds = [
        (F.col("start") + F.col("span")[field]).alias(field)
        for field in ("start", "stop")
    ]
    text_spans = (
        excerpts.select(
            "digest", "text_digest", "owner", "start", F.length("text").alias("length")
        )
        .join(passage_spans, "digest")
        .withColumn("span", F.explode(_get_removed_spans(F.col("length"))))
        .groupBy(F.col("text_digest").alias("digest"))
        .agg(F.collect_list(F.struct(*bounds)).alias("spans"))
    )
    return _with_first_owners(rows, text_spans)


def _deduplicate_by_digest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(
        F.min("owner").alias("owner"), F.first("text").alias("text")
    )


def _with_first_owners(rows: DataFrame, spans: DataFrame) -> DataFrame:
    first_owners = rows.groupBy("digest").agg(F.min("owner").alias("first_owner"))
    return first_owners.join(spans, "digest", "left")


def _get_removed_spans(length: Column) -> Column:
    """Return `spans` for the content's first owner and a full-length span for later owners."""
    full_span = F.array(F.struct(F.lit(0), length)).cast(_SPANS_TYPE)
    return F.when(F.col("owner") > F.col("first_owner"), full_span).otherwise(
        F.col("spans")
    )


def _find_repeated_spans(passages: Blocks, window: int) -> DataFrame:
    """Return, per passage `digest`, the `spans` that also occur in a passage with a lower owner.

    The blocks contain passage excerpts, each with its `start` offset in the passage.
    """

    def build_window_records(rows: pa.RecordBatch) -> Records:
        texts = from_binary(rows["text"])
        positions = ragged_arange(texts.offsets[:-1], texts.lengths - window + 1)
        return {
            "place": positions.values,
            "owner": np.repeat(rows["owner"].to_numpy(), positions.lengths),
            "prefix": hash_windows(texts.values, window)[positions.values],
        }

    def to_spans(block: pa.Table, messages: pa.Table) -> pa.Table:
        positions = np.sort(decode_messages(messages, "place")["place"].view(np.int64))
        return _group_spans_by_passage(
            deserialize_block(block["payload"][0].as_py()), positions, window
        )

    schema = f"{build_message_schema('place')}, prefix long, owner long"
    candidates = materialize(
        map_sorted_suffixes(
            passages,
            window,
            build_window_records,
            ["owner", "prefix"],
            _compare_adjacent_suffixes,
            schema,
        )
    )
    boundary_runs = candidates.where("prefix IS NOT NULL")
    first_owners = materialize(
        boundary_runs.groupBy("prefix").agg(F.min("owner").alias("first_owner"))
    )
    boundary_repeats = (
        boundary_runs.join(first_owners, "prefix")
        .where("owner > first_owner")
        .drop("first_owner")
    )
    repeats = candidates.where("prefix IS NULL").unionByName(boundary_repeats)
    excerpt_spans = cogroup_with_messages(
        passages.rows, repeats, to_spans, f"digest binary, spans {_SPANS_TYPE}"
    )
    return excerpt_spans.groupBy("digest").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )


def _compare_adjacent_suffixes(suffixes: Records) -> pa.Table:
    """Return messages with the positions in a suffix array partition whose run has a lower owner.

    The first and last runs may extend into other partitions. The positions of their lowest owners
    are also emitted, tagged with `prefix` and `owner`. These are duplicates only if another
    partition has a lower owner for the same run.
    """
    owners = suffixes["owner"].view(np.int64)
    prefixes = suffixes["prefix"].view(np.int64)
    is_run_start = run_starts(prefixes)
    run_ids = np.cumsum(is_run_start) - 1
    starts = np.flatnonzero(is_run_start)
    min_owners = np.minimum.reduceat(owners, starts)
    is_repeat = owners > min_owners[run_ids]

    def to_messages(
        mask: np.ndarray, prefix: int | None, owner: int | None
    ) -> pa.Table:
        messages = encode_messages(
            0, suffixes["block"][mask], {"place": suffixes["place"][mask]}
        )
        for name, value in (("prefix", prefix), ("owner", owner)):
            messages = messages.append_column(
                name, pa.array([value] * len(messages), pa.int64())
            )
        return messages

    boundary_messages = [
        to_messages(
            ~is_repeat & (run_ids == run_id),
            prefixes[starts[run_id]],
            min_owners[run_id],
        )
        for run_id in {0, len(starts) - 1}
    ]
    return pa.concat_tables([to_messages(is_repeat, None, None), *boundary_messages])


def _group_spans_by_passage(
    rows: pa.RecordBatch, positions: np.ndarray, window: int
) -> pa.Table:
    offsets = from_binary(rows["text"]).offsets
    run_offsets = np.flatnonzero(run_starts(positions - np.arange(len(positions))))
    row_indices = np.searchsorted(offsets, positions[run_offsets], "right") - 1
    starts = (
        rows["start"].to_numpy()[row_indices]
        + positions[run_offsets]
        - offsets[row_indices]
    )
    stops = starts + np.diff(run_offsets, append=len(positions)) + window - 1
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    span_offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1)).astype(
        np.int32
    )
    return pa.table(
        {
            "digest": rows["digest"],
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = from_binary(batch["text"])
        merged = [_merge(spans or []) for spans in batch["spans"].to_pylist()]
        deduplicated = [
            _without(text, spans) for text, spans in zip(texts.rows(), merged)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "spans": pa.array(merged, batch["spans"].type),
                "kept": pa.array(deduplicated, pa.binary()),
            }
        )


def _merge(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    merged = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    return merged


def _without(text: np.ndarray, spans: list[dict[str, int]]) -> bytes:
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "stop")),
        len(text),
    ]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
