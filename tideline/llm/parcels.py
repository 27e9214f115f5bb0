"""Batch numeric columns for shuffling, with one message row per sender and destination address."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tideline.llm.arrays import Ragged, from_binary, run_starts

Records = dict[str, np.ndarray]


def build_message_schema(*fields: str) -> str:
    """Return the Spark schema for messages whose records have the given fields."""
    return ", ".join(
        ["address long, sender long, records long", *(f"{f} binary" for f in fields)]
    )


def encode_messages(
    sender: int, addresses: np.ndarray, records: Mapping[str, np.ndarray]
) -> pa.Table:
    """Encode 64-bit `records` into one message per distinct destination address."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), stable=True
    )
    starts = np.flatnonzero(run_starts(addresses[order]))
    offsets = np.append(starts, len(order))
    columns = {
        "address": addresses[order[starts]].astype(np.int64),
        "sender": np.full(len(starts), sender, np.int64),
        "records": np.diff(offsets),
    }
    for field, values in records.items():
        packed = _to_min_width_bytes(values[order])
        columns[field] = Ragged(packed.ravel(), offsets * packed.shape[1]).to_binary()
    return pa.table(columns)


def decode_messages(messages: pa.Table, *fields: str) -> Records:
    """Decode the records of all `messages`, in order, as unsigned 64-bit integers."""
    records = {}
    for field in fields:
        data = from_binary(messages[field])
        widths = data.lengths // messages["records"].to_numpy()
        runs = pairwise([*np.flatnonzero(run_starts(widths)), len(widths)])
        parts = [
            _widen(data.values[data.offsets[a] : data.offsets[b]], widths[a])
            for a, b in runs
        ]
        records[field] = np.concatenate([np.empty(0, np.uint64), *parts])
    return records


def get_record_senders(messages: pa.Table) -> np.ndarray:
    """Return the sender of each record, in the same order as `decode_messages`."""
    return np.repeat(messages["sender"].to_numpy(), messages["records"].to_numpy())


def select(records: Mapping[str, np.ndarray], indexer: np.ndarray) -> Records:
    """Select records by boolean mask or index array."""
    return {field: values[indexer] for field, values in records.items()}


def numbers_to_bytes(values: np.ndarray) -> bytes:
    """Serialize unsigned integers at the smallest byte width that fits all, with a width prefix."""
    packed = _to_min_width_bytes(values)
    return bytes([packed.shape[1]]) + packed.tobytes()


def numbers_from_bytes(data: bytes) -> np.ndarray:
    """Deserialize the output of `numbers_to_bytes`."""
    return _widen(np.frombuffer(data, np.uint8, offset=1), data[0])


def _to_min_width_bytes(values: np.ndarray) -> np.ndarray:
    values = np.ascontiguousarray(values.astype("<u8", copy=False))
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    low_bytes = np.ndarray(len(values), f"V{width}", values, strides=(8,))
    return low_bytes.copy().view(np.uint8).reshape(-1, width)


def _widen(data: np.ndarray, width: int) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) // width, "<u8", padded, strides=(width,))
    return strided_view & np.uint64(256 ** int(width) - 1)
