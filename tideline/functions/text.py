"""String column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(binary_col).cast("string"))


def trim_and_lower_ascii(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def get_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return a sorted array of the labels whose condition is true."""
    labels = [F.when(conditions[label], label) for label in sorted(conditions)]
    return F.array_compact(F.array(*labels))


def concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the sorted, comma-separated labels whose condition is true, or "" if none match."""
    return F.concat_ws(
        ",", *[F.when(conditions[label], label) for label in sorted(conditions)]
    )
