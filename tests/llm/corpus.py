"""Helpers for building small test corpora. All words, insults and chat turns are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tests.rows import create_df
from tideline.llm.tables import DOCUMENTS
from tideline.sources.datasets import Dataset

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    a b block count digest doc document epoch first group length line lines margin node offset owner
    part piece position queue removed root row score shard size spans start target taken weight
""".split()


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random words of two or three syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"x{n}x" if n in positions else word for n, word in enumerate(words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with conflicting columns from prefixes of (doc_id, text, lang, source)."""
    docs = create_df(spark, DOCUMENTS.schema, rows)
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS` that is missing from `df`."""
    missing_cols = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns({name: F.lit("extra") for name in missing_cols})


def write_table(corpus_dir: Path, table: Dataset, rows: Iterable[tuple]) -> None:
    """Write `rows` as a Parquet table in `corpus_dir`."""
    records = [dict(zip(table.schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
        table.path(corpus_dir),
    )


def find_connected_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_jaccard_predicate(min_percent: int) -> Callable[[set, set], bool]:
    """Return a predicate matching non-empty sets with Jaccard similarity >= `min_percent`."""
    return lambda a, b: bool(a and b) and 100 * len(a & b) >= min_percent * len(a | b)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `tests.rows.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
