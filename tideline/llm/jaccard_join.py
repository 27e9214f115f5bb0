"""An exact Jaccard self-join on word shingles (Xiao et al., "Efficient similarity joins", 2008).

Shingles are sorted by ascending document frequency across the corpus. Two similar sets must share
a shingle in their prefixes, so only the prefixes are joined. Length and positional filters prune
the prefix matches, a suffix filter prunes the candidate pairs, and the rest are verified once.
Texts are deduplicated before the join, and `linking` skips pairs that are already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import is_true
from tideline.llm.arrays import Ragged, from_binary, lengths_to_offsets, ragged_arange
from tideline.llm.blocks import DocFrequencyLookup, store_in_blocks, text_digest
from tideline.llm.linking import link_groups, join_pair_attributes
from tideline.llm.words import WORD_PATTERN, ascii_lower, find_words, hash_ngrams
from tideline.llm.workspace import workspace
from tideline.operators.skew import LookupTable
from tideline.sources.scratch import materialize

# A token packs an 8-bit frequency above the shingle's hash, so rare tokens sort first.
_HASH_BITS = np.uint64(56)
_SHINGLE_SETS_SCHEMA = "digest binary, doc_id long, size long, unshared long, prefix array<long>, tokens binary"
_BLOCK_BYTES = 4 * 2**20
_BYTES_PER_WORD = 6
_SUFFIX_FILTER_DEPTH = 2


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts match if their shingle sets have a Jaccard index of at least `min_percent` percent.

    A shingle is `shingle_words` consecutive whitespace-delimited words, with ASCII letters
    lowercased. A shorter text forms a single shingle. Shingles are identified by 56-bit hashes.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def prefix_length(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the prefix length that guarantees a shared token with every matching set."""
        return size * (100 - self.min_percent) // 100 + 1

    def min_overlap(self, size: int, other_size: int) -> int:
        """Return the minimum intersection size for sets of these sizes to match."""
        return -(-self.min_percent * (size + other_size) // (100 + self.min_percent))


def jaccard_components(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum connected id) for each row.

    Full texts are compared, and the threshold is inclusive. A null or blank text has no shingles
    and forms its own component. Every row is a document, even if its id is duplicated. A row with a
    null id matches normally but never supplies the component id. Other columns are ignored.
    """
    joined_df = docs.select("doc_id", text_digest()).join(
        _assign_components(docs, similarity), "digest", "left"
    )
    return joined_df.select(
        "doc_id",
        F.zeroifnull("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row with the minimum `doc_id`, unchanged, per component of `jaccard_components`."""
    canonical_digests = (
        _assign_components(docs, similarity)
        .where("digest = first.digest")
        .select("digest")
    )
    deduplicated_df = (
        docs.where(_has_word())
        .select(text_digest(), "doc_id", F.struct("*").alias("row"))
        .groupBy("digest")
        .agg(F.min_by("row", _precedence_key()).alias("row"))
        .join(canonical_digests, "digest", "left_semi")
    )
    return deduplicated_df.select("row.*").union(docs.where(~_has_word()))


def _has_word() -> Column:
    return is_true(F.col("text").rlike(WORD_PATTERN))


def _precedence_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")


def _assign_components(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Map each non-blank text's `digest` to its set `size` and canonical document (`first`)."""
    with workspace(docs.sparkSession) as persist_result:
        shingle_sets = _build_ordered_shingle_sets(docs, similarity)
        candidates = shingle_sets.where(F.size("prefix") > 0)
        position = (F.col("unshared") + F.col("index")).alias("position")
        postings = candidates.select(
            "*", F.posexplode("prefix").alias("index", "group")
        ).select(
            "group", "node", F.struct("unshared", "size", position).alias("traits")
        )
        components = link_groups(
            postings,
            lambda a, b: _passes_filters(a, b, similarity.min_percent),
            lambda pairs: _verify_candidate_pairs(
                join_pair_attributes(pairs, candidates, "size", "tokens"), similarity
            ),
        )
        assignments = materialize(
            components.find(shingle_sets.select("node", "digest", "doc_id", "size"))
        )
        canonical_docs = LookupTable(
            assignments.groupBy("root").agg(F.min(_precedence_key()).alias("first")),
            ["root"],
        )
        return persist_result(
            canonical_docs.join_to(assignments).select("digest", "size", "first")
        )


def _build_ordered_shingle_sets(
    docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build a frequency-ordered shingle set with a `node` id for each distinct text.

    Shingles unique to one text sort first, and only their count is stored, as `unshared`.
    """
    distinct_texts = (
        docs.where(_has_word())
        .select(
            text_digest(), F.col("doc_id").cast("long"), F.col("text").cast("binary")
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("text").alias("text"))
    )
    with workspace(docs.sparkSession) as persist_result:
        shingle_sets = store_in_blocks(distinct_texts, _BLOCK_BYTES).map_with_counts(
            lambda batch: _hash_shingles(batch, similarity.shingle_words),
            _BYTES_PER_WORD,
            lambda batch, get_doc_frequencies: _sort_shingles_by_frequency(
                batch, get_doc_frequencies, similarity
            ),
            _SHINGLE_SETS_SCHEMA,
        )
        return persist_result(
            shingle_sets.withColumn("node", F.monotonically_increasing_id())
        )


def _hash_shingles(batch: pa.RecordBatch, width: int) -> Ragged:
    word_hashes = find_words(ascii_lower(from_binary(batch["text"]))).hashes()
    offsets = lengths_to_offsets(np.maximum(word_hashes.lengths, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ragged_arange(offsets[:-1], word_hashes.lengths).values] = word_hashes.values
    shingles = hash_ngrams(Ragged(padded, offsets), tuple(range(width)))
    return Ragged(shingles.values >> (np.uint64(64) - _HASH_BITS), shingles.offsets)


def _sort_shingles_by_frequency(
    batch: pa.RecordBatch,
    get_doc_frequencies: DocFrequencyLookup,
    similarity: JaccardSimilarity,
) -> pa.RecordBatch:
    shingles = _hash_shingles(batch, similarity.shingle_words).distinct()
    doc_counts = get_doc_frequencies(shingles.values)
    shared = shingles.where(doc_counts > 1)
    log_frequency = np.minimum(6 * np.log2(doc_counts[doc_counts > 1]), 255).astype(
        np.uint64
    )
    unshared_counts = shingles.lengths - shared.lengths
    prefix_lengths = np.maximum(
        similarity.prefix_length(shingles.lengths) - unshared_counts, 0
    )
    # A set whose prefix has only unshared shingles can't match, so its tokens are dropped.
    tokens = Ragged(log_frequency << _HASH_BITS | shared.values, shared.offsets)
    tokens = tokens.where(np.repeat(prefix_lengths > 0, tokens.lengths)).sorted()
    prefix_indices = ragged_arange(tokens.offsets[:-1], prefix_lengths)
    prefix_tokens = tokens.values[prefix_indices.values].view(np.int64)
    return pa.record_batch(
        {
            "digest": batch["digest"],
            "doc_id": batch["doc_id"],
            "size": shingles.lengths,
            "unshared": unshared_counts,
            "prefix": pa.ListArray.from_arrays(
                prefix_indices.offsets.astype(np.int32), prefix_tokens
            ),
            "tokens": tokens.to_binary(),
        }
    )


def _passes_filters(a: Column, b: Column, min_percent: int) -> Column:
    """Apply the length filter and the positional filter (valid at a pair's first common token)."""
    passes_length = 100 * F.least(a["size"], b["size"]) >= min_percent * F.greatest(
        a["size"], b["size"]
    )
    max_overlap = F.least(a["size"] - a["position"], b["size"] - b["position"])
    return passes_length & (
        (100 + min_percent) * max_overlap >= min_percent * (a["size"] + b["size"])
    )


def _verify_candidate_pairs(
    pairs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [
                from_binary(batch[f"{side}_tokens"], "u8").rows() for side in "ab"
            ]
            sizes = [batch[f"{side}_size"].to_pylist() for side in "ab"]
            is_match = [
                _meets_jaccard_threshold(*pair, similarity)
                for pair in zip(*tokens, *sizes)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    return pairs.mapInArrow(filter_matches, "a long, b long")


def _meets_jaccard_threshold(
    a: np.ndarray,
    b: np.ndarray,
    a_size: int,
    b_size: int,
    similarity: JaccardSimilarity,
) -> bool:
    """Check if two sets match, splitting their shared tokens where the earlier prefix ends."""
    pivot = min(
        tokens[similarity.prefix_length(size) - (size - len(tokens)) - 1]
        for tokens, size in ((a, a_size), (b, b_size))
    )
    a_split = a.searchsorted(pivot, "right")
    b_split = b.searchsorted(pivot, "right")
    min_suffix_overlap = similarity.min_overlap(a_size, b_size) - _count_overlap(
        a[:a_split], b[:b_split]
    )
    suffixes = a[a_split:], b[b_split:]
    if _overlap_upper_bound(*suffixes, _SUFFIX_FILTER_DEPTH) < min_suffix_overlap:
        return False
    return _count_overlap(*suffixes) >= min_suffix_overlap


def _overlap_upper_bound(a: np.ndarray, b: np.ndarray, depth: int) -> int:
    """Compute the suffix filter bound: split at a pivot and sum the shorter length on each side."""
    if not (depth and len(a) and len(b)):
        return min(len(a), len(b))
    mid = len(b) // 2
    lo, hi = (int(a.searchsorted(b[mid], side)) for side in ("left", "right"))
    left_bound = _overlap_upper_bound(a[:lo], b[:mid], depth - 1)
    return left_bound + hi - lo + _overlap_upper_bound(a[hi:], b[mid + 1 :], depth - 1)


def _count_overlap(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))
