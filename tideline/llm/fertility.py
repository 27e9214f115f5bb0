"""Quality filtering by tokenizer fertility: flag text that public vocabularies encode poorly.

Noise has few characters per token, broken encodings trigger byte fallback, and boilerplate has low
token entropy. Typical values vary by language, so accepted ranges are learned per language from all
of its documents, falling back to per-script ranges.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import Ragged, from_binary, slice_batches, release_memory
from tideline.llm.text_stats import compute_base_counts, detect_dominant_scripts
from tideline.llm.vocabularies import (
    PieceVocabulary,
    RankVocabulary,
    TextEncoder,
    broadcast_encoder,
)
from tideline.llm.words import find_words
from tideline.operators.skew import LookupTable
from tideline.sources.scratch import materialize

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
METRIC_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")

_METRICS_SCHEMA = """
    doc_id long, lang string, script string, n_words long, word_chars long, n_symbols long,
    n_dup_lines long, n_repeat_words long,
    chars_per_token double, fallback_share double, token_entropy double
"""
# Entropy is normalized by the maximum for a text's token count, with the count capped at this value.
_ENTROPY_TOKENS = 256
_SLICE_BYTES = 3 * 2**20


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules require `min_words` words, with at most `max_repeat_percent` in repeated passages.
    A metric's accepted range extends `fence` interquartile ranges beyond the quartiles, and at least
    `min_slack` times the median (`min_fallback_slack` for the fallback share). The range is wider
    for short documents, whose metrics vary more. Learning it takes `min_band_docs` distinct
    documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 1.5
    min_slack: float = 0.08
    min_fallback_slack: float = 0.03
    min_band_docs: int = 30


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the `compute_text_metrics` columns plus `base_failed`, `reasons` and `kept` per row.

    `reasons` lists the metrics outside their accepted range; bounds are inclusive. A row whose
    `lang` is null or too rare uses the ranges for its script, or only the base rules if there are
    none. Null and empty texts fail the base rules. Duplicate rows are each evaluated, but count
    once when learning the ranges.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    metrics_df = materialize(
        compute_text_metrics(docs, vocabularies).withColumn("base_failed", base_failed)
    )
    quartile_lookup = LookupTable(
        _quartiles(metrics_df.where("NOT base_failed"), rules), ["group"]
    )
    enriched_df = metrics_df
    for group_col in ("lang", "script"):
        joined_df = quartile_lookup.join_to(
            enriched_df.withColumn("group", _group(group_col)), "left"
        )
        enriched_df = joined_df.withColumnRenamed("quartiles", f"{group_col}_quartiles")
    quartiles = F.coalesce("lang_quartiles", "script_quartiles")
    outlier_reasons = [
        F.when(_is_outlier(metric, quartiles[metric], rules), metric)
        for metric in METRIC_COLUMNS
    ]
    evaluated_df = enriched_df.select(
        *metrics_df.columns, F.array_compact(F.array(*outlier_reasons)).alias("reasons")
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("reasons") == 0)
    )


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Compute metrics over the full `text` of each row of `docs` (`doc_id`, `lang`, `text`).

    Returns `doc_id`, `lang`, the dominant `script`, and:

    - `n_words` and `word_chars`: the number of whitespace-delimited words and of their code points;
    - `n_symbols`: the number of characters among #*$%&|<>;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words in 8-grams that occur more than once in the text;
    - the three `METRIC_COLUMNS`, averaged over `vocabularies` (SentencePiece or .tiktoken files).

    All metrics are 0 for null or blank text. Other columns are ignored.
    """
    vocab_classes = [
        RankVocabulary if v.endswith(".tiktoken") else PieceVocabulary
        for v in vocabularies
    ]
    encoder_getters = [
        broadcast_encoder(docs.sparkSession, *spec)
        for spec in zip(vocabularies, vocab_classes)
    ]

    def compute_partition_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            yield _compute_batch_metrics(
                batch, [get_encoder() for get_encoder in encoder_getters]
            )
            release_memory()

    column_types = {"doc_id": "long", "lang": "string", "text": "binary"}
    return docs.select(*[F.col(c).cast(t) for c, t in column_types.items()]).mapInArrow(
        compute_partition_metrics, _METRICS_SCHEMA
    )


def _compute_batch_metrics(
    batch: pa.RecordBatch, encoders: Sequence[TextEncoder]
) -> pa.RecordBatch:
    texts = from_binary(batch["text"])
    words = find_words(texts)
    counts = compute_base_counts(texts, words)
    dictionary = words.dictionary()
    vocab_metrics = []
    for encoder in encoders:
        token_ids = encoder.encode(dictionary, words.offsets)
        token_counts = np.maximum(token_ids.lengths, 1)
        fallback_counts = token_ids.count(
            encoder.vocabulary.is_fallback[token_ids.values]
        )
        vocab_metrics.append(
            [
                counts["word_chars"] / token_counts,
                fallback_counts / token_counts,
                _compute_token_entropy(token_ids),
            ]
        )
    keys = {
        "doc_id": batch["doc_id"],
        "lang": batch["lang"],
        "script": detect_dominant_scripts(texts),
    }
    return pa.record_batch(
        keys | counts | dict(zip(METRIC_COLUMNS, np.mean(vocab_metrics, axis=0)))
    )


def _compute_token_entropy(token_ids: Ragged) -> np.ndarray:
    distinct_ids, counts = token_ids.tally()
    row_indices = distinct_ids.row_numbers()
    probabilities = counts / token_ids.lengths[row_indices]
    entropy = np.bincount(
        row_indices, probabilities * np.log2(1 / probabilities), len(token_ids.lengths)
    )
    return entropy / np.log2(np.clip(token_ids.lengths, 2, _ENTROPY_TOKENS))


def _group(group_col: str) -> Column:
    return F.concat(F.lit(f"{group_col} "), group_col)


def _quartiles(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute exact quartiles per group. Rounding limits the distinct values a task must count."""
    quartiles = [
        F.percentile(F.round(metric, 3), [0.25, 0.5, 0.75]).alias(metric)
        for metric in METRIC_COLUMNS
    ]
    return (
        metrics_df.select("lang", "script", "word_chars", *METRIC_COLUMNS)
        .distinct()
        .withColumn(
            "group",
            F.explode(F.array_compact(F.array(_group("lang"), _group("script")))),
        )
        .groupBy("group")
        .agg(F.count("*").alias("documents"), F.struct(*quartiles).alias("quartiles"))
        .where(F.col("documents") >= rules.min_band_docs)
        .drop("documents")
    )


def _is_outlier(metric: str, quartiles: Column, rules: QualityRules) -> Column:
    """Flag values that signal poor quality: high fallback, low entropy, high or low token length."""
    q1, median, q3 = (quartiles[i] for i in range(3))
    is_fallback = metric == "fallback_share"
    min_slack = (
        F.lit(rules.min_fallback_slack) if is_fallback else rules.min_slack * median
    )
    short_doc_factor = F.sqrt(1 + F.try_divide(F.lit(2 * rules.min_words), "n_words"))
    slack = F.greatest(rules.fence * (q3 - q1), min_slack) * short_doc_factor
    too_low = F.col(metric) < q1 - slack
    too_high = F.col(metric) > q3 + slack
    return {
        "chars_per_token": too_low | too_high,
        "fallback_share": too_high,
        "token_entropy": too_low,
    }[metric]
