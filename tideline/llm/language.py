"""Compression-based language identification.

Each language has a raw-content zstandard dictionary, which is just a sample of its text. A text is
compressed once with each dictionary and assigned the language with the smallest output. Matching is
case-insensitive.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import from_binary

UNDETERMINED = "und"
MAX_DICTIONARY_BYTES = 256 * 2**20

# Compress in chunks, or a long text would mostly match against itself instead of the dictionary.
_CHUNK_BYTES = 4096
# Softmax temperature: saving this many bytes makes one language e times as likely as another.
_BYTES_PER_NAT = 1.5


def train_dictionaries(
    docs: DataFrame, excerpts: int = 1024, excerpt_chars: int = 256
) -> dict[str, bytes]:
    """Build a dictionary for each `lang` in `docs` from at most `excerpts` samples of its `text`.

    Texts are hashed into slots per language, and the minimum hash in each slot is sampled. As a
    result, duplicates count once, each task shuffles one excerpt per slot, and the output is
    independent of row order. Rows without a language or text are skipped. Raises `ValueError` if
    the dictionaries might be too large to broadcast.
    """
    text_hash = F.xxhash64("text")
    start = F.pmod(
        F.hash(text_hash), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    )
    excerpt = F.substring("text", start + 1, excerpt_chars)
    max_languages = MAX_DICTIONARY_BYTES // (4 * excerpts * (excerpt_chars + 1))
    samples = (
        docs.select("lang", "text")
        .where(F.col("lang").isNotNull() & (F.col("text") != ""))
        .groupBy("lang", F.pmod(text_hash, excerpts).alias("slot"))
        .agg(F.min_by(excerpt, text_hash).alias("excerpt"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "excerpt"))).alias("slots"))
        .select("lang", F.lower(F.array_join("slots.excerpt", " ")).cast("binary"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(samples) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; use fewer or shorter excerpts"
        )
    return {lang: bytes(sample) for lang, sample in sorted(samples)}


def with_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 6,
) -> DataFrame:
    """Identify the language of each row's full `text`. Adds or replaces these columns:

    - `lang_pred`: the language with the smallest compressed size, with ties broken by name.
    - `score`: its probability, from 0 to 1, based on the differences in compressed size.
    - `margin`: the fraction of bytes saved relative to the runner-up; 1 if there is no runner-up.
    - `lang_accepted`: `lang_pred`, or "und" if the margin is below `min_margin`.

    The result is "und" with a score and margin of 0 if the text is null or has no letters, or if
    `dictionaries` is empty. Duplicate rows get the same prediction.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    @F.arrow_udf("lang string, score double, margin double")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _create_compressor(sample, level)
            for lang, sample in broadcast_dicts.value.items()
        }
        for texts in batches:
            yield _predict_language(texts, compressors)

    prediction = predict_language_udf(
        F.when(F.col("text").rlike(r"\p{L}"), F.make_valid_utf8("text"))
    )
    accepted_lang = F.when(
        prediction["margin"] >= min_margin, prediction["lang"]
    ).otherwise(UNDETERMINED)
    return docs.withColumns(
        {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "margin": prediction["margin"],
            "lang_accepted": accepted_lang,
        }
    )


def _create_compressor(sample: bytes, level: int) -> zstandard.ZstdCompressor:
    # zstandard requires at least eight bytes. Omit headers so that sizes reflect only the text.
    dictionary = zstandard.ZstdCompressionDict(
        sample.ljust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_CHUNK_BYTES,
        dict_size=len(sample),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    column: pa.Array, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> pa.Array:
    texts = from_binary(pc.utf8_lower(column))
    # Two sentinel columns, initialized to infinity, represent "und" and a missing runner-up.
    sizes = np.full((len(column), len(compressors) + 2), np.inf)
    for i, compressor in enumerate(compressors.values()):
        sizes[:, i] = [
            _compute_compressed_size(text, compressor) for text in texts.rows()
        ]
    is_classifiable = (texts.lengths > 0) & bool(compressors)
    sizes[~is_classifiable] = np.inf
    sizes[~is_classifiable, len(compressors)] = 1
    sorted_sizes = np.sort(sizes, axis=1)
    scores = 1 / np.exp((sorted_sizes[:, :1] - sorted_sizes) / _BYTES_PER_NAT).sum(
        axis=1
    )
    margins = 1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]
    languages = pa.array([*compressors, UNDETERMINED]).take(sizes.argmin(axis=1))
    fields = [
        languages,
        pa.array(scores * is_classifiable),
        pa.array(margins * is_classifiable),
    ]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "margin"])


def _compute_compressed_size(
    text: np.ndarray, compressor: zstandard.ZstdCompressor
) -> int:
    starts = range(0, len(text), _CHUNK_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _CHUNK_BYTES])) for start in starts
    )
