"""Word tokenization for batches of UTF-8 texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.llm.arrays import Ragged, lengths_to_offsets, ragged_arange
from tideline.llm.hashing import chain, hash_spans

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class WordSpans(NamedTuple):
    """Byte spans of the words in `data`. Text i has the words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return one row of word hashes per text."""
        return Ragged(hash_spans(self.data, self.starts, self.lengths), self.offsets)

    def dictionary(self) -> pa.DictionaryArray:
        """Return all words in order as a dictionary-encoded array."""
        words = Ragged(self.data[self.in_word], lengths_to_offsets(self.lengths))
        return words.to_binary().dictionary_encode()


def word_count(text: Column) -> Column:
    """Count the words in `text`."""
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def find_words(texts: Ragged, in_word: np.ndarray | None = None) -> WordSpans:
    """Find the runs of bytes in the mask `in_word`, which defaults to matching `WORD_PATTERN`."""
    data = texts.values
    if in_word is None:
        in_word = (data != ord(" ")) & ~is_between(data, "\t", "\r")
    is_start, is_end = in_word.copy(), in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_end[:-1] &= ~in_word[1:]
    boundaries = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))]
    is_start[boundaries], is_end[boundaries - 1] = (
        in_word[boundaries],
        in_word[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    lengths = np.flatnonzero(is_end) + 1 - starts
    return WordSpans(
        data, in_word, starts, lengths, np.searchsorted(starts, texts.offsets)
    )


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between `low` and `high`, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def ascii_lower(texts: Ragged) -> Ragged:
    """Convert the ASCII letters in `texts` to lowercase."""
    shift = is_between(texts.values, "A", "Z").view(np.uint8) * np.uint8(
        ord("a") - ord("A")
    )
    return Ragged(texts.values + shift, texts.offsets)


def hash_ngrams(words: Ragged, word_offsets: tuple[int, ...]) -> Ragged:
    """Hash the n-grams given by relative `word_offsets`: (0, 1) for bigrams, (0, 2) to skip one."""
    starts = ragged_arange(
        words.offsets[:-1], np.maximum(words.lengths - word_offsets[-1], 0)
    )
    count = max(len(words.values) - word_offsets[-1], 0)
    hashes = words.values[:count]
    for offset in word_offsets[1:]:
        hashes = chain(
            hashes + np.uint64(offset), words.values[offset : offset + count]
        )
    return Ragged(hashes[starts.values], starts.offsets)
