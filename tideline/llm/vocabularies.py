"""Word-by-word tokenization with a public vocabulary, encoding each distinct word only once."""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from tideline.llm.arrays import Ragged, from_binary, lengths_to_offsets

# Pre-tokenization pattern, applied before the BPE merges of a .tiktoken rank file.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are always stored as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

_WORDS_PER_BATCH = 2_000


class Vocabulary(Protocol):
    """A tokenizer that can encode each word independently of its context."""

    def encode(self, words: Sequence[str]) -> Ragged:
        """Return one row of token ids per word."""


class WordVocabulary:
    """A `tokenizers` model that discards whitespace, so a text can be encoded word by word."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        sample_text = " Two words,\n\tand  more "
        expected_ids = self._tokenizer.encode(sample_text, add_special_tokens=False).ids
        if expected_ids != self.encode(sample_text.split()).values.tolist():
            raise ValueError(
                "this tokenizer encodes white space, so it can't go word by word"
            )

    def encode(self, words: Sequence[str]) -> Ragged:
        """Return one row of token ids per word."""
        encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.array([start for start, _ in encoded.offsets], np.int64)
        word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        return Ragged(
            np.array(encoded.ids, ID_TYPE), np.searchsorted(token_starts, word_starts)
        )


class PieceVocabulary:
    """A SentencePiece model. `is_fallback` marks the ids of byte-fallback tokens."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.is_fallback = np.array(self._model.is_byte(list(range(len(self._model)))))

    def encode(self, words: Sequence[str]) -> Ragged:
        """Return one row of token ids per word."""
        return _to_ragged(self._model.encode(list(words), num_threads=1))


class RankVocabulary:
    """A .tiktoken rank file. `is_fallback` marks the ids of tokens with a partial character."""

    def __init__(self, content: bytes):
        entries = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.is_fallback = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            self.is_fallback[rank] = token.decode(errors="ignore").encode() != token

    def encode(self, words: Sequence[str]) -> Ragged:
        """Return one row of token ids per word, encoding each with a leading space."""
        return _to_ragged(
            [self._encoding.encode_ordinary(" " + word) for word in words]
        )


class TextEncoder:
    """Encodes batches of texts, caching encoded words until the cache reaches `cache_bytes`."""

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int = 64 * 2**20):
        self.vocabulary = vocabulary
        self._cache_bytes = cache_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, words: pa.DictionaryArray, text_offsets: np.ndarray) -> Ragged:
        """Return one row of token ids per text, given all words in order and each text's offset."""
        token_ids = from_binary(
            self._ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        return Ragged(token_ids.values, token_ids.offsets[text_offsets])

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Look up the cached words in the batch, not the reverse, to build the smaller hash table.
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, *self._encode_new(new_words)])
        if self._words.nbytes + self._ids.nbytes < self._cache_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> Iterator[pa.Array]:
        decoded = (
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        )
        while batch := list(islice(decoded, _WORDS_PER_BATCH)):
            yield self.vocabulary.encode(batch).to_binary()


def broadcast_encoder(
    spark: SparkSession, path: str, vocabulary_factory: Callable[[bytes], Vocabulary]
) -> Callable[[], TextEncoder]:
    """Broadcast a vocabulary file and return a function that tasks call to get its encoder.

    Workers retain broadcast values between tasks, so the encoder and its cache are reused.
    """
    broadcast = spark.sparkContext.broadcast({"content": read_vocabulary(path)})

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(
                vocabulary_factory(broadcast.value["content"])
            )
        return broadcast.value["encoder"]

    return get_encoder


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file. A bare file name is resolved against `$TOKENIZER_DIR`."""
    base_dir = "" if os.path.dirname(path) else os.environ["TOKENIZER_DIR"]
    return Path(base_dir, path).read_bytes()


def _to_ragged(rows: list[list[int]]) -> Ragged:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return Ragged(
        np.fromiter(chain.from_iterable(rows), ID_TYPE), lengths_to_offsets(lengths)
    )
