"""Language-independent statistics for detecting short or repetitive text."""

import numpy as np
import pyarrow as pa

from tideline.llm.arrays import Ragged, SparseTable
from tideline.llm.hashing import chain
from tideline.llm.words import WordSpans, hash_ngrams, is_between

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
NO_SCRIPT = "none"

# The main Unicode letter blocks, as (script, first code point, last code point).
_SCRIPT_BLOCKS = (
    ("latin", 0x00C0, 0x024F),
    ("greek", 0x0370, 0x03FF),
    ("cyrillic", 0x0400, 0x052F),
    ("hebrew", 0x0590, 0x05FF),
    ("arabic", 0x0600, 0x077F),
    ("indic", 0x0900, 0x0DFF),
    ("thai", 0x0E00, 0x0E7F),
    ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF),
)


def compute_base_counts(texts: Ragged, words: WordSpans) -> dict[str, np.ndarray]:
    """Compute `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` per text."""
    is_char_start = texts.values & 0xC0 != 0x80
    is_symbol = np.logical_or.reduce([texts.values == symbol for symbol in SYMBOLS])
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": texts.count(words.in_word & is_char_start),
        "n_symbols": texts.count(is_symbol),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts.rows()], np.int64
        ),
        "n_repeat_words": _count_words_in_repeats(words.hashes()),
    }


def detect_dominant_scripts(texts: Ragged) -> pa.Array:
    """Return the script with the most letters in each text, or `NO_SCRIPT` if none matches."""
    lead_positions = Ragged(np.arange(len(texts.values), dtype=np.int32), texts.offsets)
    lead_positions = lead_positions.where(is_between(texts.values, "\xc2", "\xef"))
    byte1, byte2, byte3 = (
        texts.values.take(lead_positions.values + i, mode="clip").astype(int)
        for i in range(3)
    )
    two_byte_codes = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    code_points = np.where(
        byte1 < 0xE0, two_byte_codes, two_byte_codes << 6 | byte3 & 0x3F
    )
    letter_counts = {NO_SCRIPT: np.zeros(len(texts.lengths), int)}
    for script, low, high in _SCRIPT_BLOCKS:
        letter_counts[script] = lead_positions.count(
            (code_points >= low) & (code_points <= high)
        )
    letter_counts["latin"] += texts.count(is_between(texts.values | 0x20, "a", "z"))
    return pa.array(list(letter_counts)).take(
        np.argmax(list(letter_counts.values()), axis=0)
    )


def _count_duplicate_lines(text: np.ndarray) -> int:
    lines = [
        line for line in text.tobytes().split(b"\n") if line and not line.isspace()
    ]
    return len(lines) - len(set(lines))


def _count_words_in_repeats(word_hashes: Ragged) -> np.ndarray:
    ngrams = hash_ngrams(word_hashes, tuple(range(REPEAT_WINDOW_WORDS)))
    ngrams = Ragged(chain(ngrams.values, ngrams.row_numbers()), ngrams.offsets)
    sorted_ngrams = ngrams.sorted()
    repeated_hashes = sorted_ngrams.values[~sorted_ngrams.run_starts()]
    is_repeated = SparseTable(repeated_hashes, np.ones(len(repeated_hashes), bool))[
        ngrams.values
    ]
    positions = Ragged(np.arange(len(is_repeated)), ngrams.offsets).where(is_repeated)
    # Count only the words that the previous repeated n-gram does not already cover.
    increments = np.minimum(np.diff(positions.values, prepend=0), REPEAT_WINDOW_WORDS)
    increments[positions.offsets[:-1][positions.lengths > 0]] = REPEAT_WINDOW_WORDS
    return np.bincount(
        positions.row_numbers(), increments, len(positions.lengths)
    ).astype(np.int64)
