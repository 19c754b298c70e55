"""Counts that describe one text: size, symbols, repeated lines and repeated five-word windows."""

from __future__ import annotations

import numpy as np

from bloomcart.llm.spans import IS_SPACE, mixed, row_sums, runs, span_hashes, windows, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5


def found_again(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each value occurs twice or more within its row."""
    keys = hashes ^ mixed(rows.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_stats(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per row: ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, the lines with a word that equal an earlier line; ``n_repeat_words``, the
    words in five-word windows found twice or more in the text, the first one included."""
    n = len(offsets) - 1
    starts, ends, rows = words(data, offsets)
    at, window_hashes = windows(span_hashes(data, starts, ends), rows, WINDOW)
    again = at[found_again(window_hashes, rows[at])]
    repeated = np.zeros(len(starts), bool)
    for k in range(WINDOW):
        repeated[again + k] = True

    line_starts, line_ends = runs(data != 10, offsets)
    word_bytes = np.concatenate(([0], np.cumsum(~IS_SPACE[data])))
    full = word_bytes[line_ends] > word_bytes[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    line_keys = np.unique(np.stack((line_rows.astype(np.uint64), span_hashes(data, line_starts, line_ends))), axis=1)
    distinct = np.bincount(line_keys[0].astype(np.int64), minlength=n)

    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": row_sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": row_sums(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_rows, minlength=n) - distinct,
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
    }
