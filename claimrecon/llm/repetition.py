"""Quality rules on repetition inside a text, from a suffix array over its words.

The texts of a batch share one suffix array. Words of different texts are
different symbols, so no repeat crosses a text. Neighbouring suffixes' common
prefixes bound the intervals of repeated substrings; a suffix's longest
neighbour prefix is the longest maximal repeat that starts there, and the
union of those spans is what the text repeats.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimrecon.llm.encoding import batches_by_size, release_memory

SYMBOLS = b"#*$%&|<>"
NOT_WORD_CHARS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of each code point
FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_chars", "longest_repeat"]


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest substring from there that also starts elsewhere.

    Prefix doubling, which sorts only suffixes that are still tied. The ranks
    of every doubling are kept to measure common prefixes afterwards.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros(n, np.int64)

    def starts(ordered: np.ndarray) -> np.ndarray:
        """For each place of a sorted array, where its run of equal values begins."""
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))

    def tied(first: np.ndarray) -> np.ndarray:
        same = first[1:] == first[:-1]
        return np.r_[same, False] | np.r_[False, same]

    order = np.argsort(symbols, kind="stable")
    first = starts(symbols[order])
    rank = np.empty(n, np.int32 if n < 1 << 31 else np.int64)  # one array is kept for every doubling
    rank[order] = first
    levels, open_, width = [rank], order[tied(first)], 1
    while len(open_):
        after = open_ + width
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[open_].astype(np.int64) * (n + 1) + second
        sorting = np.argsort(key, kind="stable")
        open_, key = open_[sorting], key[sorting]
        group, first = rank[open_], starts(key)
        rank = rank.copy()
        rank[open_] = group + first - starts(group)
        levels.append(rank)
        open_, width = open_[tied(first)], width * 2

    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    near = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b = suffixes[near], suffixes[near + 1]
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        ranks = levels[level]
        common += (inside & (ranks[np.minimum(x, n - 1)] == ranks[np.minimum(y, n - 1)])).astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def measure(texts: list[bytes], min_repeat: int) -> np.ndarray:
    """One row of FIELDS per UTF-8 text; repeats shorter than ``min_repeat`` words don't count."""
    out = np.zeros((len(texts), len(FIELDS)), np.int64)
    number, ids, sizes = defaultdict(count().__next__), [], []
    for row, text in enumerate(texts):
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        out[row, :4] = len(words), len(text.translate(None, NOT_WORD_CHARS)), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines))
        ids.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    spelt = list(number)
    chars = np.fromiter((len(word.translate(None, NOT_WORD_CHARS)) for word in spelt), np.int64, len(spelt))
    words = np.concatenate(ids) if ids else np.zeros(0, np.int64)
    sizes = out[:, 0]
    text = np.repeat(np.arange(len(texts)), sizes)
    longest = longest_repeats(text * max(1, len(spelt)) + words)
    longest[longest < min_repeat] = 0
    begin = np.flatnonzero(longest)
    edges = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + longest[begin], minlength=len(words) + 1)
    covered = np.cumsum(edges)[:-1] > 0
    out[:, 4] = np.bincount(text[covered], minlength=len(texts))
    out[:, 5] = np.bincount(text[covered], weights=chars[words[covered]], minlength=len(texts))
    np.maximum.at(out[:, 6], text[begin], longest[begin])
    return out


def repetition(text: Column, min_repeat: int = 5) -> Column:
    """Struct of counts over the whole text; NULL and '' count as no words.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words and repeat_chars
    (inside repeated substrings of ``min_repeat`` words or more), and
    longest_repeat in words.
    """
    @F.arrow_udf(", ".join(f"{name} long" for name in FIELDS))
    def measured(texts: pa.Array) -> pa.Array:
        held = (text.as_py() or b"" for text in texts.cast(pa.binary()))
        rows = [measure(batch, min_repeat) for batch in batches_by_size(held, 2 << 20)] or [np.zeros((0, len(FIELDS)), np.int64)]
        release_memory()
        return pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(rows).T], FIELDS)

    return measured(text)


def base_failed(m: Column, min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Too short, or too many of its words lie in repeated substrings."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])


def keeps(m: Column, max_repeat_chars_percent: int = 20, max_longest_repeat: int = 100) -> Column:
    """The verdict on a text measured by ``repetition``.

    Beyond ``base_failed``, repeats may cover at most the given share of the
    characters in words, and none may be longer than ``max_longest_repeat`` words.
    """
    return (~base_failed(m)
            & (100 * m["repeat_chars"] <= max_repeat_chars_percent * m["word_chars"])
            & (m["longest_repeat"] <= max_longest_repeat))
