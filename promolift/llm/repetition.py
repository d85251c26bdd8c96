"""Quality rules that reject texts which repeat themselves.

A suffix array over the words of each text, built by prefix doubling, gives the
longest common prefix of neighbouring suffixes. Its intervals are the maximal
repeated word sequences. Their spans are united; a text fails if they cover too
much of it, or if one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from promolift.llm.words import LEAD, WHITE, Words, covered, mix, repeated, slices

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, the length of the longest sequence that starts there and occurs elsewhere in its text."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    rank = np.unique(mix(words.hashes ^ mix(words.text.astype(np.uint64))), return_inverse=True)[1]
    last = words.first[1:][words.text]
    levels, step = [rank], 1
    tied = np.flatnonzero(repeated(rank))
    while len(tied):
        # A tied suffix is ordered by what follows; the end of a text comes first.
        after = tied + step
        follows = np.where(after < last[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[tied].astype(np.int64) * (n + 1) + follows
        order = np.argsort(key, kind="stable")
        ranked, whose = key[order], rank[tied[order]]
        new_group = np.r_[True, whose[1:] != whose[:-1]]
        new_key = np.r_[True, ranked[1:] != ranked[:-1]]
        place = np.arange(len(tied))
        # Ranks are the places of the first suffix of each class, so they stay apart from other classes.
        offset = np.maximum.accumulate(np.where(new_key, place, 0)) - np.maximum.accumulate(np.where(new_group, place, 0))
        rank = rank.copy() if step > 1 else _spread(rank)
        rank[tied[order]] = rank[tied[order]] + offset
        levels.append(rank)
        single = new_key & np.r_[new_key[1:], True]
        tied = np.sort(tied[order[~single]])
        step *= 2
    order = np.argsort(rank)
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    a, b, size = left[live], right[live], np.zeros(len(live), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)]) & (a != b)
        same &= np.maximum(a, b) + (1 << level) <= last[left[live]]
        jump = np.where(same, 1 << level, 0)
        a, b, size = a + jump, b + jump, size + jump
    common[live] = size
    out = np.zeros(n, np.int64)
    np.maximum.at(out, left, common)
    np.maximum.at(out, right, common)
    return out


def _spread(rank: np.ndarray) -> np.ndarray:
    """Replace dense ranks by the place of each class in sorted order, which leaves room to split classes."""
    sizes = np.bincount(rank)
    return (np.cumsum(sizes) - sizes)[rank]


def repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line of the text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.unique(np.concatenate([words.bounds[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    if not len(start):
        return np.zeros(words.texts, np.int64)
    end = np.r_[start[1:], len(words.data)]
    end = end - ((words.data[end - 1] == 0x0A) & (end > start))
    full = np.unique(np.searchsorted(start, words.start, "right") - 1)
    start, end = start[full], end[full]
    text = np.searchsorted(words.bounds, start, "right") - 1
    key = mix(words.span_hashes(start, end) ^ mix(text.astype(np.uint64)))
    first = np.unique(key, return_index=True)[1]
    return np.bincount(text, minlength=words.texts) - np.bincount(text[first], minlength=words.texts)


def repetition_features(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_repeat: int = 10,
    max_covered: float = 0.35, max_repeat: int = 60,
) -> DataFrame:
    """Measure and judge every text.

    Returns one row per input row: the id, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``repeat_words`` (words covered by repeated sequences of ``min_repeat``
    words or more), ``longest_repeat``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words, or with more than half of their
    words in repeated windows. ``kept`` is false for those, and where repeated
    sequences cover more than ``max_covered`` of the words or one has more than
    ``max_repeat`` words. A null or empty text has no words and so is not kept.
    Repeated rows are judged alike; other columns are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            n_words = np.diff(words.first)
            lead = np.r_[0, np.cumsum(LEAD[words.data])]
            chars = np.bincount(words.text, lead[words.end] - lead[words.start], words.texts).astype(np.int64)
            symbols = np.r_[0, np.cumsum(np.isin(words.data, SYMBOLS) & ~WHITE[words.data])]
            at, key = words.windows(3)
            twice = at[repeated(mix(key ^ mix(words.text[at].astype(np.uint64))))]
            n_repeat = words.per_text(covered(twice, 3, len(words)))
            run = longest_repeats(words)
            long = np.flatnonzero(run >= min_repeat)
            spans = words.per_text(covered(long, run[long], len(words)))
            longest = np.zeros(words.texts, np.int64)
            np.maximum.at(longest, words.text, run)
            failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
            kept = ~failed & (spans <= max_covered * n_words) & (longest <= max_repeat)
            columns = [n_words, chars, np.diff(symbols[words.bounds]), repeated_lines(words), n_repeat, spans, longest]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(failed), pa.array(kept)],
                ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_words",
                 "longest_repeat", "base_failed", "kept"],
            )

    rows = documents.select(documents[doc_id].alias("id"), documents[text].alias("text"))
    longs = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_words", "longest_repeat")
    schema = StructType([rows.schema["id"], *(StructField(c, LongType()) for c in longs)])
    schema = schema.add("base_failed", "boolean").add("kept", "boolean")
    return rows.mapInArrow(measure, schema).withColumnRenamed("id", doc_id)
