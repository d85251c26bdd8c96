"""Remove passages that an earlier document already holds.

A passage counts as repeated when a window of ``window`` consecutive words also
starts in a document with a smaller id. Hashing every window of the corpus
would move several times its size, so candidates come from anchors: short word
runs hashed only at places of a difference cover modulo seven. Any two equal
windows share an anchor at the same distance from their starts, whatever their
places in their texts. Around shared anchors the match is extended to whole
windows, and only these are compared between documents.

Documents are dealt into packs by a hash of their id, and hashes into buckets
by value, so neither depends on how often a text, source or passage occurs. A
pack sends each distinct hash once per bucket and gets one bit back for it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolift.llm.words import Words, covered

PERIOD = 7
#: Every difference modulo seven occurs between two of these places.
COVER = np.isin(np.arange(PERIOD), [0, 1, 3])
#: Characters of text in a pack, and behind the hashes of a bucket.
PACK_CHARS, BUCKET_CHARS = 4_000_000, 16_000_000
NO_ID = np.iinfo(np.int64).max

MESSAGE = "bucket long, pack long, hashes binary, ids binary"


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("id").combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _ordered(table: pa.Table) -> pa.Table:
    """Rows of a pack in one order, however the shuffle delivered them."""
    return table.sort_by([("id", "ascending"), ("text", "ascending")])


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte, high bytes together, which compresses well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _messages(pack: int, hashes: np.ndarray, ids: np.ndarray | None, buckets: int) -> list[tuple]:
    """Sorted hashes dealt into the buckets that they fall into, in order."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = [*np.flatnonzero(np.diff(bucket, prepend=np.uint64(2**64 - 1))), len(hashes)]
    return [
        (int(bucket[lo]), pack, hashes[lo:hi].tobytes(), None if ids is None else _planes(ids[lo:hi]))
        for lo, hi in zip(cuts, cuts[1:])
    ]


def _table(rows: list[tuple]) -> pa.Table:
    kinds = [("bucket", pa.int64()), ("pack", pa.int64()), ("hashes", pa.binary()), ("ids", pa.binary())]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], names=[n for n, _ in kinds])


def _replies(table: pa.Table, hashes: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits that the buckets sent back for a pack's sorted hashes, and the pack's note to itself."""
    rows = sorted(zip(table.column("bucket").to_pylist(), table.column("hashes").to_pylist(), table.column("ids").to_pylist()))
    bits = [np.unpackbits(np.frombuffer(data, np.uint8), count=int.from_bytes(size, "little")) for b, data, size in rows if b >= 0]
    note = next((np.frombuffer(data, np.uint8) for b, data, _ in rows if b < 0), np.zeros(0, np.uint8))
    return np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool), note


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Cut every word that lies in a window also found in a document with a smaller id.

    Returns all rows and columns of ``documents``, with the words cut from
    ``text`` (each with the white space after it), and adds ``n_words`` and
    ``n_removed``, which replace columns of these names. Windows are judged on
    the texts as given, not on what is left of them. Ids are integers; a null id
    counts as larger than any other, and rows that share an id keep each other's
    passages. A null text stays null and has no words. ``window`` is at least
    seven; equality of windows is that of 64-bit hashes.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    rest = [c for c in documents.columns if c not in (doc_id, text, "n_words", "n_removed")]
    chars = documents.agg(F.sum(F.length(text))).first()[0] or 0
    packs, buckets = max(1, math.ceil(chars / PACK_CHARS)), max(1, math.ceil(chars / BUCKET_CHARS))
    anchor = window - PERIOD + 1
    rows = documents.select(
        F.pmod(F.xxhash64(F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text))), F.lit(packs)).alias("pack"),
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"),
        F.struct(F.lit(0).alias(""), *(F.col(c) for c in rest)).alias("rest"),
    )

    def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
        at, key = words.windows(anchor)
        chosen = COVER[(at - words.first[words.text[at]]) % PERIOD]
        return at[chosen], key[chosen]

    def send_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes = np.unique(anchors(Words(_ordered(table).column("text").combine_chunks()))[1])
        return _table(_messages(key[0].as_py(), hashes, None, buckets))

    def match_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """One bit for each hash: does another pack hold it too?"""
        parts = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        found = np.sort(np.concatenate(parts))
        found = np.unique(found[1:][found[1:] == found[:-1]])
        return answer(table, parts, [np.isin(p, found, assume_unique=True) for p in parts])

    def answer(table: pa.Table, parts: list, bits: list) -> pa.Table:
        return _table([
            (b, p, np.packbits(x).tobytes(), len(x).to_bytes(8, "little"))
            for b, p, x in zip(table.column("bucket").to_pylist(), table.column("pack").to_pylist(), bits)
        ])

    def send_windows(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        """Extend shared anchors to whole windows and send these with the smallest id that holds them."""
        table = _ordered(table)
        words = Words(table.column("text").combine_chunks())
        at, hashes = anchors(words)
        distinct, inverse = np.unique(hashes, return_inverse=True)
        elsewhere, _ = _replies(replies, len(distinct), buckets)
        if not len(distinct):
            return _table([])
        first, last = np.full(len(distinct), len(table)), np.full(len(distinct), -1)
        np.minimum.at(first, inverse, words.text[at])
        np.maximum.at(last, inverse, words.text[at])
        shared = at[(elsewhere | (first < last))[inverse]]
        begin = np.maximum(shared - PERIOD + 1, 0)
        near = covered(begin, shared - begin + 1, len(words))
        starts, keys = words.windows(window)
        chosen = near[starts]
        hashes, smallest = _smallest(keys[chosen], _ids(table)[words.text[starts[chosen]]])
        pack = key[0].as_py()
        note = (-1 - pack, pack, np.packbits(chosen).tobytes(), None)
        return _table([note, *_messages(pack, hashes, smallest, buckets)])

    def match_windows(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """One bit for each window: does another pack hold it in a document with a smaller id?"""
        if key[0].as_py() < 0:
            return table.select(["bucket", "pack", "hashes", "ids"])
        parts = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        ids = [_from_planes(x) for x in table.column("ids").to_pylist()]
        found, smallest = _smallest(np.concatenate(parts), np.concatenate(ids))
        return answer(table, parts, [smallest[np.searchsorted(found, p)] < i for p, i in zip(parts, ids)])

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        table = _ordered(table)
        column = table.column("text").combine_chunks()
        words = Words(column)
        removed = np.zeros(len(words), bool)
        earlier, note = _replies(replies, 0, buckets)
        if len(earlier):
            starts, keys = words.windows(window)
            chosen = np.unpackbits(note, count=len(starts)).astype(bool)
            starts, keys = starts[chosen], keys[chosen]
            ids = _ids(table)[words.text[starts]]
            found, smallest = _smallest(keys, ids)
            place = np.searchsorted(found, keys)
            removed = covered(starts[earlier[place] | (smallest[place] < ids)], window, len(words))
        return pa.table({
            "id": table.column("id"), "text": _without(column, words, removed), "rest": table.column("rest"),
            "n_words": pa.array(np.diff(words.first), pa.int64()), "n_removed": pa.array(words.per_text(removed), pa.int64()),
        })

    by_bucket, by_pack = (lambda df: df.groupBy("bucket")), (lambda df: df.groupBy("pack"))
    shared = by_bucket(by_pack(rows).applyInArrow(send_anchors, MESSAGE)).applyInArrow(match_anchors, MESSAGE)
    windows = by_pack(rows).cogroup(by_pack(shared)).applyInArrow(send_windows, MESSAGE)
    earlier = by_bucket(windows).applyInArrow(match_windows, MESSAGE)
    schema = StructType([rows.schema[c] for c in ("id", "text", "rest")]).add("n_words", "long").add("n_removed", "long")
    out = by_pack(rows).cogroup(by_pack(earlier)).applyInArrow(cut, schema)
    named = {doc_id: F.col("id").cast(documents.schema[doc_id].dataType), text: F.col("text")}
    kept = [named.get(c, F.col("rest").getField(c)).alias(c) for c in documents.columns if c in (doc_id, text, *rest)]
    return out.select(*kept, "n_words", "n_removed")


def _smallest(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, each with the smallest of its ids."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return hashes[new], ids[new]


def _without(column: pa.Array, words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the white space after each."""
    if not removed.any():
        return column.cast(pa.string())
    until = np.r_[words.start[1:], len(words.data)]
    until = np.minimum(until, words.bounds[1:][words.text])
    gone = covered(words.start[removed], (until - words.start)[removed], len(words.data))
    size = np.r_[0, np.cumsum(~gone)][words.bounds]
    data = pa.py_buffer(words.data[~gone].tobytes())
    whole = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(size.astype(np.int64).tobytes()), data)
    return pa.compute.if_else(column.is_valid(), whole, pa.scalar(None, pa.large_string())).cast(pa.string())
