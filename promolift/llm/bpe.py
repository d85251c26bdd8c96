"""Byte-level BPE encoding and decoding with a pair occurrence index.

A word's ids do not depend on the words around it, so each partition gathers
its distinct words and encodes them together: an index maps every mergeable
pair to all places where it occurs, the pairs are merged in order of rank, each
everywhere at once, and the places whose neighbours changed are indexed anew. A
merged symbol only forms pairs of a higher rank than its own, so one ascending
pass over the ranks gives what merging word by word would give.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import pre_tokenizers

from promolift.llm.words import slices

#: How a byte-level vocabulary splits text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Unicode white space. A run of other characters, with one space before it, holds whole words.
BLANK = "\t-\r \x85\xa0  -     　"
RUN = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
#: Runs that a worker remembers before it keeps only those of the texts at hand; longer runs than LONG characters are not kept.
REMEMBERED, LONG = 250_000, 64
#: Bytes of text, or of ids, that a worker handles at once. A worker's memory grows with them while new words are merged.
PIECE = 3 << 20


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A vocabulary in the JSON format of the tokenizers library, with its merges."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        symbols = byte_symbols()
        self.bytes = {i: bytes(symbols[c] for c in token) for token, i in vocab.items() if token not in self.added}
        self.bytes |= {i: token.encode() for token, i in self.added.items()}
        self.single = np.zeros(256, np.int64)
        for symbol, byte in symbols.items():
            self.single[byte] = vocab[symbol]
        self.size = max(self.bytes) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.left, self.right = keys // self.size, keys % self.size
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 if it never merges."""
        key = left * self.size + right
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[place] == key) & (left >= 0) & (right >= 0), self.by_key[place], -1)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as little-endian unsigned 32-bit integers."""
        size = np.array([len(w) for w in words], np.int64)
        n, start = int(size.sum()), np.cumsum(size) - size
        # Places are linked to the next and the one before in their word; place n is the end of every word.
        ids = np.r_[self.single[np.frombuffer(b"".join(words), np.uint8)], -1]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[start + size - 1], before[start] = n, n
        rank = self.ranks(ids[:n], ids[after[:n]])
        order = np.argsort(rank, kind="stable")
        order = order[np.searchsorted(rank[order], 0) :]
        active, first = np.unique(rank[order], return_index=True)
        places: defaultdict[int, list] = defaultdict(list)
        for r, at in zip(active.tolist(), np.split(order, first[1:])):
            places[r] = at.tolist()
        queue = active.tolist()
        while queue:
            r = heapq.heappop(queue)
            at = np.array(places.pop(r), np.int64)
            a, b = self.left[r], self.right[r]
            at = at[(ids[at] == a) & (ids[after[at]] == b)]
            if a == b:
                at = self._apart(np.unique(at), after)
            gone = after[at]
            beyond, ahead = after[gone], before[at]
            ids[at], ids[gone] = self.merged[r], -1
            after[at], before[beyond] = beyond, at
            # Only pairs with the new symbol can have changed.
            left = np.concatenate([ahead, at])
            new = self.ranks(ids[left], np.concatenate([ids[at], ids[beyond]]))
            hit = new >= 0
            for rank_, place in zip(new[hit].tolist(), left[hit].tolist()):
                if rank_ not in places:
                    heapq.heappush(queue, rank_)
                places[rank_].append(place)
        left = ids[:n] >= 0
        ends = np.r_[0, np.cumsum(left)][np.r_[start, n]] * 4
        data = ids[:n][left].astype("<u4").tobytes()
        return [data[lo:hi] for lo, hi in zip(ends.tolist(), ends[1:].tolist())]

    def split(self, run: str) -> list[bytes]:
        """The words of a run. The library splits scripts whose letters depend on the Unicode version."""
        if max(run) < "\u0250":
            return [w.encode() for w in WORD.findall(run)]
        return [run[lo:hi].encode() for _, (lo, hi) in self.splitter.pre_tokenize_str(run)]

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping pairs of one symbol, every other one from the left."""
        chosen, used = [], -1
        for place, follows in zip(at.tolist(), after[at].tolist()):
            if place != used:
                chosen.append(place)
                used = follows
        return np.array(chosen, np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        # Texts are cut into runs twice, as the runs of a whole batch take far more memory than its text.
        seen: set[str] = set()
        for text in texts:
            seen.update(self.runs(text))
        if len(self.known) > REMEMBERED:
            self.known = {run: self.known[run] for run in seen & self.known.keys()}
        known = self.known
        known |= {token: i.to_bytes(4, "little") for token, i in self.added.items()}
        missing = seen - known.keys()
        del seen
        words = {run: self.split(run) for run in missing}
        distinct = list(set().union(*words.values()))
        ids = dict(zip(distinct, self.encode_words(distinct))) if distinct else {}
        for run, parts in words.items():
            known[run] = b"".join(map(ids.__getitem__, parts))
        out = [b"".join(map(known.__getitem__, self.runs(text))) for text in texts]
        for run in missing:
            if len(run) > LONG:
                del known[run]
        return out

    def runs(self, text: str) -> list[str]:
        """Cut a text into runs, with the strings of added tokens as runs of their own."""
        out, at = [], 0
        for match in self.special.finditer(text):
            out += RUN.findall(text[at : match.start()])
            out.append(match[0])
            at = match.end()
        return out + RUN.findall(text[at:]) if at else RUN.findall(text)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_LOADED: dict[str, ByteBpe] = {}


def loaded(source: str) -> ByteBpe:
    """One vocabulary for each worker process."""
    if source not in _LOADED:
        _LOADED.clear()
        _LOADED[source] = ByteBpe(source)
    return _LOADED[source]


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(documents: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", n_tokens: str = "n_tokens", keep_text: bool = True) -> DataFrame:
    """Add the token ids of every text.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file on the driver.
    Returns all rows and columns of ``documents``, with ``ids`` (binary,
    little-endian unsigned 32-bit integers) and ``n_tokens``, which replace
    columns of these names; without ``keep_text``, the texts are not carried along.
    Strings of added tokens in a text get their own id,
    as in the tokenizers library. A null text encodes as an empty one.
    """
    dropped = [] if keep_text else [text]
    return _mapped(documents, vocabulary, text, dropped, (ids, "binary"), (n_tokens, "long"),
                   lambda bpe, batch: (x := bpe.encode(batch.column(0).fill_null("").to_pylist()), [len(i) // 4 for i in x]))


def decode_ids(rows: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; null ids decode as an empty text, bytes that are not UTF-8 as U+FFFD."""
    return _mapped(rows, vocabulary, ids, [], (text, "string"), lambda bpe, batch: ([bpe.decode(i or b"") for i in batch.column(0).to_pylist()],))


def _mapped(rows: DataFrame, vocabulary: str, column: str, dropped: list[str], *rest) -> DataFrame:
    *new, run = rest
    source = rows.sparkSession.sparkContext.broadcast(read_text(vocabulary))
    kept = [c for c in rows.columns if c not in [*dropped, *(name for name, _ in new)]]
    packed = rows.select(F.col(column).alias("value"), F.struct(F.lit(0).alias(""), *(F.col(c) for c in kept)).alias("rest"))
    schema = StructType([packed.schema["rest"]])
    for i, (_, kind) in enumerate(new):
        schema = schema.add(f"new{i}", kind)
    kinds = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64()}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(source.value)
        for batch in slices(batches, "value", PIECE):
            made = [pa.array(values, kinds[kind]) for values, (_, kind) in zip(run(bpe, batch), new)]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), *made], schema.names)

    out = packed.mapInArrow(work, schema)
    return out.select(*(F.col("rest").getField(c).alias(c) for c in kept), *(F.col(f"new{i}").alias(name) for i, (name, _) in enumerate(new)))
