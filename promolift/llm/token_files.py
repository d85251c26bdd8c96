"""Token ids of a corpus in compressed binary files.

Ids are coded by a range asymmetric numeral system with static tables. A file
starts with the frequency table that all its blocks share:

    "RANS", table size (4 bytes), table (zlib: symbols, then frequencies)

Each block holds whole documents and decodes on its own, from an offset that
the directory of blocks keeps as a checkpoint:

    CRC-32 of the rest (4), documents, tokens, lanes (8 each), then document
    ids, document lengths, lane states (8 each), and 4-byte words

Token i belongs to lane i modulo lanes, so all lanes advance together. Files and
blocks follow each other in ascending order of document id.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promolift.llm.bpe import BLANK, LONG, byte_symbols, read_text
from promolift.llm.stores import new_file, read_range
from promolift.llm.words import slices

#: Frequencies of a table add up to 2 to this power.
BITS = 20
LANES = 4096
#: Word forms that a worker remembers before it starts afresh.
REMEMBERED = 600_000
BLOCK_TOKENS, FILE_TOKENS = 1 << 20, 4 << 20
LOW, HALF = np.uint64(1 << 31), np.uint64(32)
PIECE = re.compile(f"[^{BLANK}]+")


class WordEncoder:
    """Encode texts with a tokenizer that ignores case and white space, each distinct word form once."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.known: dict[str, bytes] = {}
        self.forms: dict[str, bytes] = {}

    @staticmethod
    def form(piece: str) -> tuple[str, str]:
        """A word in lower case, and the stops after it, which are tokens of their own."""
        if "<|" in piece or not (piece.isascii() or max(piece) < "\u0130"):
            return piece, ""
        piece = piece.lower()
        word = piece.rstrip(".,")
        return (word, piece[len(word) :]) if word[-1:].isalpha() else (piece, "")

    def encode(self, texts: list[str], end: int) -> list[bytes]:
        """Ids of each text and the end id, as little-endian unsigned 32-bit integers."""
        if max(len(self.known), len(self.forms)) > REMEMBERED:
            self.known, self.forms = {}, {"": b""}
        split = [PIECE.findall(t) for t in texts]
        missing = {p: self.form(p) for p in set().union(*split) if p not in self.known}
        new = [w for w in set().union(*missing.values()) if w not in self.forms]
        # Words of plain letters need no normalising or splitting, which take most of the time: the model encodes them at once.
        plain = [w for w in new if w.isalpha() and (w.isascii() or max(w) < "\u0130") and w == w.lower()]
        for word in plain:
            symbols = word if word.isascii() else word.encode().decode("latin-1").translate(self.symbols)
            ids = [token.id for token in self.model.tokenize(symbols)]
            self.forms[word] = pack(f"<{len(ids)}I", *ids)
        others = [w for w in new if w not in self.forms]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.forms[word] = pack(f"<{len(found.ids)}I", *found.ids)
        for piece, (word, stops) in missing.items():
            self.known[piece] = self.forms[word] + self.forms[stops]
        last = end.to_bytes(4, "little")
        out = [b"".join(map(self.known.__getitem__, pieces)) + last for pieces in split]
        for piece in [p for p in missing if len(p) > LONG]:
            del self.known[piece]
        for word in [w for w in new if len(w) > LONG]:
            del self.forms[word]
        return out


_LOADED: dict[str, WordEncoder] = {}


def loaded(source: str) -> WordEncoder:
    """One encoder for each worker process."""
    if source not in _LOADED:
        _LOADED.clear()
        _LOADED[source] = WordEncoder(source)
    return _LOADED[source]


class Table:
    """Symbol frequencies scaled to add up to 2 ** BITS, each at least one."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols, frequencies
        self.begin = np.cumsum(frequencies) - frequencies

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        counts = np.bincount(ids.astype(np.int64))
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        if len(symbols) > 1 << (BITS - 1):
            raise ValueError("too many distinct ids for one table")
        scaled = np.maximum(counts * ((1 << BITS) - len(symbols)) // counts.sum(), 1)
        scaled[np.argmax(scaled)] += (1 << BITS) - scaled.sum()
        return cls(symbols.astype(np.uint64), scaled.astype(np.uint64))

    def to_bytes(self) -> bytes:
        data = zlib.compress(self.symbols.astype("<u4").tobytes() + self.frequencies.astype("<u4").tobytes())
        return b"RANS" + struct.pack("<I", len(data)) + data

    @classmethod
    def read(cls, uri: str) -> tuple[Table, np.ndarray]:
        """The table of a file, and the symbol number of each slot."""
        size = struct.unpack("<I", read_range(uri, 4, 4))[0]
        values = np.frombuffer(zlib.decompress(read_range(uri, 8, size)), "<u4").astype(np.uint64)
        table = cls(*np.split(values, 2))
        return table, np.repeat(np.arange(len(table.symbols)), table.frequencies.astype(np.int64))


def encode_block(table: Table, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    number = np.zeros(int(table.symbols[-1]) + 1, np.int64)
    number[table.symbols.astype(np.int64)] = np.arange(len(table.symbols))
    place = number[ids.astype(np.int64)]
    frequency, begin = table.frequencies[place], table.begin[place]
    lanes = max(1, min(LANES, len(ids) // 64))
    state = np.full(lanes, LOW)
    words = []
    for at in reversed(range(0, len(ids), lanes)):
        f, b = frequency[at : at + lanes], begin[at : at + lanes]
        x = state[: len(f)]
        full = x >= f << np.uint64(63 - BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> HALF, x)
        state[: len(f)] = ((x // f) << np.uint64(BITS)) + x % f + b
    head = struct.pack("<3q", len(sizes), len(ids), lanes)
    rest = b"".join([head, doc_ids.astype("<i8").tobytes(), sizes.astype("<i8").tobytes(), state.astype("<u8").tobytes(), *(w.tobytes() for w in reversed(words))])
    return struct.pack("<I", zlib.crc32(rest)) + rest


def decode_block(table: Table, slots: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, document lengths and all token ids of a block."""
    if zlib.crc32(data[4:]) != struct.unpack_from("<I", data)[0]:
        raise ValueError("a block of token ids is damaged")
    docs, tokens, lanes = struct.unpack_from("<3q", data, 4)
    doc_ids, sizes, state = (np.frombuffer(data, "<i8", n, 28 + 8 * o) for n, o in ((docs, 0), (docs, docs), (lanes, 2 * docs)))
    words = np.frombuffer(data, "<u4", offset=28 + 8 * (2 * docs + lanes)).astype(np.uint64)
    state, out, used = state.astype(np.uint64), np.zeros(tokens, np.int64), 0
    for at in range(0, tokens, lanes):
        x = state[: min(lanes, tokens - at)]
        slot = x & np.uint64((1 << BITS) - 1)
        symbol = slots[slot.astype(np.int64)]
        out[at : at + lanes] = symbol
        x = table.frequencies[symbol] * (x >> np.uint64(BITS)) + slot - table.begin[symbol]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << HALF) | words[used : used + len(low)]
        used += len(low)
        state[: len(x)] = x
    return doc_ids, sizes, table.symbols[out]


def write_token_files(documents: DataFrame, vocabulary: str, folder: str, end: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append the end id, and write all ids to files under ``folder``.

    ``vocabulary`` is the path of a tokenizer file on the driver whose tokens
    never span white space and that ignores case. Returns the directory of blocks, which is stored
    beside the files: ``file``, ``offset``, ``size``, ``start`` (ids of all
    documents before the block), ``documents`` and ``tokens``.

    Documents are ordered by integer id, then text; those with a null id are
    left out. A null text is empty and holds only the end id.
    """
    spark = documents.sparkSession
    source = spark.sparkContext.broadcast(read_text(vocabulary))
    files = f"{folder}/files"
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")).where("id IS NOT NULL")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = loaded(source.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, tokens = [], [], 0

        def flush() -> pa.RecordBatch:
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            every = np.frombuffer(b"".join(ids), "<u4").astype(np.uint64)
            table, edge, blocks = Table.of(every), np.r_[0, np.cumsum(sizes)], []
            cuts = [*np.flatnonzero(np.diff(edge[:-1] // BLOCK_TOKENS, prepend=-1)), len(sizes)]
            out, uri = new_file(files, ".rans")
            with out:
                out.write(table.to_bytes())
                for lo, hi in zip(cuts, cuts[1:]):
                    data = encode_block(table, np.array(doc_ids[lo:hi], np.int64), sizes[lo:hi], every[edge[lo] : edge[hi]])
                    blocks.append((uri, part, number, out.tell(), len(data), int(edge[lo]), int(hi - lo), int(edge[hi] - edge[lo])))
                    out.write(data)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)], names)

        for batch in slices(batches, "text"):
            doc_ids += batch.column("id").to_pylist()
            ids += (new := encoder.encode(batch.column("text").to_pylist(), end))
            tokens += sum(map(len, new)) // 4
            if tokens >= FILE_TOKENS:
                yield flush()
                doc_ids, ids, tokens, number = [], [], 0, number + 1
        if ids:
            yield flush()

    names = ["file", "part", "number", "offset", "size", "within", "documents", "tokens"]
    schema = "file string, part long, number long, offset long, size long, within long, documents long, tokens long"
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/written")
    blocks = spark.read.parquet(f"{folder}/written")
    # One row for each file: the only rows that one task has to see in order.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("file", "part", "number").agg(F.sum("tokens").alias("all")).select("file", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    directory = blocks.join(starts, "file").select("file", "offset", "size", (F.col("before") + F.col("within")).alias("start"), "documents", "tokens")
    directory.write.parquet(f"{folder}/directory")
    return spark.read.parquet(f"{folder}/directory")


def read_token_files(directory: DataFrame) -> DataFrame:
    """Decode the blocks of a directory: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = table = slots = None
        for batch in batches:
            for block in batch.to_pylist():
                if block["file"] != current:
                    current = block["file"]
                    table, slots = Table.read(current)
                doc_ids, sizes, ids = decode_block(table, slots, read_range(current, block["offset"], block["size"]))
                edge, data = np.r_[0, np.cumsum(sizes)], ids.astype("<u4").tobytes()
                texts = [data[4 * lo : 4 * hi] for lo, hi in zip(edge.tolist(), edge[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(block["start"] + edge[:-1]), pa.array(sizes), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    # A block is a short row but long work: without a number, all of them would be read by one task.
    tasks = max(1, directory.count() // 4)
    by_file = directory.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return by_file.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
