"""Short fingerprints of texts that stay close when a text is edited.

A random walk reads the text: at every step it writes down the character it
stands on, then stays or moves on, as a random bit says that all texts share for
the same step and character. After an insertion or deletion, the walks over two
texts soon stand on the same character again, so texts a few edits apart write
nearly the same sequence, and their edit distance becomes a count of unequal
places. The fingerprint samples that sequence at places that all texts share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from promolift.llm.near_copies import BLOCK_CHARS, BLOCK_SIGNATURES, BLOCK_TEXTS, bridged, connected, first_copies, look_up
from promolift.llm.words import GOLDEN, mix, slices
from promolift.session import run_dir

#: Samples of a fingerprint; each is one hexadecimal digit.
SAMPLES = 128
#: Steps after which the shared random bits repeat, and kinds of characters that they tell apart.
PHASES = KINDS = 64
#: Characters that are walked at once.
PIECE = 1 << 20
#: Characters, up to the one the walk stands on, that decide a sample.
SPAN = 4
#: Digits of a band. Texts that share all digits of one of the bands are compared.
BAND = 8
#: Fingerprints estimate the likeness of two walks with a standard error of 0.04; those this far below a limit are compared in full.
UNSURE = 0.15
DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _moves() -> list[list[int]]:
    """For each kind of character and each phase at which the walk reaches it: the phase at which it moves on."""
    bits = (mix(np.arange(KINDS * PHASES, dtype=np.uint64) + GOLDEN) >> np.uint64(63)).reshape(KINDS, PHASES)
    moves = []
    for kind in bits:
        at = np.flatnonzero(kind)
        after = np.searchsorted(at, np.arange(PHASES), "left") % len(at)
        moves.append(((at[after] + 1) % PHASES).tolist())
    return moves


def _places() -> np.ndarray:
    """For each sample, the places of a walk that it may take, in ascending order.

    A walk uses the last place within it. Places follow each other like the
    lowest of ever more random numbers: all places of a walk are equally likely,
    and a longer walk keeps a place with the probability that both lengths allow.
    """
    random = (mix(np.arange(1, 96 * SAMPLES + 1, dtype=np.uint64) * GOLDEN) >> np.uint64(11)).reshape(96, SAMPLES) * 2.0**-53
    places = [np.zeros(SAMPLES)]
    for part in random:
        places.append(np.minimum(np.floor((places[-1] + 1) / np.maximum(part, 2.0**-53)), 2.0**60))
    return np.array(places).T.astype(np.int64)


MOVES, PLACES = _moves(), _places()
EVERY = np.arange(SAMPLES)


def walk(kinds: bytes, phase: int) -> bytes:
    """The phase in which a walk leaves each character."""
    moves = MOVES
    return bytes([phase := moves[kind][phase] for kind in kinds])


def _kinds(text: str) -> np.ndarray:
    """One byte for each character, after zeros for the places before the first."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = np.zeros(SPAN - 1 + len(points), np.uint8)
    kinds[SPAN - 1 :] = points + (points >> 8) * 31
    return kinds


def fingerprint(text: str) -> str:
    """The fingerprint of a text; all zeros if it is empty."""
    kinds = _kinds(text)
    digits, step, phase = np.zeros(SAMPLES, np.uint8), 0, 0
    for at in range(0, len(kinds) - SPAN + 1, PIECE):
        left = np.frombuffer(walk((kinds[SPAN - 1 :][at : at + PIECE] % KINDS).tobytes(), phase), np.uint8)
        end = step + np.cumsum((left - np.r_[np.uint8(phase), left[:-1]]) % PHASES, dtype=np.int64)
        place = PLACES[EVERY, (PLACES < end[-1]).sum(axis=1) - 1]
        new = np.flatnonzero(place >= step)
        on = at + np.searchsorted(end, place[new], "right")
        seen = sum(kinds[on + k].astype(np.uint64) << np.uint64(8 * k) for k in range(SPAN))
        digits[new] = mix(seen + GOLDEN * (place[new] * SAMPLES + new + 1).astype(np.uint64)) >> np.uint64(60)
        step, phase = end[-1], int(left[-1])
    return DIGITS[digits].tobytes().decode()


def likeness(one: pa.Array, two: pa.Array) -> np.ndarray:
    """The share of equal digits beyond those that are equal by chance, from 0 to 1."""
    a, b = (np.frombuffer("".join(c.to_pylist()).encode(), np.uint8).reshape(-1, SAMPLES) for c in (one, two))
    return np.maximum(((a == b).mean(axis=1) - 1 / 16) / (15 / 16), 0)


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column named in ``columns`` by a fingerprint column of the name given for it.

    Whole texts are read. Equal texts have equal fingerprints; a null text
    counts as empty, and an empty one has only zeros. All other columns stay.
    """
    first = next(iter(columns))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, first):
            found = {c: [t or "" for t in batch.column(c).to_pylist()] for c in columns}
            # A text that a batch holds several times is read once.
            known = {t: fingerprint(t) for t in set().union(*found.values())}
            yield pa.RecordBatch.from_arrays(
                [pa.array([known[t] for t in found[c]]) if c in found else batch.column(c) for c in batch.schema.names],
                [columns.get(c, c) for c in batch.schema.names],
            )

    schema = StructType()
    for field in texts.schema:
        schema = schema.add(columns[field.name], StringType()) if field.name in columns else schema.add(field)
    return texts.mapInArrow(add, schema)


def add_likeness(fingerprints: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each pair of fingerprint columns: near 1 for texts that hardly differ, near 0 for unrelated ones."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [pa.array(likeness(batch.column(a), batch.column(b))) for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *values], [*batch.schema.names, *pairs])

    schema = StructType([*fingerprints.schema.fields])
    for name in pairs:
        schema = schema.add(name, "double")
    return fingerprints.mapInArrow(add, schema)


def written(text: str) -> np.ndarray:
    """All characters that the walk over a text writes down, one for each step."""
    kinds = _kinds(text)[SPAN - 1 :]
    left = np.frombuffer(walk((kinds % KINDS).tobytes(), 0), np.uint8)
    return np.repeat(kinds, (left - np.r_[np.uint8(0), left[:-1]]) % PHASES)


def close_fingerprints(fingerprints: pa.Array, least: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test whether fingerprints have at least a likeness."""
    every = np.frombuffer("".join(fingerprints.to_pylist()).encode(), np.uint8).reshape(-1, SAMPLES)
    return lambda i, others: ((every[others] == every[i]).mean(axis=1) - 1 / 16) / (15 / 16) >= least


def close_walks(texts: pa.Array, least: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test whether the walks over two texts write the same in at least a share of their steps.

    A text is at most as many edits from another as their walks have unequal steps.
    """
    every = [written(t) for t in texts.to_pylist()]

    def test(i: int, others: np.ndarray) -> np.ndarray:
        share = []
        for other in (every[j] for j in others):
            both = min(len(other), len(every[i]))
            share.append((other[:both] == every[i][:both]).sum() / max(len(other), len(every[i])))
        return np.array(share) >= least

    return test


def edited_copies(documents: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document the class of texts that few edits turn into each other.

    Texts are linked if their walks agree in a share ``least`` of their steps.
    Fingerprints that share a band of digits are compared, and of those that come
    close the whole walks decide. Returns one row per distinct id: the id and
    ``class_id``, the smallest id of its class. Null and empty texts are copies
    of nothing. Rows with a null id are left out; of rows that share an id, the
    one with the smallest text counts.
    """
    spark = documents.sparkSession
    home = run_dir(spark, "edited-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL").groupBy("id").agg(F.min("text").alias("text"))
    same = stored(first_copies(rows.select("id", F.when(F.col("text") != "", F.sha2("text", 256)).alias("digest"))), "same")
    # Equal texts are one text from here on.
    texts = stored(rows.where("text <> ''").join(same.where("id = first").select("id"), "id"), "texts")
    signed = stored(add_fingerprints(texts.select("id", "text"), {"text": "fingerprint"}), "signed")
    bands = F.array(*(F.concat(F.lit(f"{at} "), F.substring("fingerprint", at + 1, BAND)) for at in range(0, SAMPLES, BAND)))
    keyed = signed.select("id", F.col("id").alias("class"), "fingerprint", F.explode(bands).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    close = bridged(keyed.join(shared, "key"), ["key"], "fingerprint", F.ceil(F.col("texts") / BLOCK_SIGNATURES), close_fingerprints, least - UNSURE)
    family = connected(stored(close.select("id", "centre").distinct(), "close"), f"{home}/families").withColumnRenamed("class", "family")
    family = family.union(family.select("family", "family")).distinct()
    lengths = texts.select("id", F.length("text").alias("chars"))
    sizes = family.join(lengths, "id").groupBy("family").agg(F.count("*").alias("texts"), F.sum("chars").alias("chars"))
    members = texts.select("id", F.col("id").alias("class"), "text").join(look_up(family, sizes, "family"), "id")
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("chars") / BLOCK_CHARS))
    links = stored(bridged(members, ["family"], "text", blocks, close_walks, least).select("id", "centre"), "links")
    classes = connected(links, f"{home}/classes").withColumnRenamed("id", "first")
    return same.join(classes, "first", "left").select(F.col("id").alias(doc_id), F.coalesce("class", "first").alias("class_id"))
