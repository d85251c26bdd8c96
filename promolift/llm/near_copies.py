"""Near-duplicate documents by weighted minwise hashing with darts.

A text is a weighted set: its runs of five words, weighted by how often each
occurs. Darts are thrown at every element's region of weight by rank, from a
hash of the element alone, so equal elements of two texts receive the same
darts. Each coordinate of the signature keeps the dart of the lowest rank that
falls below the element's weight. Two texts agree in a coordinate with a
probability equal to their weighted Jaccard similarity, and a text costs about
its number of elements plus its number of darts, whatever the weights.

Signatures are cut into bands. Within a band's bucket every text is first
compared with one centre, and similar texts form a class. Buckets that still
hold several classes are then searched for texts of different classes whose
signatures come close. These classes are a family, and all texts of a family are
compared, except where a similar pair has already joined their classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from promolift.llm.words import GOLDEN, Words, mix, slices
from promolift.session import run_dir

SHINGLE = 5
BANDS, ROWS = 36, 7
COORDINATES = BANDS * ROWS
#: Signatures estimate a similarity of 0.8 with a standard error of 0.025; closer to a limit than this, texts decide.
UNSURE = 0.12
#: Darts that a text expects, enough to hit nearly every coordinate.
DARTS = COORDINATES * math.log(COORDINATES) + 2 * COORDINATES
#: Chance of at most n darts in a region of area one, as 32-bit numbers.
AT_MOST = np.array([min(sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)), 1) * 2**32 for n in range(12)]).astype(np.uint64)
#: Regions of weight and rank whose darts are thrown at once.
REGIONS = 100_000
#: Signatures of a bucket, and texts and characters of a family, that are one block. Each two blocks meet in one row.
BLOCK_SIGNATURES, BLOCK_TEXTS, BLOCK_CHARS = 2000, 500, 1_000_000
#: Parts into which rows of one key are dealt when they look up what holds for all of them.
KEY_PARTS = 8
#: Rounds after which unfinished classes are an error.
ROUNDS = 200


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text: text, hash and count. A shorter text is one run."""
    at, key = words.windows(SHINGLE)
    text = words.text[at]
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < SHINGLE))
    whole = [np.bitwise_xor.reduce(mix(words.hashes[a:b] + np.arange(b - a, dtype=np.uint64))) for a, b in
             zip(words.first[short], words.first[short + 1])]
    key = np.r_[key, np.array(whole, np.uint64)]
    # Forty bits of a hash tell the runs of a text apart, and leave room to sort them by text.
    both = (np.r_[text, short].astype(np.uint64) << np.uint64(40)) | (key >> np.uint64(24))
    both, count = np.unique(both, return_counts=True)
    return (both >> np.uint64(40)).astype(np.int64), both & np.uint64((1 << 40) - 1), count


def signatures(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have a word, and the dart of the lowest rank in each coordinate of each."""
    text, key, count = shingles(words)
    live, first = np.unique(text, return_index=True)
    total = np.add.reduceat(count, first) if len(first) else count
    lowest = np.full((len(live), COORDINATES), np.iinfo(np.uint64).max)
    # Texts are taken together up to a number of regions, as short texts have many for each element.
    piece = np.cumsum(np.maximum(total, DARTS)) // REGIONS
    cuts = [*np.flatnonzero(np.diff(piece, prepend=-1)), len(live)]
    first = np.r_[first, len(text)]
    for lo, hi in zip(cuts, cuts[1:]):
        part = slice(first[lo], first[hi])
        owner = np.searchsorted(live[lo:hi], text[part])
        found, limit, elements = lowest[lo:hi], DARTS / total[lo:hi], np.arange(len(owner))
        while len(elements):
            _throw(found, owner[elements], key[part][elements], count[part][elements], limit)
            # A text with an empty coordinate gets darts of higher rank too; those already found stay lowest.
            empty = (found == np.iinfo(np.uint64).max).any(axis=1)
            limit = np.where(empty, limit * 2, limit)
            elements = np.flatnonzero(empty[owner])
    return live, lowest


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each place as often as its count says, and number the repeats."""
    place = np.repeat(np.arange(len(counts)), counts)
    return place, np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)


def _throw(lowest: np.ndarray, owner: np.ndarray, key: np.ndarray, count: np.ndarray, limit: np.ndarray) -> None:
    """Throw the darts below each text's rank limit, and keep the lowest in ``lowest``.

    Weights are cut at 1, 3, 7, ... and ranks so that each region has area one.
    """
    for band in range(int(count.max()).bit_length()):
        base, width = (1 << band) - 1, 1 << band
        inside = np.flatnonzero(count > base)
        place, step = _numbered(np.ceil(limit[owner[inside]] * width).astype(np.int64))
        at = inside[place]
        region = mix(key[at] + GOLDEN * (step + (band << 32) + 1).astype(np.uint64))
        place, dart = _numbered(np.searchsorted(AT_MOST, region >> np.uint64(32), "right"))
        hashed, at = mix(region[place] + GOLDEN * (dart + 1).astype(np.uint64)), at[place]
        rank = (step[place] + (hashed >> np.uint64(32)) / 2.0**32) / width
        weight = base + width * ((hashed & np.uint64(0xFFFF)) / 2.0**16)
        hit = np.flatnonzero((rank < limit[owner[at]]) & (weight < count[at]))
        hashed = mix(hashed[hit])
        cell = owner[at[hit]] * COORDINATES + ((hashed >> np.uint64(32)) % np.uint64(COORDINATES)).astype(np.int64)
        # Positive floats keep their order as integers; the low bits name the dart.
        order = (rank[hit].view(np.uint64) & ~np.uint64(0xFFFF)) | (hashed & np.uint64(0xFFFF))
        np.minimum.at(lowest.reshape(-1), cell, order)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's length, sixteen bits of each coordinate, and the keys of all bands, alone and with the start of the next band."""
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        live, lowest = signatures(words)
        if not len(live):
            continue
        bands = lowest.reshape(len(live), BANDS, ROWS)
        keys = np.zeros((len(live), BANDS), np.uint64)
        for row in range(ROWS):
            keys = mix(keys * GOLDEN + bands[:, :, row])
        narrow = keys
        for row in range(ROWS // 2):
            narrow = mix(narrow * GOLDEN + np.roll(bands[:, :, row], -1, axis=1))
        every = np.concatenate([keys + np.arange(BANDS, dtype=np.uint64), narrow + np.arange(BANDS, dtype=np.uint64)], axis=1)
        offsets = pa.array(np.arange(len(live) + 1) * every.shape[1], pa.int32())
        signature = (mix(lowest) & np.uint64(0xFFFF)).astype("<u2")
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(live)), pc.utf8_length(batch.column("text").take(pa.array(live))).cast(pa.int64()),
             pa.array([s.tobytes() for s in signature], pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(every.view(np.int64).ravel()))],
            ["id", "chars", "signature", "keys"],
        )


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of coordinates in which both signatures agree."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, COORDINATES) for c in ("a", "b"))
        share = (a == b).mean(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("centre"), pa.array(share)], ["id", "centre", "share"])


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted Jaccard similarity of two texts."""
    for batch in slices(slices(batches, "a"), "b"):
        (p, x, n), (q, y, m) = (shingles(Words(batch.column(c))) for c in ("a", "b"))
        pair, key, count = np.r_[p, q], np.r_[x, y], np.r_[n, m]
        order = np.lexsort((key, pair))
        pair, key, count = pair[order], key[order], count[order]
        same = np.flatnonzero((pair[1:] == pair[:-1]) & (key[1:] == key[:-1]))
        total = np.bincount(pair, count, len(batch))
        common = np.bincount(pair[same], np.minimum(count[same], count[same + 1]), len(batch))
        share = pa.array(common / np.maximum(total - common, 1))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("centre"), share], ["id", "centre", "share"])


def bridges(group: np.ndarray, block: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Compare all members of different groups, and return one similar pair for each two groups that it joins.

    Groups are one as soon as a pair joins them. Of two blocks, only pairs across them are compared.
    """
    group, found, single = group.copy(), [], (block == block[0]).all()
    for i in range(len(group) - 1):
        others = i + 1 + np.flatnonzero((group[i + 1 :] != group[i]) & (single | (block[i + 1 :] != block[i])))
        near = others[alike(i, others)] if len(others) else others
        if len(near):
            joined, first = np.unique(group[near], return_index=True)
            found += [(i, int(j)) for j in near[first]]
            group[np.isin(group, joined)] = group[i]
    return found


def close_signatures(signatures: pa.Array, least: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test whether signatures agree in more than a share of their coordinates."""
    all_ = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(-1, COORDINATES)
    return lambda i, others: (all_[others] == all_[i]).sum(axis=1, dtype=np.uint16) > least * COORDINATES


def similar_texts(texts: pa.Array, least: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test whether texts have at least a weighted Jaccard similarity."""
    text, key, count = shingles(Words(texts))
    kinds, key = np.unique(key, return_inverse=True)
    size, total = np.bincount(text, minlength=len(texts)), np.bincount(text, count, len(texts))
    first, own = np.cumsum(size) - size, np.zeros(len(kinds), count.dtype)

    def test(i: int, others: np.ndarray) -> np.ndarray:
        mine = slice(first[i], first[i] + size[i])
        own[key[mine]] = count[mine]
        place, step = _numbered(size[others])
        at = first[others][place] + step
        common = np.bincount(place, np.minimum(own[key[at]], count[at]), len(others))
        own[key[mine]] = 0
        return common >= least * (total[i] + total[others] - common)

    return test


def bridged(members: DataFrame, keys: list[str], value: str, blocks: Column, test: Callable, least: float) -> DataFrame:
    """The pairs of ``bridges`` in each set of members with equal keys, cut into blocks that all meet."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = members.withColumn("blocks", blocks).withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    keys = [*keys, "low", "high"]
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    # Rows that a join has dealt by the set's keys alone would stay so, and one task would search all blocks of a set.
    sets = met.repartition(*keys).groupBy(*keys).agg(
        F.collect_list("id").alias("id"), F.collect_list("class").alias("class"), F.collect_list("block").alias("block"), F.collect_list(value).alias("value"),
    ).where("size(array_distinct(class)) > 1").select("id", "class", "block", "value")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.column("id").offsets.to_numpy()
            bounds = bounds - bounds[0]
            ids, classes, block, values = (batch.column(c).flatten() for c in ("id", "class", "block", "value"))
            group, block, pairs = classes.dictionary_encode().indices.to_numpy(), block.to_numpy(), []
            for lo, hi in zip(bounds, bounds[1:]):
                pairs += [(lo + i, lo + j) for i, j in bridges(group[lo:hi], block[lo:hi], test(values[lo:hi], least))]
            one, two = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([c.take(pa.array(n)) for c in (ids, classes) for n in (one, two)], ["id", "centre", "class", "centre_class"])

    kind = members.schema["id"].dataType
    schema = StructType()
    for name in ("id", "centre", "class", "centre_class"):
        schema = schema.add(name, kind)
    return sets.mapInArrow(search, schema)


def missed_links(signed: DataFrame, texts: DataFrame, links: DataFrame, similarity: float, home: str) -> DataFrame:
    """Links between texts of different classes that share a bucket but have no similar centre in common."""
    classes = connected(links, f"{home}/first")
    of = _stored(signed.select("id").join(classes, "id", "left").select("id", F.coalesce("class", "id").alias("class")), f"{home}/classes")
    keyed = signed.select("id", F.explode(F.slice("keys", 1, BANDS)).alias("key")).join(of, "id")
    mixed = keyed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("texts")).where("low <> high")
    members = keyed.join(mixed.select("key", "texts"), "key").join(signed.select("id", "signature"), "id")
    close = bridged(members, ["key"], "signature", F.ceil(F.col("texts") / BLOCK_SIGNATURES), close_signatures, similarity - UNSURE)
    close = _stored(close.select(F.col("class").alias("id"), F.col("centre_class").alias("centre")).distinct(), f"{home}/close")
    family = connected(close, f"{home}/families").select(F.col("id").alias("class"), F.col("class").alias("family"))
    # The smallest class of a family is not among the ids that reach it.
    family = family.union(family.select("family", "family")).distinct()
    members = _stored(look_up(of, family, "class").join(signed.select("id", "chars"), "id"), f"{home}/members")
    sizes = members.groupBy("family").agg(F.count("*").alias("texts"), F.sum("chars").alias("chars"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("chars") / BLOCK_CHARS))
    # Texts come last and by id, so that those of a large family never meet in one task.
    placed = look_up(members.drop("chars"), sizes, "family")
    return bridged(texts.join(placed, "id"), ["family"], "text", blocks, similar_texts, similarity).select("id", "centre")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def look_up(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows that have an ``id`` with the one fact about their key; the rows of a frequent key are dealt over several tasks."""
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(KEY_PARTS - 1).cast("long")))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(KEY_PARTS)))
    return dealt.join(facts.withColumn("part", parts), [key, "part"], how).drop("part")


def first_copies(hashed: DataFrame) -> DataFrame:
    """For each ``id``, the smallest one with an equal ``digest``; a null digest equals no other."""
    copied = hashed.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return look_up(hashed, copied.select("digest", "first"), "digest", "left").select("id", F.coalesce("first", "id").alias("first"))


def near_copy_classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Give every document the class of texts that it is a copy or near copy of.

    Returns one row per distinct id: the id, ``class_id`` (the smallest id of
    its class, its own if it has no copies) and ``links`` (the similar texts
    that it was compared with, copies of equal text counted as one). Texts count
    as similar when the weighted Jaccard similarity of their word runs is at
    least ``similarity``. Signatures decide the clear cases, texts the others.

    Null texts and texts without a word are copies of nothing. Texts under five
    words match only their equals. Rows with a null id are left out; of rows
    that share an id, the one whose text has the smallest SHA-256 digest counts.
    """
    spark = documents.sparkSession
    home = run_dir(spark, "near-copies")
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    # Equal texts are one text from here on: the smallest id stands for all.
    digest = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.sha2("text", 256))
    hashed = rows.groupBy("id").agg(F.min(digest).alias("digest"))
    same = _stored(first_copies(hashed), f"{home}/same")
    alone = rows.join(same.where("id = first").select("id"), "id").groupBy("id").agg(F.min_by("text", digest).alias("text"))
    schema = StructType([rows.schema["id"]]).add("chars", "long").add("signature", "binary").add("keys", ArrayType(LongType()))
    signed = _stored(alone.mapInArrow(_sign, schema), f"{home}/signed")

    keyed = signed.select("id", F.explode("keys").alias("key"))
    centres = keyed.groupBy("key").agg(F.min("id").alias("centre"), F.count("*").alias("texts")).where("texts > 1")
    pairs = keyed.join(centres, "key").where("id > centre").select("id", "centre").distinct()
    schema = StructType([rows.schema["id"]]).add("centre", rows.schema["id"].dataType).add("share", "double")

    def both(pairs: DataFrame, of: DataFrame, value: str) -> DataFrame:
        """The pairs with a value of each side."""
        side = of.select("id", F.col(value).alias("a"))
        return of.select(F.col("id").alias("centre"), F.col(value).alias("b")).join(side.join(pairs, "id"), "centre").select("id", "centre", "a", "b")

    judged = _stored(both(pairs, signed, "signature").mapInArrow(_agree, schema).where(F.col("share") > similarity - UNSURE), f"{home}/judged")
    unsure = judged.where(F.col("share") < similarity + UNSURE).select("id", "centre")
    checked = both(unsure, alone, "text").mapInArrow(_similarity, schema).where(F.col("share") >= similarity)
    sure = judged.where(F.col("share") >= similarity + UNSURE)
    links = _stored(sure.union(checked).select("id", "centre"), f"{home}/links")
    links = _stored(links.union(missed_links(signed, alone, links, similarity, home)), f"{home}/all-links")
    classes = connected(links, home)
    ends = links.select("id").union(links.select("centre")).groupBy("id").agg(F.count("*").alias("links"))
    return (
        same.join(classes.withColumnRenamed("id", "first"), "first", "left")
        .join(ends.withColumnRenamed("id", "first"), "first", "left")
        .select(F.col("id").alias(doc_id), F.coalesce("class", "first").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )


def connected(links: DataFrame, home: str) -> DataFrame:
    """The smallest id that each linked id can reach, by hanging whole neighbourhoods on their smallest member.

    Each round links all larger neighbours of an id to the smallest id around
    it, then all smaller ones; the links end as stars. Every round is stored.
    The number of rounds grows with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("id", "centre").alias("id"), F.least("id", "centre").alias("centre"))
    before = None
    for turn in range(1, ROUNDS + 1):
        both = edges.union(edges.select(F.col("centre").alias("id"), F.col("id").alias("centre")))
        least = both.groupBy("id").agg(F.min("centre").alias("low")).select("id", F.least("id", "low").alias("low"))
        large = both.where("centre > id").join(least, "id").select(F.col("centre").alias("id"), F.col("low").alias("centre"))
        large = large.where("id <> centre").distinct()
        low = large.groupBy("id").agg(F.min("centre").alias("low"))
        small = large.join(low, "id").select(F.explode(F.array(
            F.struct("id", F.col("low").alias("centre")), F.struct(F.col("centre").alias("id"), F.col("low").alias("centre")),
        )).alias("edge")).select("edge.*").where("id <> centre").distinct()
        edges = _stored(small, f"{home}/turn-{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "centre").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"classes still change after {ROUNDS} rounds")
    return edges.select("id", F.col("centre").alias("class"))
