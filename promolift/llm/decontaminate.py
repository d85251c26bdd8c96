"""Find benchmark items in documents, allowing for edits.

An item that occurs with at most k edits leaves at least one of any k + 1 pieces
of it unchanged. So every item is cut into k + 1 pieces, all pieces are searched
at once, and around each hit the edit distance of longer and longer parts of the
item is computed with bit-parallel arithmetic, one step for each character of
the text. Replaced words are found in the same way, with words for characters.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolift.llm.words import slices

#: Characters of benchmark text that are searched in one pass.
BLOCK_CHARS = 4_000_000
#: Words of an item that may be replaced whatever their length, at most one of so many.
REPLACED, WORDS_EACH = 2, 5


def plain(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def best_match(item: Sequence[str], masks: dict[str, int], text: Sequence[str], most: int) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where the first such part ends.

    Bits hold the differences between neighbouring cells of the edit table's column.
    """
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    plus, minus, score = full, 0, len(item)
    best, end = score, 0
    for at, char in enumerate(text, 1):
        same = masks.get(char, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        right, left = minus | ~(diagonal | plus) & full, plus & diagonal
        score += bool(right & top) - bool(left & top)
        if score < best:
            best, end = score, at
            if not best:
                break
        right, left = right << 1 & full, left << 1 & full
        plus, minus = left | ~(diagonal | right) & full, right & diagonal
    return best, end


@lru_cache(100_000)
def places(item: str | tuple[str, ...]) -> dict[str, int]:
    """Bits for the places of each character, or of each word of a tuple."""
    masks: defaultdict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        masks[char] |= 1 << i
    return dict(masks)


def halves(lo: int, hi: int, most: int, above: tuple = ()) -> Iterator[tuple[int, int, tuple]]:
    """Cut a span into pieces of which one is unchanged after ``most`` edits, each with the spans around it, smallest first.

    Of two halves that share the edits, one has no more than its part, and so on down to a piece without edits.
    """
    if not most:
        yield lo, hi, above
        return
    left = most // 2
    middle, above = lo + (hi - lo) * (left + 1) // (most + 1), ((lo, hi, most), *above)
    yield from halves(lo, middle, left, above)
    yield from halves(middle, hi, most - left - 1, above)


class Items:
    """Benchmark items cut into pieces, ready to search. Items under ``exact`` characters stay whole."""

    def __init__(self, items: list[tuple], rate: float, exact: int = 0):
        self.items, self.search = [], ahocorasick.Automaton()
        pieces: defaultdict[str, list] = defaultdict(list)
        for number, (item_id, text) in enumerate(items):
            most, words = int(len(text) * rate), tuple(text.split())
            self.items.append((item_id, text, words, most))
            if len(text) < exact:
                pieces[f" {text} "].append((number, None, None, None))
                continue
            for lo, hi, above in halves(0, len(text), most):
                pieces[text[lo:hi]].append((number, lo, hi, above))
            changed = min(REPLACED, len(words) // WORDS_EACH)
            cuts = [len(words) * i // (changed + 1) for i in range(changed + 2)]
            for lo, hi in zip(cuts, cuts[1:]) if changed else ():
                pieces[" ".join(words[lo:hi])].append((number, changed, None, None))
        for piece, found in pieces.items():
            self.search.add_word(piece, (len(piece), found))
        self.search.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The edits of each item found in a text, by its number."""
        # Spaces at both ends let short items match at the edges of a text too.
        text = f" {text} "
        found: dict[int, int] = {}
        tried: dict[int, tuple[int, int]] = {}
        for last, (size, hits) in self.search.iter(text):
            at = last + 1 - size
            for number, lo, hi, above in hits:
                _, item, words, most = self.items[number]
                if lo is None:
                    found[number] = 0
                    continue
                if above is None:
                    if found.get(number, most + 1) > most:
                        near = self.around(text, at, last + 1, len(words) + lo)
                        if best_match(words, places(words), near.split(), lo)[0] <= lo:
                            edits = best_match(item, places(item), near, most)[0]
                            found[number] = min(edits, found.get(number, edits))
                    continue
                start = at - lo - most
                since, until = tried.get(number, (0, -1))
                if found.get(number) == 0 or since <= start and start + len(item) + 2 * most <= until:
                    continue
                # Short spans around the hit rule out most hits before the whole item is compared.
                if not all(
                    best_match(item[a:b], places(item[a:b]), text[max(at - lo + a - k, 0) : at - lo + b + k], k)[0] <= k
                    for a, b, k in above[:-1]
                ):
                    continue
                # Reach further than this hit needs, so that its neighbours need no search of their own.
                until = start + len(item) + 4 * most
                edits, _ = best_match(item, places(item), text[max(start, 0) : until], most)
                tried[number] = start, until
                if edits <= most:
                    found[number] = min(edits, found.get(number, edits))
        return found

    @staticmethod
    def around(text: str, lo: int, hi: int, words: int) -> str:
        """A part of a text with so many words on each side."""
        return " ".join(text[:lo].rsplit(" ", words + 1)[-words - 1 :]) + text[lo:hi] + " ".join(text[hi:].split(" ", words + 1)[: words + 1])


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, exact_chars: int = 40,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Find the benchmark items that each document contains.

    Returns one row per document row and item found: the ids and ``edits``, the
    fewest changed characters with which the item occurs. These are at most
    ``edit_rate`` of its length, or lie in one or two changed words, one for
    each five words of the item. Case and the kind of white space do not count.
    Items under ``exact_chars`` characters, which ordinary text may nearly hold by
    chance, match only unchanged and as whole words. Null texts and items without
    a word match nothing. Equal items are each reported.

    The benchmark is read in blocks of a bounded size, each searched in all
    documents, so neither its size nor theirs has to fit a task.
    """
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    rows = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    schema = StructType([rows.schema["doc"], items.schema["item"]]).add("edits", "long")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        part = sorted({(i, p) for i, t in part if (p := plain(t))}, key=str)
        shared = documents.sparkSession.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            if not shared.value:
                return
            items = Items(shared.value, edit_rate, exact_chars)
            for batch in slices(batches, "text"):
                hits = [
                    (doc, items.items[number][0], edits)
                    for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist())
                    for number, edits in items.find(plain(text or "")).items()
                ]
                columns = zip(*hits) if hits else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, (batch.schema.field("doc").type, None if hits else pa.int64(), pa.int64()))], schema.names,
                )

        matches = rows.mapInArrow(search, schema)
        found = matches if found is None else found.union(matches)
    return found.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "edits")
