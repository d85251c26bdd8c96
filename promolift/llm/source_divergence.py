"""How the sources of each language differ in the words they use.

Every pair of sources of a language is compared over the whole vocabulary, most
of which either source never uses. Terms are kept in a term-major index: the
sources that hold a term, with their shares. Each source takes its terms one
after another through that index and adds to one number for each source it
meets, so no pair of entries ever becomes a row. What a term adds when only one
of the two sources, or neither, holds it is a matter of totals and is added
afterwards.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.session import run_dir

#: A term is a run of ASCII letters and of all characters beyond ASCII, here by its bytes in UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
BREAK = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
#: Bytes of a text that are searched at once.
PIECE = 1 << 20
#: Distinct terms that a task counts before it passes the counts on.
HELD = 200_000
#: Index entries that one call of the accumulation takes.
ENTRIES = 200_000


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces that end between terms."""
    at = 0
    while at < len(text):
        after = BREAK.search(text, at + PIECE)
        end = after.start() if after else len(text)
        yield text[at:end]
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language and source has each term, and in how many texts."""
    names = ["lang", "source", "term", "texts", "uses"]

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, found, uses[group][term]) for group, terms in texts.items() for term, found in terms.items()]
        lang, source, term, found, used = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(lang), pa.array(source), pa.array(term, pa.binary()).cast(pa.string()), pa.array(found), pa.array(used)], names)

    texts, uses, held = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            group, seen = (lang, source), set()
            held -= len(texts[group])
            for piece in _pieces(text.lower()):
                terms = TERM.findall(piece)
                uses[group].update(terms)
                seen.update(terms)
            texts[group].update(seen)
            held += len(texts[group])
            if held > HELD:
                yield counted()
                texts, uses, held = defaultdict(Counter), defaultdict(Counter), 0
    if held:
        yield counted()


def gap(p: str, q: str) -> str:
    """The distance that one term adds between two shares."""
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"


def share(count: str, total: str, terms: str) -> Column:
    """``1 + floor(10^9 * (count + 2) / (total + 2 * terms))``, three digits at a time as the product may exceed 64 bits."""
    rest, whole, parts = f"({count} + 2)", f"({total} + 2 * {terms})", "1"
    for place in (1_000_000, 1_000, 1):
        parts += f" + {place} * (1000 * {rest} DIV {whole})"
        rest = f"(1000 * {rest} % {whole})"
    return F.expr(parts)


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def scatter(term: np.ndarray, source: np.ndarray, p: np.ndarray, zero: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each source: the sources that share a term with it, and what the shared terms add beyond single uses.

    Entries are sorted by ``term``. ``p`` is the share of an entry's term in its source, ``zero`` that of an unused term.
    """
    first = np.searchsorted(term, term, "left")
    size = np.searchsorted(term, term, "right") - first
    order = np.argsort(source, kind="stable")
    total = np.zeros(source.max() + 1 if len(source) else 0, np.int64)
    for mine in np.split(order, np.flatnonzero(np.diff(source[order])) + 1):
        # All entries of each of the source's terms, one after another.
        place = np.repeat(mine, size[mine])
        met = np.arange(len(place)) - np.repeat(np.cumsum(size[mine]) - size[mine], size[mine]) + first[place]
        both = _gaps(p[place], p[met]) - _gaps(p[place], zero[met]) - _gaps(zero[place], p[met]) + _gaps(zero[place], zero[met])
        total[:] = 0
        np.add.at(total, source[met], both)
        total[source[mine[0]]] = 0
        peers = np.flatnonzero(total)
        yield int(source[mine[0]]), peers, total[peers]


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run ``scatter`` over index rows: a language, and the entries of one of its terms."""
    for batch in batches:
        ends = batch.column("entries").offsets.to_numpy()[1:] - batch.column("entries").offsets[0].as_py()
        cuts = [0, *(np.flatnonzero(np.diff(ends // ENTRIES)) + 1), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            lists = batch.column("entries").slice(lo, hi - lo)
            term = np.repeat(np.arange(hi - lo), np.diff(lists.offsets.to_numpy()))
            entries, lang = lists.flatten(), batch.column("lang").slice(lo, hi - lo).dictionary_encode()
            names = entries.field("source").dictionary_encode()
            # A source is a name within a language.
            both = lang.indices.to_numpy()[term].astype(np.int64) * len(names.dictionary) + names.indices.to_numpy()
            kinds, source = np.unique(both, return_inverse=True)
            found = list(scatter(term, source, entries.field("p").to_numpy(), entries.field("zero").to_numpy()))
            one = np.repeat([s for s, _, _ in found], [len(peers) for _, peers, _ in found]).astype(np.int64)
            two = np.concatenate([np.zeros(0, np.int64), *(peers for _, peers, _ in found)])
            value = np.concatenate([np.zeros(0, np.int64), *(total for _, _, total in found)])
            sources = [names.dictionary.take(pa.array(kinds[which] % len(names.dictionary))) for which in (one, two)]
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(kinds[one] // len(names.dictionary))), *sources, pa.array(value)], ["lang", "source", "peer", "value"],
            )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def source_divergence(documents: DataFrame, least_texts: int = 10, top: int = 10, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Rank, for every source of a language, the other sources by distance and the terms it overuses.

    A language keeps the terms that at least ``least_texts`` of its texts hold;
    only A-Z are put in lower case. Shares are in parts per billion, smoothed by
    two uses of each term, and all arithmetic is in integers. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language, the furthest first; the
      value is ``(p - q)^2 / (p + q)``, rounded down, summed over all kept terms
    * part ``term``: the ``top`` terms that the source uses more than its language does

    Equal values are ranked by item. A null text, language or source counts as
    empty. Sources without a kept term take part; those of a language that keeps
    no term are at distance 0. Every row counts, repeated ones too, and an empty
    table gives no rows.
    """
    home = run_dir(documents.sparkSession, "source-divergence")
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count_terms, "lang string, source string, term string, texts long, uses long")
    # First by source, so that a common term reaches the next step as one row for each source.
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("texts").alias("texts"), F.sum("uses").alias("uses"))
    index = counts.groupBy("lang", "term").agg(
        F.sum("texts").alias("texts"), F.sum("uses").alias("all_uses"), F.collect_list(F.struct("source", "uses")).alias("entries"),
    )
    index = _stored(index.where(F.col("texts") >= least_texts).drop("texts"), f"{home}/index")
    entries = index.select("lang", "term", "all_uses", F.inline("entries"))
    languages = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_uses").alias("lang_total"))
    totals = entries.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = sources.fillna(0, ["total", "terms"]).withColumn("zero", F.when(F.col("terms") > 0, share("0", "total", "terms")))
    sources = _stored(sources, f"{home}/sources")

    shares = entries.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "zero", share("uses", "total", "terms").alias("p"), share("all_uses", "lang_total", "terms").alias("q"),
    )
    shares = _stored(shares, f"{home}/shares")
    peers = sources.select("lang", F.col("source").alias("peer"), F.col("zero").alias("peer_zero"))
    unused = sources.join(peers, "lang").where("source <> peer").select(
        "lang", "source", "peer", F.expr(f"IF(terms = 0, 0, terms * {gap('zero', 'peer_zero')})").alias("value"),
    )
    # Terms of equal share add the same against a source that lacks them.
    alike = shares.groupBy("lang", "source", "zero", "p").agg(F.count("*").alias("terms"))
    alone = alike.join(peers, "lang").where("source <> peer").groupBy("lang", "source", "peer").agg(
        F.sum(F.expr(f"terms * ({gap('p', 'peer_zero')} - {gap('zero', 'peer_zero')})")).alias("value"),
    )
    alone = alone.select("lang", "value", F.inline(F.array(F.struct("source", "peer"), F.struct(F.col("peer").alias("source"), F.col("source").alias("peer")))))
    met = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "zero")).alias("entries")).select("lang", "entries")
    met = met.mapInArrow(_meet, "lang string, source string, peer string, value long")
    pairs = unused.unionByName(alone).unionByName(met).groupBy("lang", "source", F.col("peer").alias("item")).agg(F.sum("value").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(gap("p", "q")).alias("value"))
    terms = terms.withColumn("rank", rank).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns).union(terms.withColumn("part", F.lit("term")).select(columns))
