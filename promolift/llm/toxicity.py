"""Toxicity categories by a chain of linear classifiers.

The chain predicts one category after the other. Each model sees the words of a
text and the probabilities of the categories before it. While fitting, those
come from models that had not seen the text (out-of-fold predictions), as they
will for new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from promolift.llm.words import GOLDEN, Words, mix, slices
from promolift.session import materialize

BUCKETS = 1 << 20
#: Bytes at the start of a word that count as features, so that unseen endings do not hide a stem.
STEMS = (4, 5, 6, 8)
FOLDS = 4


@dataclass
class Link:
    """A model of the chain: weights of buckets, of the categories before, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts and buckets of whole words, of word starts and of word ends, in lower case."""
    words = Words(pc.utf8_lower(texts.cast(pa.large_string())))
    spans = [(words.start, words.end), (np.maximum(words.end - 2, words.start), words.end)]
    spans += [(words.start, np.minimum(words.start + n, words.end)) for n in STEMS]
    for kind, (start, end) in enumerate(spans):
        key = mix(words.span_hashes(start, end) + GOLDEN * np.array(kind + 1, np.uint64))
        yield words.text, (key % np.uint64(BUCKETS)).astype(np.int64)


def distinct(text: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(text * BUCKETS + bucket)
    return both // BUCKETS, both % BUCKETS


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(row: np.ndarray, column: np.ndarray, width: int, extra: np.ndarray, truth: np.ndarray, turns: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on present columns and dense extra ones, by accelerated gradient descent.

    Returns the weights of the columns, of the extra columns and the intercept.
    Without texts to learn from, nothing belongs to the category.
    """
    if not len(truth):
        return np.r_[np.zeros(width + extra.shape[1]), -30.0]
    dense = np.c_[extra, np.ones(len(truth))]
    size = np.bincount(row, minlength=len(truth)) + (dense**2).sum(axis=1)
    step = 4 / max(1.0, np.quantile(size, 0.95))
    at = before = np.zeros(width + dense.shape[1])
    for turn in range(turns):
        ahead = at + (at - before) * turn / (turn + 3)
        score = np.bincount(row, ahead[column], len(truth)) + dense @ ahead[width:]
        gap = (sigmoid(score) - truth) / len(truth)
        slope = np.r_[np.bincount(column, gap[row], width), dense.T @ gap]
        slope[:-1] += decay * ahead[:-1]
        before, at = at, ahead - step * 8 * slope
    return at


def fit_chain(
    documents: DataFrame, labels: DataFrame, categories: list[str], doc_id: str = "doc_id", text: str = "text",
    most_rows: int = 20_000, most_features: int = 2_000,
) -> list[Link]:
    """Fit one model for each category, in the order given.

    ``labels`` has the id and a 0/1 column per category. At most ``most_rows``
    labelled texts are used, chosen by a hash of their id, and per category the
    ``most_features`` buckets that tell most about it, so what the Spark driver
    gathers is bounded. Rows with a null id, text or label are left out. Without
    any labelled text, the chain gives every text a probability of about 0.
    """
    known = labels.select(F.col(doc_id).alias("id"), *(F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories))).dropna()
    truths = [f"y{i}" for i in range(len(categories))]
    chosen = known.orderBy(F.xxhash64("id"), "id", *truths).limit(most_rows)
    # The labels are at most most_rows short rows: sent to the texts, they spare a shuffle of the whole corpus.
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    rows = materialize(rows.join(F.broadcast(chosen), "id").drop("id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts each bucket occurs, and in how many of each category."""
        counts = np.zeros((1 + len(truths), BUCKETS))
        for batch in slices(batches, "text"):
            weights = [np.ones(len(batch)), *(batch.column(y).to_numpy() for y in truths)]
            for text_, bucket in features(batch.column("text")):
                text_, bucket = distinct(text_, bucket)
                for total, weight in zip(counts, weights):
                    total += np.bincount(bucket, weight[text_], BUCKETS)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], ["bucket", "n", *truths])

    sums = rows.mapInArrow(count, ", ".join(["bucket long", "n double", *(f"{y} double" for y in truths)]))
    sums = materialize(sums.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("n", *truths))).where("n >= 5"))
    total = chosen.agg(F.count("*"), *(F.sum(y) for y in truths)).first()
    buckets = []
    for i, y in enumerate(truths):
        rate = (total[i + 1] or 0) / max(total[0], 1)
        told = (F.col(y) - F.col("n") * rate) ** 2 / F.col("n")
        buckets.append(np.sort([r[0] for r in sums.orderBy(told.desc(), "bucket").limit(most_features).select("bucket").collect()]).astype(np.int64))
    every = np.unique(np.concatenate(buckets))
    wanted = documents.sparkSession.sparkContext.broadcast(every)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text_, column = _present(batch.column("text"), wanted.value)
            ends = np.searchsorted(text_, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(column)), *(batch.column(y) for y in truths)], ["columns", *truths])

    table = rows.mapInArrow(pick, ", ".join(["columns array<long>", *(f"{y} double" for y in truths)])).toArrow()
    columns = table.column("columns").combine_chunks()
    n = len(table)
    row, column = np.repeat(np.arange(n), pc.list_value_length(columns).to_numpy(zero_copy_only=False).astype(np.int64)), columns.flatten().to_numpy()
    fold = np.random.default_rng(0).permutation(n) % FOLDS
    chain, earlier = [], np.zeros((n, 0))
    for y, own in zip(truths, buckets):
        truth = table.column(y).to_numpy()
        place = np.full(len(every) + 1, -1)
        place[np.searchsorted(every, own)] = np.arange(len(own))
        mine = place[column] >= 0
        r, c = row[mine], place[column[mine]]

        def fit(inside: np.ndarray) -> np.ndarray:
            number = np.cumsum(inside) - 1
            return fit_linear(number[r[inside[r]]], c[inside[r]], len(own), earlier[inside], truth[inside])

        unseen = np.zeros(n)
        for k in range(FOLDS):
            w = fit(fold != k)
            score = np.bincount(r, w[c], n) + earlier @ w[len(own) : -1] + w[-1]
            unseen[fold == k] = sigmoid(score)[fold == k]
        w = fit(np.ones(n, bool))
        chain.append(Link(own, w[: len(own)], w[len(own) : -1], float(w[-1])))
        earlier = np.c_[earlier, unseen]
    return chain


def _present(texts: pa.Array, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted buckets each text has: texts in order, and places in ``buckets``."""
    place = np.full(BUCKETS, -1, np.int32)
    place[buckets] = np.arange(len(buckets))
    found = [(t[hit], b[hit]) for t, b in features(texts) for hit in [place[b] >= 0]]
    text, bucket = distinct(*(np.concatenate(x) for x in zip(*found)))
    return text, place[bucket].astype(np.int64)


def score_chain(documents: DataFrame, chain: list[Link], categories: list[str], text: str = "text") -> DataFrame:
    """Add ``p_<category>`` for each category of the chain, which replace columns of these names.

    Whole texts are scored. Null and empty texts get what the intercepts say of
    a text without words; equal texts get equal scores.
    """
    names = [f"p_{c}" for c in categories]
    kept = [c for c in documents.columns if c not in names]
    shared = documents.sparkSession.sparkContext.broadcast(chain)
    rows = documents.select(F.col(text).alias("text"), F.struct(F.lit(0).alias(""), *(F.col(c) for c in kept)).alias("rest"))
    schema = StructType([rows.schema["rest"], *(StructField(f"p{i}", DoubleType()) for i in range(len(names)))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        every = np.unique(np.concatenate([link.buckets for link in chain]))
        weights = np.zeros((len(chain), len(every)))
        for w, link in zip(weights, chain):
            w[np.searchsorted(every, link.buckets)] = link.weights
        for batch in slices(batches, "text"):
            row, column = _present(batch.column("text"), every)
            earlier = np.zeros((len(batch), 0))
            for w, link in zip(weights, chain):
                p = sigmoid(np.bincount(row, w[column], len(batch)) + earlier @ link.earlier + link.intercept)
                earlier = np.c_[earlier, p]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), *(pa.array(np.ascontiguousarray(p)) for p in earlier.T)], schema.names)

    out = rows.mapInArrow(score, schema)
    return out.select(*(F.col("rest").getField(c).alias(c) for c in kept), *(F.col(f"p{i}").alias(n) for i, n in enumerate(names)))
