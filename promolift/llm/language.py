"""Language identification that allows for mixed texts.

Each language has a distribution of hashed four-byte runs, counted over all
labelled texts. A text is a mixture: expectation-maximisation finds the share
of words in each language. The set starts with the likeliest language and takes
in the one that raises the likelihood most, as long as that is by more than the
penalty of a larger set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolift.llm.words import GOLDEN, Words, mix, slices

GRAM, BUCKETS = 4, 1 << 15
TURNS = 12
#: Log likelihood that each further language costs, times the logarithm of the number of words.
PENALTY = 4.0
UNKNOWN = "und"
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass
class LanguageModel:
    names: list[str]
    #: Log probability of each bucket in each language.
    logs: np.ndarray


def grams(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Lower-case words, and for each run of bytes in a word or at its start the word and a bucket."""
    words = Words(pc.utf8_lower(texts.cast(pa.large_string())))
    size = words.end - words.start
    word = np.repeat(np.arange(len(words)), size)
    at = np.repeat(words.start - (np.cumsum(size) - size), size) + np.arange(len(word))
    left = np.minimum(words.end[word] - at, GRAM).astype(np.uint32)
    four = np.ndarray((len(words.padded) - 3,), "<u4", words.padded, strides=(1,))[at]
    four &= np.uint32(0xFFFFFFFF) >> ((np.uint32(4) - left) * np.uint32(8))
    # The first run of a word differs from the same run inside one.
    first = (at == words.start[word]).astype(np.uint64) << np.uint64(32)
    return words, word, (mix((four | first) * GOLDEN) % np.uint64(BUCKETS)).astype(np.int64)


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count the byte runs of every labelled text. Rows with a null text or language teach nothing.

    Tasks send their counts by language and bucket, so what reaches the Spark
    driver is bounded by the number of languages.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            words, word, bucket = grams(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            code = langs.indices.to_numpy()[words.text[word]]
            for i, name in enumerate(langs.dictionary.to_pylist()):
                found = np.bincount(bucket[code == i], minlength=BUCKETS)
                counts[name] = counts.get(name, 0) + found
        for name, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(found[used])], ["lang", "bucket", "n"])

    sums = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    names = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((max(1, len(names)), BUCKETS), smoothing)
    code = pc.index_in(table.column("lang"), pa.array(names, pa.string())).to_numpy()
    counts[code, table.column("bucket").to_numpy()] += table.column("n").to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def mixtures(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """The share of each language in each text; rows of zeros for texts without words."""
    words, word, bucket = grams(texts)
    kinds, n_words = len(model.names), np.diff(words.first)
    shares = np.zeros((words.texts, kinds))
    full = np.flatnonzero(n_words)
    if not len(full):
        return shares
    logs = np.stack([np.bincount(word, model.logs[k][bucket], len(words)) for k in range(kinds)], axis=1)
    top = logs.max(axis=1, keepdims=True)
    fit = np.exp(np.maximum(logs - top, -30))
    starts, owner = np.cumsum(n_words[full]) - n_words[full], np.repeat(np.arange(len(full)), n_words[full])
    sets = np.add.reduceat(logs, starts, axis=0).argmax(axis=1)[:, None]
    shares[full, sets[:, 0]] = 1
    best = np.add.reduceat(np.log(fit[np.arange(len(fit)), sets[owner, 0]]), starts)
    live = np.arange(len(full))
    for size in range(2, kinds + 1):
        chosen = np.isin(owner, live)
        part, likely, count = np.searchsorted(live, owner[chosen]), fit[chosen], n_words[full[live]]
        first = np.cumsum(count) - count
        member = np.zeros((len(live), kinds), bool)
        np.put_along_axis(member, sets, True, axis=1)
        # Any other language may be the next: a relative of the main one is often likelier for the whole text than the real second.
        absent = np.argsort(member, axis=1, kind="stable")[:, : kinds - size + 1]
        raised, larger, found = np.full(len(live), -np.inf), np.zeros((len(live), size), np.int64), np.zeros((len(live), size))
        for next_ in absent.T:
            tried = np.c_[sets, next_]
            of, share = np.take_along_axis(likely, tried[part], axis=1), np.full(tried.shape, 1 / size)
            for _ in range(TURNS):
                weight = of * share[part]
                weight /= weight.sum(axis=1, keepdims=True)
                share = np.add.reduceat(weight, first, axis=0) / count[:, None]
            total = np.add.reduceat(np.log((of * share[part]).sum(axis=1)), first) - PENALTY * (size - 1) * np.log1p(count)
            better = total > raised
            raised[better], larger[better], found[better] = total[better], tried[better], share[better]
        better = raised > best[live]
        live, sets = live[better], larger[better]
        if not len(live):
            break
        best[live], shares[full[live]] = raised[better], 0
        shares[full[live][:, None], sets] = found[better]
    return shares


def has_letter(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    out = np.add.reduceat(np.r_[LETTER[words.data], False].astype(np.int64), words.bounds[:-1]) * (np.diff(words.bounds) > 0) > 0
    for i in np.flatnonzero(~out & (np.diff(words.first) > 0)):
        out[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return out


def detect_languages(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the languages of every text.

    Returns one row per input row: the id, ``lang_pred`` (the language of most
    words, the first by name in a tie), ``score`` (its share) and ``languages``
    (the share of each language in the chosen set). Texts that are null or hold
    no letter, and all texts if the model knows no language, are ``und`` with
    score 0 and no languages.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = StructType([rows.schema["id"]]).add("lang_pred", "string").add("score", "double")
    schema = schema.add("shares", "binary")
    names = F.array(*(F.lit(n) for n in model.names)) if model.names else F.array().cast("array<string>")

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text"):
            known = has_letter(batch.column("text")) & bool(model.names)
            shares = mixtures(model, batch.column("text")) if model.names else np.zeros((len(batch), 1))
            shares[~known] = 0
            lead = shares.argmax(axis=1)
            pred = [model.names[i] if k else UNKNOWN for i, k in zip(lead, known)]
            text_ = [",".join(f"{s:.4f}" for s in row).encode() for row in shares]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(pred), pa.array(np.minimum(shares.max(axis=1), 1.0)), pa.array(text_, pa.binary())], schema.names,
            )

    found = rows.mapInArrow(detect, schema)
    listed = F.map_from_arrays(names, F.slice(F.split(F.col("shares").cast("string"), ",").cast("array<double>"), 1, len(model.names) or 1)) if model.names else F.create_map().cast("map<string,double>")
    return found.select(F.col("id").alias(doc_id), "lang_pred", "score", F.map_filter(listed, lambda _, share: share > 0).alias("languages"))
