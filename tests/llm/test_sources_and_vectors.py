"""Source vocabularies, hard negatives and edit fingerprints against direct versions. All texts and vectors are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from promolift.llm import edit_fingerprints, hard_negatives, source_divergence
from promolift.llm.edit_fingerprints import add_fingerprints, add_likeness, fingerprint, likeness

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def direct_divergence(rows, least, top):
    """Every pair of sources over every kept term, with Python integers."""
    texts, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source, terms = lang or "", source or "", TERM.findall((text or "").translate(LOWER))
        sources[lang].add(source)
        uses[lang, source].update(terms)
        texts[lang].update(set(terms))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in texts[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept)

        of = {s: shares(uses[lang, s]) for s in names}
        every = shares(sum((uses[lang, s] for s in names), Counter()))
        for s in names:
            pairs = sorted((-gap(of[s], of[o]), o.encode(), o) for o in names if o != s)
            more = sorted((-((of[s][t] - every[t]) ** 2 // (of[s][t] + every[t])), t.encode(), t) for t in kept if uses[lang, s][t] and of[s][t] > every[t])
            for part, found in (("pair", pairs), ("term", more[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_divergence_matches_a_direct_comparison(spark, monkeypatch, small):
    """Small pieces, counters and index parts are cut and put together again."""
    if small:
        monkeypatch.setattr(source_divergence, "PIECE", 16)
        monkeypatch.setattr(source_divergence, "HELD", 30)
        monkeypatch.setattr(source_divergence, "ENTRIES", 7)
    rng = random.Random(1)
    kinds = ["Word", "word", "ÉTÉ", "été", "中文", "a", "B", "x1y", "don't", "zz_top", "ß"] + [f"{c}{d}" for c in "abcdef" for d in "ghijk"]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s10", None, "é"]), " ".join(rng.choices(kinds, k=rng.randint(0, 25)))) for _ in range(150)]
    # A language that keeps no term, a source without one, equal texts, and a null and an empty text.
    rows += [("fr", "s1", "seul"), ("fr", "s2", None), ("fr", "s3", "seul"), ("en", "s99", ""), ("en", "s98", "12 34"), *[("de", "s1", "gleich " * 500)] * 4]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, uses int, item string")
    got = [tuple(r) for r in source_divergence.source_divergence(table, least_texts=4, top=3).collect()]
    assert len(got) == len(set(got)) and set(got) == direct_divergence(rows, 4, 3)
    assert {r[4] for r in got if r[0] == "fr"} == {0}


def test_divergence_of_an_empty_table(spark):
    table = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.source_divergence(table).collect() == []


def test_shares_of_huge_counts_do_not_overflow(spark):
    row = spark.range(1).select(source_divergence.share("7000000000000000L", "9000000000000000L", "50L").alias("p")).first()
    assert row.p == 1 + 10**9 * (7 * 10**15 + 2) // (9 * 10**15 + 100)


def direct_negatives(rows, anchor, positives, negatives):
    """All scores of all rows, with Python integers."""
    valid = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            valid[i] = min(valid.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(4 * x) for x in vector]) for i, (label, vector) in valid.items()}
    out = set()
    for a, (label, row) in whole.items():
        if not anchor(a):
            continue
        order = sorted((-sum(x * y for x, y in zip(row, other)), i) for i, (_, other) in whole.items() if i != a)
        for p, positive in [(p, i) for p, i in order if whole[i][0] == label][:positives]:
            fits = [(s, i) for s, i in order if whole[i][0] != label and 80 * -p <= 100 * -s <= 100 * -p][:negatives]
            out |= {(a, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(fits)}
    return out


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_negatives_match_a_full_comparison(spark, monkeypatch, spread):
    """Several small trees; tight groups, equal vectors, ties, odd rows and repeated ids."""
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 5)) * 3
    rows = [(i, int(rng.integers(4)), [float(x) for x in centres[rng.integers(6)] + rng.normal(size=5) * spread]) for i in range(500)]
    rows += [(i, i % 3, [1.0, 2.0, -1.0, 0.5, 2.0]) for i in range(500, 560)]
    rows += [(600, None, [1.0] * 5), (610, 1, None), (620, 1, [1.0, None, 1.0, 1.0, 1.0]), (630, 1, [float("nan")] * 5), (640, 1, [float("inf")] * 5),
             (None, 1, [1.0] * 5), (650, 1, [0.0] * 5), (660, 2, []), (670, 2, [9.0, 1.0]), (680, 7, [5.0] * 5), (10, 0, [2.0] * 5), (10, 0, [2.0] * 5)]
    table = spark.createDataFrame([(*r, 1.0, 0) for r in rows], "vec_id long, label int, embedding array<float>, score double, block int")
    kept = [(i, label, vector and [None if x is None else float(np.float32(x)) for x in vector]) for i, label, vector in rows]
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4, scale=4).collect()]
    expected = direct_negatives(kept, lambda i: i % 10 == 0, 3, 4)
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100


def test_searches_skip_most_of_a_clustered_tree():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32)) * 100
    rows = np.floor(centres[rng.integers(40, size=8000)] + rng.normal(size=(8000, 32)) * 3)
    tree = hard_negatives.CoverTree.of(np.arange(8000), np.zeros(8000, np.int64), rows)

    class Counted(np.ndarray):
        read = 0

        def __matmul__(self, other):
            Counted.read += len(self)
            return np.asarray(self) @ other

    tree.rows = tree.rows.view(Counted)
    found = tree.search(rows[5], 5, 0, True, np.array([-np.inf]), np.array([np.inf]), 5)[0]
    scores = rows @ rows[5]
    assert found == sorted((-int(s), i) for i, s in enumerate(scores) if i != 5)[:5]
    assert Counted.read < 1500


def test_no_vectors_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at : at + rng.randrange(2)] = rng.choice(["", "q", "zz"])
    return "".join(text)


def test_fingerprints_follow_the_number_of_edits(monkeypatch):
    """Few edits change little, half a text changes half, other texts share nothing; pieces do not matter."""
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(400)) for _ in range(60)]
    base = pa.array([fingerprint(t) for t in texts])
    near = [np.median(likeness(base, pa.array([fingerprint(edited(rng, t, n)) for t in texts]))) for n in (1, 10, 200)]
    assert near[0] > near[1] > 0.5 > near[2]
    halves = likeness(base, pa.array([fingerprint(a[: len(a) // 2] + b[len(b) // 2 :]) for a, b in zip(texts, texts[1:] + texts[:1])]))
    others = likeness(base, pa.array([fingerprint(t) for t in texts[1:] + texts[:1]]))
    assert 0.3 < halves.min() and halves.max() < 0.75 and others.max() < 0.2
    monkeypatch.setattr(edit_fingerprints, "PIECE", 100)
    assert [fingerprint(t) for t in texts] == base.to_pylist()


def test_fingerprint_columns(spark):
    """Null and empty texts are equal, equal texts have equal fingerprints, and other columns stay."""
    rows = [(1, None, "", "x"), (2, "", "a", None), (3, "same \U0001f642 text", "same \U0001f642 text", "y"), (4, "b" * 300_000, "b" * 300_000, "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint_of string")
    out = add_likeness(add_fingerprints(table, {"text": "one", "other": "two"}), {"near": ("one", "two")})
    assert out.columns == ["doc_id", "one", "two", "fingerprint_of", "near"]
    got = {r.doc_id: r for r in out.collect()}
    assert [got[i].near for i in (1, 3, 4)] == [1.0] * 3 and got[2].near < 0.3
    assert got[1].one == got[2].one == "0" * 128 and got[4].fingerprint_of == "z"
    assert add_fingerprints(table.limit(0), {"text": "one"}).collect() == []


def test_edited_copies_are_those_whose_walks_agree(spark, monkeypatch):
    """Families of edited texts, equal texts and blank ones; every two texts are compared directly."""
    monkeypatch.setattr(edit_fingerprints, "BLOCK_TEXTS", 7)
    rng = random.Random(17)
    texts = []
    for _ in range(15):
        texts.append("".join(rng.choices("etaoin shrdlu", k=rng.randint(200, 900))))
        texts += [edited(rng, texts[-1], rng.choice([0, 1, 3, 9])) for _ in range(4)]
    walks = [edit_fingerprints.written(t) for t in texts]
    parent = list(range(len(texts)))
    for a, one in enumerate(walks):
        for b, two in enumerate(walks[:a]):
            n = min(len(one), len(two))
            if (one[:n] == two[:n]).sum() >= 0.8 * max(len(one), len(two)):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    rows = [*enumerate(texts), (900, ""), (901, ""), (902, None), (None, texts[0])]
    found = edit_fingerprints.edited_copies(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(parent)) | {i: i for i in (900, 901, 902)}
    assert 15 < len(set(parent)) < 60
