"""Operators on documents against brute-force versions, exact round trips and planted cases. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from promolift.llm import bpe, near_copies, substring_copies, token_files
from promolift.llm.bpe import ByteBpe, decode_ids, encode_texts, read_text
from promolift.llm.decontaminate import best_match, find_benchmark_items
from promolift.llm.language import detect_languages, train_languages
from promolift.llm.near_copies import near_copy_classes
from promolift.llm.repetition import longest_repeats, repeated_lines, repetition_features
from promolift.llm.substring_copies import remove_repeated_passages
from promolift.llm.toxicity import fit_chain, score_chain
from promolift.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Null, empty, blank and odd texts that every operator has to take.
ODD = [None, "", " \n\t ", "one", "é ß 中文 \x00", "x" * 5000, "a " * 3000]
PIECES = ["a", "AAA", " ", "  ", "\n", "\t", "\r\n", "'s", "'LL", "é", "É", "é", " ", " ", "\x1c", "中", "½", "123", "!!.,",
          "<|endoftext|>", "<|endof", "🙂", "​", "Σ", "don't", "\x00", "İ", "word.", "Ünïcödé", "thatioued", "ª"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_words(rng: random.Random, n: int, kinds: int = 5000) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def documents(spark, texts, ids=None, **more):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, "x", None) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, pack string, rest string")


def test_repeats_match_a_direct_search():
    rng = random.Random(1)
    for _ in range(60):
        texts = ["".join(rng.choice("abé") + rng.choice([" ", "\n", "  "]) for _ in range(rng.randint(0, 30))) for _ in range(3)] + [None]
        expected, lines = [], []
        for text in texts:
            words = WORD.findall(text or "")
            for i in range(len(words)):
                runs = [next((k for k in range(len(words)) if max(i, j) + k == len(words) or words[i + k] != words[j + k]), 0) for j in range(len(words)) if j != i]
                expected.append(max(runs, default=0))
            full = [line for line in (text or "").split("\n") if WORD.search(line)]
            lines.append(len(full) - len(set(full)))
        words = Words(pa.array(texts, pa.string()))
        assert longest_repeats(words).tolist() == expected
        assert repeated_lines(words).tolist() == lines


def test_repetition_keeps_plain_text_and_rejects_repeats(spark):
    rng = random.Random(2)
    plain, part = " ".join(random_words(rng, 300)), random_words(rng, 70)
    looped = " ".join(random_words(rng, 400) + part + random_words(rng, 9) + part)
    rows = {r.doc_id: r for r in repetition_features(documents(spark, [plain, looped, "a b c " * 40, *ODD])).collect()}
    assert [rows[i].kept for i in range(3)] == [True, False, False]
    assert [rows[i].base_failed for i in range(3)] == [False, False, True]
    assert rows[1].longest_repeat == 70 and len(rows) == 3 + len(ODD)


def test_passages_of_earlier_documents_are_removed(spark, monkeypatch):
    """Every window of thirteen words is compared directly; small packs and buckets make texts travel."""
    monkeypatch.setattr(substring_copies, "PACK_CHARS", 4000)
    monkeypatch.setattr(substring_copies, "BUCKET_CHARS", 9000)
    rng = random.Random(3)
    pool = [random_words(rng, rng.randint(10, 40)) for _ in range(12)]
    texts, ids = list(ODD), list(range(len(ODD)))
    for i in range(150):
        parts = [w for _ in range(rng.randint(0, 4)) for w in (rng.choice(pool)[rng.randint(0, 8) :] if rng.random() < 0.5 else random_words(rng, 20))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
        ids.append(100 + i if i % 40 else None)
    texts, ids = texts + texts[-2:], ids + ids[-2:]
    first: dict = {}
    large = 2**63 - 1
    for i, text in zip(ids, texts):
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            key = tuple(words[k : k + 13])
            first[key] = min(first.get(key, large), large if i is None else i)
    expected = []
    for i, text in zip(ids, texts):
        words = WORD.findall(text or "")
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < (large if i is None else i) for j in range(13)}
        expected.append((i, len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    out = remove_repeated_passages(documents(spark, texts, ids))
    assert out.columns == ["doc_id", "text", "pack", "rest", "n_words", "n_removed"]
    got = [(r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in out.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(e[2] for e in expected) > 500


def test_near_copies_share_a_class(spark):
    """Texts whose runs of five words have a weighted Jaccard similarity of 0.8 are linked, others are not."""
    rng = random.Random(4)
    texts = []
    for _ in range(40):
        words = random_words(rng, rng.choice([60, 300]))
        texts.append(" ".join(words))
        for _ in range(3):
            changed = list(words)
            for _ in range(rng.randint(0, len(words) // 30)):
                changed[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(changed))
    texts += [*ODD, "one", "one"]
    runs = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (WORD.findall(t or "") for t in texts)]
    classes = {r.doc_id: r.class_id for r in near_copy_classes(documents(spark, texts)).collect()}
    assert len(classes) == len(texts)
    for a in range(160):
        for b in range(a):
            alike = sum((runs[a] & runs[b]).values()) >= 0.8 * sum((runs[a] | runs[b]).values())
            assert not alike or classes[a] == classes[b]
            assert a // 4 == b // 4 or classes[a] != classes[b]
    one = [i for i, t in enumerate(texts) if t == "one"]
    assert {classes[i] for i in one} == {one[0]}
    assert all(classes[160 + i] == 160 + i for i in range(3))


def test_blank_texts_and_repeated_ids_have_one_class_each(spark):
    """Blank texts are copies of nothing, and one text of a repeated id counts in every step."""
    rng = random.Random(14)
    texts = [" ".join(random_words(rng, 40)) for _ in range(6)]
    rows = [(1, ""), (2, ""), (3, " \n"), (4, None), (5, texts[0])] + [(10 + i, texts[i]) for i in range(6)] + [(20 + i, texts[j]) for i in range(6) for j in (i, (i + 1) % 6)]
    found = {r.doc_id: r.class_id for r in near_copy_classes(documents(spark, [t for _, t in rows], [i for i, _ in rows])).collect()}
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in texts}
    first = {t: 10 + i if i else 5 for i, t in enumerate(texts)}
    expected = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5} | {10 + i: first[texts[i]] for i in range(6)}
    expected |= {20 + i: first[min((texts[i], texts[(i + 1) % 6]), key=digest.get)] for i in range(6)}
    assert found == expected


def test_unfinished_classes_are_an_error(spark, tmp_path, monkeypatch):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)], "id long, centre long")
    assert {r[0] for r in near_copies.connected(links, f"{tmp_path}/a").select("class").collect()} == {0}
    monkeypatch.setattr(near_copies, "ROUNDS", 2)
    with pytest.raises(RuntimeError):
        near_copies.connected(links, f"{tmp_path}/b")


def test_near_copies_within_a_family_of_texts_on_one_template(spark, monkeypatch):
    """Members are just under 0.8 to each other, so that most centres are similar to neither text of a true pair."""
    monkeypatch.setattr(near_copies, "BLOCK_SIGNATURES", 100)
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 150)
    rng = random.Random(11)
    template, texts = random_words(rng, 400), []
    for i in range(300):
        words = list(template)
        for k in rng.sample(range(80), 6):
            words[5 * k + 2] = f"own{i}"
        texts.append(" ".join(words))
        if i % 3 == 0:
            for k in rng.sample(range(80), 8):
                words[5 * k + 2] = f"copy{i}"
            texts.append(" ".join(words))
    order = rng.sample(texts, len(texts))
    runs = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in map(str.split, order)]
    pairs = [(a, b) for a in range(len(runs)) for b in range(a) if (same := sum((runs[a] & runs[b]).values())) >= 0.8 * (2 * 396 - same)]
    parent = list(range(len(runs)))
    for a, b in pairs:
        low, high = sorted((parent[a], parent[b]))
        parent = [low if p == high else p for p in parent]
    assert 60 < len(pairs) and len(set(parent)) > 150
    found = {r.doc_id: r.class_id for r in near_copy_classes(documents(spark, order)).collect()}
    assert [found[i] for i in range(len(runs))] == parent


def test_blocks_of_a_set_are_searched_by_several_tasks(spark):
    """Also where the rows come dealt by the set's key alone, as after a join on it."""
    rows = [(i, i, "one", b"\0" * 2 * near_copies.COORDINATES) for i in range(40)]
    members = spark.createDataFrame(rows, "id long, class long, key string, signature binary").repartition(4, "key")
    asked = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = near_copies.bridged(members, ["key"], "signature", F.lit(4).cast("long"), near_copies.close_signatures, 0.5)
        tasks = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", asked)
    assert len({r.task for r in tasks}) > 1
    parent = {i: i for i in range(40)}
    for r in tasks:
        low, high = sorted((parent[r.id], parent[r.centre]))
        parent = {i: low if p == high else p for i, p in parent.items()}
    assert set(parent.values()) == {0}


def test_copies_and_leaks_are_dropped_whatever_their_ids(spark, tmp_path):
    """Null and repeated ids; a leak takes no other row of the same id with it."""
    rng = random.Random(13)
    copied, plain, leaked = (" ".join(random_words(rng, 60)) for _ in range(3))
    docs = documents(spark, [copied, copied, copied, plain, leaked, leaked, None], [None, 5, 5, 7, None, 7, None])
    once = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert once.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in once.collect()), key=str) == sorted([(5, copied), (7, plain), (7, leaked), (None, None)], key=str)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted([(None, copied), (5, copied), (5, copied), (7, plain), (None, None)], key=str)


def test_edit_distance_and_benchmark_matches(spark):
    rng = random.Random(5)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(lo, 14))) for lo in (1, 0))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        masks: defaultdict = defaultdict(int)
        for i, c in enumerate(item):
            masks[c] |= 1 << i
        assert best_match(item, masks, text, 3)[0] == min(row)
    item = " ".join(random_words(rng, 30))
    near = item.replace("w", "v", 3)
    far = " ".join(w if i % 2 else "other" for i, w in enumerate(item.split()))
    texts = ["start " + item.upper().replace(" ", "\n ") + " end", near, far, " ".join(random_words(rng, 500)), *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 7, 0), (1, 7, 3)]
    assert find_benchmark_items(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_benchmark_items_with_replaced_words_or_many_typos(spark):
    """A short item with one and two other words, with a typo in every tenth character, and with three other words."""
    item = "which of these rivers flows through four capitals before it reaches the black sea"
    one = item.replace("capitals", "governments")
    two = one.replace("through", "alongside")
    typos = "".join("#" if i % 10 == 5 else c for i, c in enumerate(item))
    texts = [f"start {t} end" for t in (item, one, two, typos, two.replace("reaches", "discovers"))]
    found = find_benchmark_items(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {0, 1, 2, 3}


def test_short_benchmark_items_match_as_whole_words(spark):
    texts = ["Forty  Two is it", "it is forty two", "forty twos", "fortytwo", "forty two", "forty too", *ODD]
    benchmark = spark.createDataFrame([(1, "forty two"), (2, " "), (3, "")], "item_id long, text string")
    assert sorted(map(tuple, find_benchmark_items(documents(spark, texts), benchmark).collect())) == [(0, 1, 0), (1, 1, 0), (4, 1, 0)]


def test_benchmark_search_equals_a_comparison_with_every_part(spark):
    """Items are planted with up to one edit in ten characters; every text is also searched in full."""
    rng = random.Random(15)
    items = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(45, 90))).strip() for _ in range(12)]
    items = [" ".join(i.split()) for i in items if len(" ".join(i.split())) >= 40]
    texts = []
    for _ in range(60):
        item = list(rng.choice(items))
        for _ in range(rng.randint(0, len(item) // 7)):
            item[rng.randrange(len(item))] = rng.choice(["x", "", "yz"])
        texts.append("".join(rng.choice("ijklm ") for _ in range(40)) + "".join(item) + "".join(rng.choice("ijklm ") for _ in range(40)))
    expected = set()
    for doc, text in enumerate(" ".join(t.split()) for t in texts):
        for number, item in enumerate(items):
            row = [0] * (len(text) + 1)
            for i, c in enumerate(item, 1):
                new = [i]
                for j, d in enumerate(text, 1):
                    new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
                row = new
            if min(row) <= len(item) // 10:
                expected.add((doc, number, min(row)))
    found = find_benchmark_items(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = {tuple(r) for r in found.collect() if r.edits <= len(items[r.item_id]) // 10}
    assert found == expected and 20 < len(expected) < 60


def test_byte_bpe_equals_the_library(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25))) for _ in range(2000)] + [t or "" for t in ODD]
    path = vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), ByteBpe(read_text(path))
    for text, ids, found in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == found.ids
        assert own.decode(ids) == library.decode(found.ids, skip_special_tokens=False)
    back = decode_ids(encode_texts(documents(spark, ODD), path), path)
    assert sorted((r.doc_id, r.decoded) for r in back.collect()) == [(i, t or "") for i, t in enumerate(ODD)]


def test_byte_bpe_is_the_same_when_few_runs_are_remembered(monkeypatch):
    path = vocabulary("byte_bpe_50k.json")
    texts = ["one two three", "two four <|endoftext|> one", "", "four five six", "one two three"]
    expected = ByteBpe(read_text(path)).encode(texts)
    monkeypatch.setattr(bpe, "REMEMBERED", 2)
    own = ByteBpe(read_text(path))
    assert [own.encode([t])[0] for t in texts] == expected
    assert " four" not in own.known


def test_texts_are_encoded_in_small_pieces(spark):
    many = documents(spark, ["word " * 20_000] * 80).coalesce(1)
    sizes = bpe._mapped(many, vocabulary("byte_bpe_50k.json"), "text", [], ("bytes", "long"), lambda _, piece: ([piece.column(0).nbytes] * piece.num_rows,))
    found = [r.bytes for r in sizes.collect()]
    assert len(found) == 80 and max(found) < 3_500_000


def test_encoding_can_leave_the_texts_behind(spark):
    rows = encode_texts(documents(spark, ["a b", None]), vocabulary("byte_bpe_50k.json"), keep_text=False)
    assert "text" not in rows.columns
    assert sorted((r.doc_id, r.n_tokens) for r in rows.collect()) == [(0, 2), (1, 0)]


def test_token_files_hold_the_ids_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    monkeypatch.setattr(token_files, "FILE_TOKENS", 3000)
    rng = random.Random(7)
    texts = ODD + ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    ids = rng.sample(range(-1000, 5000), len(texts))
    path = vocabulary("word_bpe_49k.json")
    found = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    expected, start = [], 0
    for doc, tokens in sorted(zip(ids, ([*f.ids, 1] for f in found))):
        expected.append((doc, start, len(tokens), np.array(tokens, "<u4").tobytes()))
        start += len(tokens)
    directory = token_files.write_token_files(documents(spark, texts, ids), path, str(tmp_path / "run"))
    assert directory.count() > 5
    got = token_files.read_token_files(directory).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got) == expected


def test_a_damaged_block_is_noticed():
    ids = np.arange(1000, dtype=np.uint64) % 7
    table = token_files.Table.of(ids)
    block = token_files.encode_block(table, np.arange(1), np.array([1000]), ids)
    slots = np.repeat(np.arange(7), table.frequencies.astype(np.int64))
    assert (token_files.decode_block(table, slots, block)[2] == ids).all()
    with pytest.raises(ValueError):
        token_files.decode_block(table, slots, block[:-1] + bytes([block[-1] ^ 1]))


def made_up_language(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_languages_and_mixtures(spark):
    """Two invented languages over different letters; one text mixes both."""
    rng = random.Random(8)
    rows = [(made_up_language(rng, letters, 60), name) for letters, name in (("aeioklm", "kl"), ("uyprstz", "zt")) for _ in range(30)]
    model = train_languages(spark.createDataFrame([*rows, (None, "kl"), ("abc", None)], "text string, lang string"))
    mixed = made_up_language(rng, "aeioklm", 75) + " " + made_up_language(rng, "uyprstz", 25)
    texts = [made_up_language(rng, "aeioklm", 40), made_up_language(rng, "uyprstz", 40), mixed, "123 !!", *ODD]
    found = {r.doc_id: r for r in detect_languages(documents(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["kl", "zt", "kl", "und", "und", "und", "und"]
    assert found[0].languages == {"kl": 1.0} and abs(found[2].languages["kl"] - 0.75) < 0.05
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == len(texts)


def test_a_rare_second_language_is_found_behind_a_relative_of_the_first(spark):
    """Three invented languages; the second is close to the first and not in the text."""
    rng = random.Random(12)
    letters = {"kl": "aeioklm", "km": "aeioklmn", "zt": "uyprstz"}
    rows = [(made_up_language(rng, letters[name], 60), name) for name in letters for _ in range(30)]
    model = train_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = made_up_language(rng, letters["kl"], 180) + " " + made_up_language(rng, letters["zt"], 20)
    found = detect_languages(documents(spark, [mixed]), model).first()
    assert set(found.languages) == {"kl", "zt"} and abs(found.score - 0.9) < 0.03


def test_toxicity_chain_on_held_out_texts(spark):
    """Invented insults, some only by their stem; junk is the earlier category."""
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(900):
        words, junk, toxic = random_words(rng, 60), rng.random() < 0.3, rng.random() < 0.3
        if toxic:
            words[rng.randrange(60)] = rng.choice(["zonk.", f"grumf{rng.randrange(999)}"])
        texts.append(" ".join(w + "!!" * junk for w in words))
        labels.append((i, int(junk), int(toxic)))
    table = spark.createDataFrame([*labels[:600], (None, 1, 1), (601, None, 1)], "doc_id long, junk int, toxic int")
    docs = documents(spark, texts + ODD)
    scored = score_chain(docs, fit_chain(docs, table, ["junk", "toxic"]), ["junk", "toxic"])
    rows = {r.doc_id: r for r in scored.collect()}
    assert scored.columns == [*docs.columns, "p_junk", "p_toxic"] and len(rows) == 900 + len(ODD)
    for column, place in (("p_junk", 1), ("p_toxic", 2)):
        right = sum((rows[label[0]][column] > 0.5) == bool(label[place]) for label in labels[602:])
        assert right > 0.97 * len(labels[602:])


def test_nothing_is_toxic_without_labelled_texts(spark):
    docs = documents(spark, ["a b c", None])
    for labels in ([], [(99, 1, 1)]):
        chain = fit_chain(docs, spark.createDataFrame(labels, "doc_id long, junk int, toxic int"), ["junk", "toxic"])
        assert all(r.p_junk < 0.01 and r.p_toxic < 0.01 for r in score_chain(docs, chain, ["junk", "toxic"]).collect())


def corpus(spark, folder, rows, labels, items):
    """A small made-up corpus with columns that operators use inside."""
    names = "doc_id long, text string, lang string, source string, n_chars int, row_key string, is_toxic string, p_toxic string, n_words string, n_removed string"
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), f"k{i}", "own", "own", "own", "own") for i, t in rows], names).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_keeps_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(16)
    clean = [" ".join(random_words(rng, 80)) for _ in range(5)]
    item, passage, other = (" ".join(random_words(rng, n)) for n in (20, 60, 60))
    rows = [*enumerate(clean), (10, clean[0]), (11, clean[1] + " more"), (12, f"{clean[4][:9]} {item} end"), (13, passage), (14, f"{other} {passage} end"), (15, None), (None, "")]
    corpus(spark, str(tmp_path), rows, [], [(1, item), (2, "w1")])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        assert docs.columns == columns
    found = {r.doc_id: r for r in docs.collect()}
    assert set(found) == {0, 1, 2, 3, 4, 13, 14, 15, None} and found[14].text.split() == [*other.split(), "end"]
    assert all(r.row_key == f"k{i}" and {r.is_toxic, r.p_toxic, r.n_words, r.n_removed} == {"own"} for i, r in found.items())
    ids = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(ids) == set(found) and ids[15] == ids[None] == 0 < ids[14]


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    corpus(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
