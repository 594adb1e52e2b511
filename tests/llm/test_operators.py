"""Operators for training data against brute force, exact round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from kelvin.llm import chat, components, language, near, pieces, quality, sharding, spans, tiling, topk, words

WORDS = [a + b for a in "ba be bi bo bu da de di do du".split() for b in "lan ler mis nor pat quel rav sot tin vor".split()]


def prose(rng: random.Random, words: int) -> str:
    out = []
    while len(out) < words:
        sentence = rng.choices(WORDS, k=rng.randint(3, 12))
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:words])


def docs_of(spark, texts, first=0):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, first)], "doc_id long, text string, score string")


def empty_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, score string")


# Similar documents


def trigrams(text, n=3):
    w = (text or "").lower().split()
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, n, percent):
    rng = random.Random(5)
    texts = [None, "", "   ", "one", "ONE", "one two"]
    for length in (9, 12, 30, 80, 200, 700):
        base = prose(rng, length).split()
        for edits in (0, 0, 1, 1, 2, 4, 9, 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [trigrams(t, n) for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    got = {r["doc_id"]: r for r in near.near_duplicates(docs_of(spark, texts), n, percent).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_similar_documents_in_split_groups(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SETS", 4)
    base = prose(random.Random(1), 300).split()
    texts = [" ".join([*base[:i], "odd", *base[i + 1 :]]) for i in range(0, 60, 3)]
    got = near.near_duplicates(docs_of(spark, texts, first=7), 3, 90)
    assert {r["component_id"] for r in got.collect()} == {7}


def test_similar_documents_of_nothing(spark):
    assert near.near_duplicates(empty_docs(spark)).count() == 0


def word_runs(text, n):
    found = words.split_words(text)
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


@pytest.mark.parametrize("n", [1, 3])
def test_shingle_sets_equal_sets_of_word_runs(n):
    # Made-up words of all lengths, with zero bytes and with white space that only Unicode knows.
    pieces, rng = ["a", "B", "b", "\0", "a\0", "é", "\u3000", "\x85", *("x" * k for k in (7, 8, 9, 16, 17, 64, 65, 200))], random.Random(5)
    texts = [None, "", " ", "a", " a b ", *("".join(rng.choice(pieces) + rng.choice(["", " ", "\t\n", "\r\x0b\x0c"]) for _ in range(rng.randrange(30))) for _ in range(500))]
    batch = pa.RecordBatch.from_arrays([pa.array(["left out", *texts])], names=["text"]).slice(1)
    found, ends = words.shingle_sets(batch, n)
    expected = [word_runs(text, n) for text in texts]
    assert np.diff(ends).tolist() == [len(runs) for runs in expected]
    assert len(np.unique(found)) == len(set().union(*expected))
    assert all((a[1:] > a[:-1]).all() for a in np.split(found, ends[1:-1]))


def test_shingle_sets_take_less_time_than_word_by_word():
    rng = random.Random(6)
    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(str(rng.randrange(50_000)) for _ in range(400)) for _ in range(1000)])], names=["text"])
    start, hashes = time.process_time(), words.WordHashes()
    one_by_one = [np.unique(words.shingles(hashes.of(text.as_py()), 3)) for text in batch.column("text")]
    middle = time.process_time()
    _, ends = words.shingle_sets(batch, 3)
    assert time.process_time() - middle < middle - start
    assert np.diff(ends).tolist() == [len(a) for a in one_by_one]


def test_parts_of_sets_take_little_room_in_the_shuffle():
    parts = np.sort(np.random.default_rng(1).integers(0, 2**38, 600, dtype=np.uint64))
    docs = np.random.default_rng(2).integers(10**12, 10**12 + 2000, 600)
    sent = [near.packed(x) for x in (parts, docs)]
    assert [near.unpacked(x).tolist() for x in sent] == [parts.tolist(), docs.tolist()]
    assert sum(len(pa.compress(x, "lz4", asbytes=True)) for x in sent) < 8 * len(parts)


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.connected_components(edges)
    assert found.count() == 201
    assert [r[0] for r in found.select("component").distinct().collect()] == [0]


# Repeated passages


def test_repeated_passages_stay_once(spark):
    rng = random.Random(2)
    passage = prose(rng, 59) + " Ends here."
    texts = [prose(rng, 120) for _ in range(6)]
    for i in (1, 3, 4):
        cut = texts[i].index(" ", 200)
        texts[i] = f"{texts[i][:cut]} {passage} {texts[i][cut + 1:]}"
    texts += [texts[0], None, ""]
    got = {r["doc_id"]: r for r in spans.remove_repeats(docs_of(spark, texts)).collect()}
    assert [i for i in got if got[i]["text"] and passage in got[i]["text"]] == [1]
    assert all(got[i]["text"] == texts[i] for i in (0, 1, 2, 5, 7, 8))
    assert got[6]["text"] == ""
    assert got[3]["removed_sentences"] > 0
    assert not set(passage.split(". ")[1:-1]) & set(got[4]["text"].split(". "))
    assert spans.remove_repeats(empty_docs(spark)).count() == 0


def test_repeated_passages_of_rows_that_share_an_id(spark):
    rng = random.Random(12)
    copied, short, long = prose(rng, 60), prose(rng, 50), prose(rng, 300)
    rows = [(1, copied), (1, copied), (2, short), (2, long + " " + short), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r["doc_id"], r["text"]) for r in spans.remove_repeats(docs).collect()]
    assert sorted(t for i, t in got if i == 1) == ["", copied]
    assert (None, "") in got
    # Whichever of the two comes first, all that they hold is there once.
    kept = " ".join(t for i, t in got if i == 2)
    assert all(kept.count(s) == 1 for s in {*long.split(". ")[:-1], *short.split(". ")[:-1]})


@pytest.mark.parametrize("before", [",", " |", " 7", " USA", ' "so"'])
def test_passages_pasted_after_any_character(spark, before):
    rng = random.Random(14)
    # One sentence of over 50 words, which no shorter run of its own can stand for.
    passage = " ".join(rng.choices(WORDS, k=55)).capitalize() + "."
    texts = [f"{prose(rng, 30)[:-1]}{before} {passage} {prose(rng, 30)}" for _ in range(3)]
    got = spans.remove_repeats(docs_of(spark, texts)).collect()
    assert [r["doc_id"] for r in got if passage in r["text"]] == [0]


def test_passages_without_spaces_between_words(spark):
    rng = random.Random(15)

    def text(sentences: int) -> str:
        return "".join("".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(rng.randint(6, 15))) + "。" for _ in range(sentences))

    passage = text(5)
    texts = [text(4) + passage + text(4) for _ in range(3)]
    got = {r["doc_id"]: r["text"] for r in spans.remove_repeats(docs_of(spark, texts)).collect()}
    assert got == {0: texts[0], 1: texts[1].replace(passage, ""), 2: texts[2].replace(passage, "")}


def test_sentences_join_back_to_the_text():
    text = " One. two!  Three\n\nFour five Six? 7 \n"
    bounds = spans.sentence_bounds(text)
    assert "".join(text[a:b] for a, b in itertools.pairwise(bounds)) == text


# Sharding


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(400)] + ["same text"] * 50 + [None, "", None]
    rows = sharding.minimax_shards(docs_of(spark, texts), shards=7).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).all()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 7
    assert sizes.max() - sizes.min() < 2 * 800
    by_id = rows.set_index("doc_id")
    assert by_id.loc[0, "size"] == len(texts[0].encode()) + 8
    assert by_id.loc[0, "text_crc32"] == zlib.crc32(texts[0].encode())
    assert sharding.minimax_shards(empty_docs(spark)).count() == 0


@pytest.mark.parametrize("sizes", [[5, 5, 5, 5], [100, 1, 1, 1, 1], [1] * 9, [7, 2, 5, 10, 8], [3]])
def test_cuts_reach_the_smallest_capacity(spark, sizes):
    shards = 3
    cuts = sharding.shard_cuts(spark.createDataFrame(list(enumerate(sizes)), "atom int, bytes long"), shards)
    got = max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
    n = len(sizes)
    best = min(
        max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *c, n]))
        for k in range(shards) for c in itertools.combinations(range(1, n), k)
    )
    assert len(cuts) < shards
    assert got == best


# Decontamination


def test_reordered_benchmark_items_are_found(spark):
    rng = random.Random(4)
    items = [prose(rng, 40) for _ in range(5)]
    words = items[1].split()
    texts = [
        prose(rng, 100), f"{prose(rng, 30)} {items[0].upper()} {prose(rng, 30)}",
        f"{' '.join(words[20:])} and then {' '.join(words[:20])}", " ".join(words[:12]) + prose(rng, 50), None, "",
    ]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    got = tiling.contaminated(docs_of(spark, texts), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["covered_words"]) for r in got) == [(1, 0, 40), (2, 1, 40)]
    assert tiling.contaminated(empty_docs(spark), bench).count() == 0


def test_tiles_are_longest_first_and_never_overlap():
    a = np.array([1, 2, 3, 4, 5, 6, 0, 1, 2, 3, 4, 5, 6, 7], np.uint64)
    b = np.array([1, 2, 3, 4, 5, 6, 7, 1, 2, 3, 4, 5], np.uint64)
    assert tiling.greedy_tiles(a, b) == [(7, 0, 7), (0, 7, 5)]


# Quality


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    good = [prose(rng, 80) for _ in range(150)]
    bad = [" ".join(w + rng.choice(["***", "$$$"]) for w in prose(rng, 80).split()) for _ in range(75)]
    bad += [" ".join([rng.choice(WORDS)] * 80) for _ in range(75)]
    docs = docs_of(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(999, 1), (3, None)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    held_out = [i for i in range(300) if i % 3 == 0]
    assert np.mean([(got[i] >= 0.5) == (i < 150) for i in held_out]) > 0.95
    assert got[300] == got[301]
    assert quality.score_quality(empty_docs(spark), model).count() == 0


def test_quality_without_labels(spark):
    docs = docs_of(spark, ["some text"])
    model = quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(docs, model).first()["score"] == 0.5


# SentencePiece


@pytest.fixture(scope="module")
def codec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a SentencePiece model")
    return pieces.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


ODD_TEXTS = [
    "", " ", "  a  b ", "a\n\nb\r\n", "<s> </s> <unk> <0x0A>", "日本語 🎉\x00\tx", "ＡＢＣ ﬁ é", "a" * 500, " x", "trail  ", "x▁y",
]


def test_pieces_equal_the_sentencepiece_library(codec):
    codec.verify([*ODD_TEXTS, prose(random.Random(7), 3000)])


def test_pieces_round_trip(spark, codec):
    texts = [*ODD_TEXTS[:-1], None]
    encoded = pieces.encode_documents(docs_of(spark, texts), codec)
    decoded = {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, codec).collect()}
    assert [decoded[i] for i in range(len(texts))] == [t or "" for t in texts]
    assert encoded.where("NOT round_trip OR n_tokens <> size(ids)").count() == 0
    assert pieces.encode_documents(empty_docs(spark), codec).count() == 0


# Chat


EVENTS = "conv_id long, seq long, kind string, role string, text string, target long"


def test_events_fold_into_final_messages(spark):
    events = spark.createDataFrame(
        [
            (1, 0, "message", "user", "helo", None), (1, 1, "message", "assistant", "", None), (1, 2, "delta", None, "Hi", None),
            (1, 3, "delta", None, " there", None), (1, 4, "edit", None, "hello", 0), (1, 5, "regenerate", None, None, 1),
            (1, 7, "delta", None, "!", None), (1, 6, "delta", None, "Hello", None), (2, 0, None, None, None, None),
        ],
        EVENTS,
    )
    got = sorted(tuple(r) for r in chat.final_messages(events).collect())
    assert got == [(1, 0, "user", "hello"), (1, 1, "assistant", "Hello!"), (2, 0, "", "")]


def test_control_strings_come_back_as_they_were(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nhi", "\\", "<\\|im_end|>", "<\\", "a\\nb\n", "", "<<SYS>>\\\\<s>"]
    rows = [(1, i, "message", "assistant" if i % 2 else "us\ner", t, None) for i, t in enumerate(texts)]
    got = chat.format_conversations(spark.createDataFrame(rows, EVENTS)).select(
        "formatted", chat.parse_formatted(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    ).first()
    assert [t["text"] for t in got["turns"]] == texts
    assert {t["role"] for t in got["turns"]} == {"assistant", "us\ner"}
    assert got["loss"] == "".join(texts[1::2])
    assert got["formatted"].count("<|im_end|>") == len(texts)
    assert "[INST]" not in got["formatted"]


# Language model


def test_text_probabilities(spark):
    rng = random.Random(8)
    texts = [prose(rng, 60) for _ in range(200)] + [None, "unseen words only"]
    docs = docs_of(spark, texts)
    got = {r["doc_id"]: r for r in language.text_probabilities(docs, F.col("doc_id") % 5 != 0).collect()}
    counts, n = {}, 0
    for i, t in enumerate(texts):
        if i % 5:
            for w in [*(t or "").lower().split(), ""]:
                counts[w], n = counts.get(w, 0) + 1, n + 1
    for i, t in enumerate(texts):
        tokens = [*(t or "").lower().split(), ""]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in tokens)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
    assert language.text_probabilities(empty_docs(spark), F.lit(True)).count() == 0


def test_class_probabilities_add_up_and_learn_order():
    # Class 1 follows class 0 and the other way round.
    cells = np.array([(0 * (language.CLASSES + 1) + 1) * language.CLASSES + 0, (1 * (language.CLASSES + 1) + 0) * language.CLASSES + 1])
    table = language.train_log_bilinear(cells, np.array([500, 500]), steps=300)
    assert np.allclose((10.0**table).sum(axis=1), 1, atol=1e-4)
    assert 10.0 ** table[1, 0] > 0.9


# Vectors


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.3, (300, 20))]
    vectors[7] = vectors[40] = vectors[41]
    rows = [*enumerate(vectors), (500, None), (520, [1.0, None]), (540, [float("nan")]), (560, [float("inf")]), (580, [0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.exact_top_k(table, F.col("vec_id") % 20 == 0, k=5, queries_per_group=6, slices=3).collect()
    kept = {i: np.floor(64 * np.array([*v, *[0.0] * (20 - len(v))])).astype(int) for i, v in rows if i < 500 or i == 580}
    want = []
    for q in (i for i in kept if i % 20 == 0):
        best = sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert topk.exact_top_k(table.where("false"), F.lit(True)).count() == 0
