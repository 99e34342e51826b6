"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakeworks.llm import bpe, edit_counts, exact_dedup, near_dedup, neighbours, ngram_model, packing, secrets, sharding, toxicity
from lakeworks.llm.words import mix, word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeinrsthol", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents with nulls, copies, near copies, repeated ids, a long text and a column named like internal ones."""
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One", *(prose(rng, 60) for _ in range(12)), prose(rng, 30_000)]
    texts += [texts[6], texts[6] + "\n", " ".join(texts[7].split()[:-1] + ["changed"]), texts[8] + " " + texts[8]]
    ids = [*range(len(texts) - 2), None, 3]
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), 1) for i, t in zip(ids, texts, strict=True)], DOCS)


@pytest.fixture(scope="module")
def reference_tokenizer():
    return Tokenizer.from_file(bpe.tokenizer_file())


def test_word_hashes_see_words_only():
    hashes, splits = word_hashes(pa.array(["The  cat\tSAT", None, "", "the cat sat", "x" * 3_000_000 + " cat"]))
    assert splits.tolist() == [0, 3, 3, 3, 6, 8]
    assert (hashes[:3] == hashes[3:6]).all() and hashes[7] == hashes[1] and len(set(hashes.tolist())) == 4


@pytest.mark.parametrize("kind", [bpe.WordBpe, packing.RankedBpe])
def test_encoding_equals_the_reference_library(kind, reference_tokenizer):
    with open(bpe.tokenizer_file(), encoding="utf-8") as file:
        encoder = kind(file.read())
    rng = random.Random(1)
    letters = [chr(c) for c in [*range(0x250), *range(0x370, 0x400), *range(0x3000, 0x3100), 0x1F600, 0x301]] + list("aeiourst'  ") * 60
    texts = ["", "it's <|endoftext|>A<|EndOfText|>", "ΑΣ É é", *("".join(rng.choices(letters, k=40)) for _ in range(1500)), "".join(rng.choices("aeinrst", k=5000))]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), dtype="<u4")
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert encoder.decode(ids).decode() == reference_tokenizer.decode(expected, skip_special_tokens=False)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    element = mix(np.arange(1, 301, dtype=np.uint64))
    a, b = rng.integers(1, 12, 300), rng.integers(1, 30, 300)
    found = near_dedup.signatures(np.tile(element, 2), np.concatenate([a, b]), np.repeat([0, 1], 300), 2, 8000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "a b", "a b", *(prose(rng, 80) for _ in range(10))]
    for _ in range(60):
        words = texts[rng.randint(4, 13)].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    bags = [Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").split()) else None for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and (a & b).total() >= 0.8 * (a | b).total() and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == dict(enumerate(label))


def test_exact_groups(odd_docs):
    rows = exact_dedup.duplicate_groups(odd_docs).collect()
    texts = [re.sub(r"[ \t-\r]", "", r.text or "") for r in odd_docs.collect()]
    assert len(rows) == len(texts) and sum(r.kept for r in rows) == len(set(texts))
    assert Counter(r.group_size for r in rows) == Counter(Counter(texts)[t] for t in texts)
    assert exact_dedup.misra_gries(Counter("aaab"), Counter("cd"), 2) == Counter({"a": 2})


def test_secrets_patterns_and_random_strings():
    # Credentials made up for this test.
    key, word = "Zk3vQ9xT7bLmR2pYw8NcJ5hD1sGf6uAe", "internationalization-of-documents"
    text = f'password = "abcdefgh1" AKIA{"ABCD" * 4} {"0a1b" * 8} {key} {word} é token: short'
    kinds = [secrets.KINDS[k] for _, k, _ in secrets.secret_spans(text)]
    assert kinds == ["assign", "access", "hex", "random"]
    masked = secrets.mask(text, [(a, b) for a, _, b in secrets.secret_spans(text)], "#")
    assert masked == f'#" # # # {word} é token: short'


def test_keys_assigned_without_spaces_are_found():
    # A key made up for this test.
    key = "Zk3vQ9xT7bLmR2pYw8NcJ5hD1sGf6uAe"
    for name in ("AWS_SECRET_ACCESS_KEY=", "PRIVATE_KEY=", "https://example.com/?sig="):
        for padding in ("", "=="):
            text = f"{name}{key}{padding}"
            assert secrets.secret_spans(text) == [(len(name), secrets.KINDS.index("random"), len(text))]


ORDINARY = (
    "https://example.com/articles/annual-report-of-the-city-library get_user_profile_by_account_id IMG_20240311_184512_holiday "
    "src/main/java/org/example/ServiceFactory application/x-www-form-urlencoded AbstractSingletonProxyFactoryBean "
    "de/nachrichten/wirtschaft/unternehmen 2024-01-15-quarterly-results-summary 550e8400-e29b-41d4-a716-446655440000 MAX_CONNECTIONS_PER_ROUTE_V2"
)


@pytest.mark.parametrize("letters", [x + string.digits for x in (string.ascii_letters, string.ascii_letters + "+/", string.ascii_lowercase, string.ascii_uppercase)])
def test_most_random_keys_are_found(letters):
    # Keys made up for this test.
    draw = random.Random(1)
    assert secrets.secret_spans(ORDINARY) == []
    for size in (20, 24, 32, 40, 64):
        keys = ["".join(draw.choices(letters, k=size)) for _ in range(200)]
        for before in ("", ORDINARY + " "):
            found = sum((len(before), 3, len(before) + size) in secrets.secret_spans(before + key) for key in keys)
            assert found >= 190, (size, before, found)


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((400, 8)).astype("float32")
    vectors[200:260] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (50, vectors[50].tolist())]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 50):
        order = [i for i in np.lexsort((np.arange(400), -(unit @ unit[query]).round(12))) if i != query][:5]
        found = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert len(found) == 5
        hits += len({v for _, v in found} & set(order))
    assert hits >= 36


@pytest.mark.parametrize("k", [1, 5, 40])
def test_best_of_many_questions_equals_one_by_one(k):
    rng = np.random.default_rng(8)
    vectors = neighbours._unit(rng.standard_normal((300, 16)))
    vectors[100:180] = vectors[7]
    questions = vectors[[7, 120, 3, 299, 50]]
    for places in (np.arange(300), np.arange(300) // 3, np.zeros(300, dtype=np.int64), np.arange(300) // 100):
        own = np.append(places[[7, 120, 3, 299]], -1)
        at, place, score = neighbours.best_of(questions, own, vectors, places, k)
        expected = []
        for i, question in enumerate(questions):
            scores = {}
            for x, s in zip(places.tolist(), (vectors * question).sum(axis=1).tolist(), strict=True):
                scores[x] = max(s, scores.get(x, -2.0))
            expected += [(i, x, s) for x, s in sorted(scores.items(), key=lambda x: (-x[1], x[0])) if x != own[i]][:k]
        assert list(zip(at.tolist(), place.tolist(), score.tolist(), strict=True)) == expected


def test_rare_vectors_among_copies_have_all_neighbours(spark):
    rng = np.random.default_rng(2)
    groups = rng.standard_normal((6, 8)).astype("float32")
    vectors = np.concatenate([np.repeat(groups, 1000, axis=0), rng.standard_normal((12, 8)).astype("float32")])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = Counter(r.query_id for r in neighbours.nearest(rows, F.col("vec_id") >= 6000).collect())
    assert found == {i: 5 for i in range(6000, 6012)}


def test_edits_count_like_the_edited_text(reference_tokenizer):
    rng = random.Random(2)
    tokens = lambda x: len(reference_tokenizer.encode(x, add_special_tokens=False).ids)
    for _ in range(40):
        text = prose(rng, rng.choice([0, 1, 400]))
        tree = edit_counts.TokenTree.of(text, tokens)
        for _ in range(6):
            starts = [rng.randint(0, len(text)) for _ in range(rng.choice([1, 3]))]
            wanted = [{"start": a, "end": a + rng.choice([0, 1, 5, 700]), "by": rng.choice(["", " ", "new", "a b " * 90])} for a in starts]
            edits = edit_counts.in_order(wanted, len(text))
            expected = text
            for start, end, by in reversed(edits):
                expected = expected[:start] + by + expected[end:]
            text = tree.edit(text, edits, tokens)
            assert text == expected and tree.chars[1] == len(text) and tree.total == tokens(text)


def test_many_close_edits_encode_a_long_text_in_small_parts():
    text = "some words " * 5000
    tree, sizes = edit_counts.TokenTree.of(text, lambda x: len(x.split())), []
    for place in range(0, 20_000, 11):
        text = tree.edit(text, [(place, place + 4, "many")], lambda x: sizes.append(len(x)) or len(x.split()))
    assert tree.total == 10_000 and max(sizes) < 2 * edit_counts.LEAF_CHARS


def test_stored_token_trees_take_later_edits(spark, odd_docs, reference_tokenizer):
    tokens = lambda x: len(reference_tokenizer.encode(x or "", add_special_tokens=False).ids)
    edit = "array(named_struct('start', {}, 'end', {}, 'by', {}))"
    docs = edit_counts.token_trees(odd_docs).withColumn("tokens_after", F.lit("clash"))
    once = edit_counts.apply_edits(docs.withColumn("edits", F.expr(edit.format(3, 9, "'made up'"))), "edits")
    twice = edit_counts.apply_edits(once.withColumn("edits", F.expr(f"if(doc_id = 2, null, {edit.format(0, 1, 'null')})")), "edits")
    first, second = once.collect(), twice.collect()
    for old, a, b in zip(odd_docs.collect(), first, second, strict=True):
        text = old.text or ""
        assert a.text == text[:3] + "made up" + text[9:] and b.text == (a.text if b.doc_id == 2 else a.text[1:])
        assert (a.tokens_before, a.tokens_after, b.tokens_before, b.tokens_after) == (tokens(text), tokens(a.text), tokens(a.text), tokens(b.text))
        assert a.encoded_chars <= 4 * edit_counts.LEAF_CHARS
    assert edit_counts.apply_edits(odd_docs.limit(0).withColumn("edits", F.expr(edit.format(0, 1, "''"))), "edits").count() == 0


def test_overlapping_edits_equal_masking():
    text = "token=0123456789abcdef0123456789abcdef and more"  # made up for the test
    spans = [(0, 38), (6, 38), (30, 42)]
    edits = edit_counts.in_order([{"start": a, "end": b, "by": "<secret>"} for a, b in spans], len(text))
    tree = edit_counts.TokenTree.of(text, len)
    assert tree.edit(text, edits, len) == secrets.mask(text, spans, "<secret>")


def test_packing_holds_every_token_once(odd_docs, reference_tokenizer):
    pieces = packing.pack_documents(odd_docs).toPandas()
    total = sum(len(reference_tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd_docs.collect())
    assert pieces.length.sum() == total and (pieces.ids.map(len) == 4 * pieces.length).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() & (sequence.length.sum() - 1) == 0 and sequence.length.sum() <= packing.WINDOW
    sizes = np.array([10, 6, 3, 13, 5, 11, 40, 16])
    assert sum(n for _, _, n, _, _ in packing.pack(sizes, 16)) == sizes.sum()


def test_model_scores(spark, odd_docs):
    texts = ["a b a b c", "a b", None, "c c a", "b a b"]
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    tokens = [w for t in texts for w in [*(t or "").split(), "</s>"]]
    counts, kinds = Counter(tokens), len(set(tokens))
    got = model.score(pa.array(["a b z", None]))
    assert model.tokens == len(tokens) and got["n_tokens"].tolist() == [4, 1] and got["n_known"].tolist() == [3, 1]
    expected = sum(math.log10((counts[w] + 1) / (len(tokens) + kinds + 1)) for w in ["a", "b", "z", "</s>"])
    assert abs(got["base_score"][0] - expected) < 1e-9
    assert np.isfinite(got["score"]).all() and (got["score"] < 0).all()
    common, rare = model.score(pa.array(["a b", "b c"]))["score"]
    assert common > rare
    assert ngram_model.train(odd_docs.limit(0)).score(pa.array(["x"]))["n_known"].tolist() == [0]


def test_scoring_reads_only_the_files_of_the_pairs_in_question(spark, odd_docs):
    model = ngram_model.train(odd_docs)
    scored = ngram_model.score_texts(odd_docs.repartition(3), model)
    assert scored.columns == [*odd_docs.columns, "n_tokens", "n_known", "base_score", "score"]
    rows = scored.collect()
    alone = model.score(pa.array([r.text for r in rows], pa.string()))
    assert len(rows) == odd_docs.count() and np.allclose([r.score for r in rows], alone["score"], atol=1e-9)
    asked = ngram_model.Questions(np.arange(50), np.array([0]), model.vocabulary)
    for files in (model.pairs, model.triples, model.weights, model.after_pairs):
        files._open.clear()
    cuts = model.pairs.cut(asked.pairs)
    model.answer(1, asked.pairs[cuts[1] : cuts[2]], np.zeros(0, dtype=np.uint64))
    assert {i for files in (model.pairs, model.triples, model.weights, model.after_pairs) for i in files._open} <= {1}


@pytest.mark.parametrize("vocabulary", [1, 2, 1000, 1 << 20, (1 << 32) - 1])
def test_pair_keys_are_short_and_evenly_spread(vocabulary):
    rng = np.random.default_rng(5)
    # The first words repeat, as frequent words do.
    first, second = rng.integers(0, min(vocabulary, 20), 40_000), rng.integers(0, vocabulary, 40_000)
    keys = ngram_model.pair_keys(first, second, vocabulary)
    end = ngram_model.pair_range(vocabulary)
    assert end == 4 ** vocabulary.bit_length() and int(keys.max()) < end
    back = ngram_model.pair_words(keys, vocabulary)
    assert (back[0] == first).all() and (back[1] == second).all()
    if vocabulary >= 1000:
        parts = np.bincount((np.unique(keys) / (end / 8)).astype(int), minlength=8)
        assert parts.max() < 1.2 * parts.min()


def test_questions_take_few_bytes(spark):
    words = [f"w{i}" for i in range(2000)]
    model = ngram_model.train(spark.createDataFrame([(" ".join(words),)], "text string"))
    ids = np.random.default_rng(6).integers(0, model.vocabulary, 50_000)
    asked = ngram_model.Questions(ids, np.array([0]), model.vocabulary)
    assert len(ngram_model._steps(asked.pairs)) < 2.5 * len(asked.pairs)
    assert len(ngram_model._steps(asked.after)) < 2.5 * len(asked.after)


def kneser_ney(texts: list[list[str]], context: list[str], word: str) -> float:
    """The chance of a word by the definition, from lists of all n-grams."""
    lines = [["</s>", *t, "</s>"] for t in texts]
    triples = Counter(x for t in lines for x in zip(t, t[1:], t[2:], strict=False))
    raw = Counter(x for t in lines for x in zip(t, t[1:], strict=False))
    pairs = Counter({x: n if x[0] == "</s>" else sum(t[1:] == x for t in triples) for x, n in raw.items()})
    words = Counter(x[1] for x in raw)

    def level(counts: Counter, before: tuple, shorter: float) -> float:
        less = ngram_model.discounts([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)])
        after = {x[-1]: n for x, n in counts.items() if x[:-1] == before}
        if not after:
            return shorter
        n = after.get(word, 0)
        return (n - less[min(n, 3)] + sum(less[min(k, 3)] for k in after.values()) * shorter) / sum(after.values())

    chance = level(Counter({(x,): n for x, n in words.items()}), (), 1 / (len(words) + 1))
    chance = level(pairs, tuple(context[-1:]), chance)
    return level(triples, tuple(context), chance) if len(context) == 2 else chance


def test_scores_use_two_words_of_context(spark):
    rng = random.Random(4)
    texts = [rng.choices("abcdefg", [9, 6, 4, 3, 2, 1, 1], k=rng.randint(0, 12)) for _ in range(60)] + [["a"] * 300]
    model = ngram_model.train(spark.createDataFrame([(" ".join(t),) for t in texts], "text string").repartition(3))
    asked = [list("abcab"), list("gfgz"), [], list("zab"), ["a"] * 4]
    for text, score in zip(asked, model.score(pa.array([" ".join(t) for t in asked]))["score"], strict=True):
        line = ["</s>", *text, "</s>"]
        expected = sum(math.log10(kneser_ney(texts, line[max(i - 2, 0) : i], line[i])) for i in range(1, len(line)))
        assert abs(score - expected) < 1e-9
    assert abs(sum(kneser_ney(texts, ["a", "b"], w) for w in [*"abcdefgz", "</s>"]) - 1) < 1e-9


def test_stored_examples_are_views_of_the_arrow_data():
    features = [np.arange(n, dtype="<u4") for n in (3, 0, 5, 2)]
    stored = pa.array([x.tobytes() for x in features], pa.binary())
    data = np.frombuffer(stored.buffers()[2], dtype="<u4")
    for part, expected in ((stored, features), (stored.slice(1, 2), features[1:3]), (stored.slice(0, 0), [])):
        found = toxicity.stored_examples(part)
        assert [x.tolist() for x in found] == [x.tolist() for x in expected]
        assert all(np.shares_memory(x, data) for x in found if len(x))


def test_features_are_distinct_and_take_little_memory():
    rng = random.Random(6)
    texts = pa.array([prose(rng, 600) for _ in range(250)] + ["", None, "a a a"])
    toxicity.distinct_features(texts)
    tracemalloc.start()
    stored = toxicity.distinct_features(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    found, rows = toxicity.features(texts)
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in stored.to_pylist()] == [sorted(set(found[rows == i].tolist())) for i in range(len(texts))]
    assert peak < 52 * len(found)  # bytes


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts; "nasty" stands for an insult.
    rng = random.Random(4)
    rows = [(i, prose(rng, 30) + (" nasty " if i % 5 == 0 else " ") + prose(rng, 30)) for i in range(900)] + [(None, None), (5000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (601, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    assert all(0 <= r.toxicity <= 1 for r in scored) and len(scored) == len(rows)
    right = [(r.toxicity >= 0.7) == (r.doc_id % 5 == 0) for r in scored if r.doc_id is not None and 600 < r.doc_id < 900]
    assert sum(right) / len(right) > 0.97


def test_shards_grow_into_the_new_one_only(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text", "row").unionAll(spark.range(4000).selectExpr("id", "'é'", "1L"))
    got = sharding.assign_shards(docs, sharding.even_tree(8), sharding.even_tree(9)).toPandas()
    assert set(got.grown_shard[got.grown_shard != got.shard]) == {8}
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard))) and len(shard) > 300
    assert set(got["text_crc32"]) >= {0, zlib.crc32("é".encode())}


def test_pipeline_drops_copies_and_keeps_clean_documents(spark, odd_docs, tmp_path):
    tables = str(tmp_path)
    odd_docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == odd_docs.columns
    # One text without words, "one" (case doesn't count), 13 different texts, and one written twice in a row.
    assert docs.count() == 16
    assert corpus_pipeline.run(spark, tables).where("length > 0").count() > 0


def test_encoded_documents_and_their_digests(odd_docs, reference_tokenizer):
    rows = zip(*(f(odd_docs).collect() for f in (bpe.encode_documents, bpe.encoding_digests)), strict=True)
    for text, (encoded, digests) in zip([r.text or "" for r in odd_docs.collect()], rows, strict=True):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(encoded.ids, dtype="<u4").tolist() == ids and encoded.decoded == decoded.encode()
        assert tuple(digests)[1:] == (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)))
