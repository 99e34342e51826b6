"""Benchmark passages, infilling and vector codes against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from lakeworks.llm import decontamination, infilling, queries, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def benchmark_rows():
    """Made-up documents that quote made-up test items, whole, in part, in other case and over other signs."""
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choices(["Straße", "cat", "DOG", "a", "no", "7", "naïve", "x-y", "it's"], k=n))
    items = [(i, prose(rng.randint(11, 40))) for i in range(12)] + [(12, "short Item here"), (13, None), (14, "..."), (None, "nobody owns these words"), (3, prose(15))]
    texts = [None, "", "?! ", "short item", "é short\n\nitem...HERE and", "Nobody owns these words", prose(400_000) + " short item here"]
    for _, text in items[:12]:
        part = words(text)
        texts += [prose(30) + " — " + "\t".join(part[:10]).upper() + "! " + prose(5), " ".join(part[:9]) + " stop " + text]
    return texts, items


@pytest.mark.parametrize("per_pass", [decontamination.WINDOWS_PER_PASS, 60])
def test_passages_equal_brute_force(spark, benchmark_rows, monkeypatch, per_pass):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", per_pass)
    texts, items = benchmark_rows
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_ids int")
    tests = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    windows: dict[tuple[str, ...], set] = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    got = {r.doc_id: r for r in decontamination.find_passages(docs, tests).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found, hit, ids = words(text), set(), set()
        for size in sizes:
            for at in range(len(found) - size + 1):
                if tuple(found[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    ids |= windows[tuple(found[at : at + size])]
        assert got[i].n_words == len(found) and got[i].item_ids == sorted(ids - {None})
        assert {k for p in got[i].passages for k in range(p.first_word, p.end_word)} == hit
        for p in got[i].passages:
            assert words(text[p.start : p.end]) == found[p.first_word : p.end_word]


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_passages(docs, none).collect()] == [(1, 2, [], [])]
    assert decontamination.find_passages(docs.limit(0), none).count() == 0


def naive_rearranged(i: int, text: str) -> tuple:
    n, digest = len(text), hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_infilling_equals_slicing_and_can_be_undone(spark):
    rng = random.Random(7)
    texts = [None, "", "a<M>b", "<", "<S", "é" * 5000, *("".join(rng.choices("aé日😀 \n<>PSM", k=rng.choice([1, 3, 90, 1024, 9000]))) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    rows = infilling.fill_in_middle(docs)
    got = rows.withColumn("restored", infilling.restore(rows.output, rows.form)).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"} and len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert tuple(row)[1:6] == naive_rearranged(row.doc_id, text)
        assert row.restored == text
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit, pattern", [("character", r"(?s)."), ("word", r"\A\s*\S*\s*|\S+\s*"), ("line", r"[^\n]*\n|[^\n]+")])
def test_cuts_fall_between_units(unit, pattern):
    rng = random.Random(8)
    for size in (1, 5, 700, 5000):
        text = "".join(rng.choices("ab é日\n ", k=size)) + "x" * rng.choice([0, 3000])
        units = [u for u in re.findall(pattern, text) if u]
        index = infilling.BlockIndex(text.encode(), unit)
        assert index.units == len(units)
        for k in {0, 1, len(units) // 2, len(units) - 1, len(units)}:
            before = "".join(units[:k])
            assert index.cut(k) == (len(before.encode()), len(before))


def naive_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int) -> tuple[list[list[int]], list[int], list]:
    cells = [[math.floor(256 * x) for x in v] for v in vectors]
    size = len(cells[0]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for v in cells]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [nearest(v[p], book)[1] for v in cut]
            books[p] = [[sum(x) // own.count(k) for x in zip(*(v[p] for v, o in zip(cut, own, strict=True) if o == k), strict=True)] or e for k, e in enumerate(book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return [[k for _, k in f] for f in found], [sum(d for d, _ in f) for f in found], books


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_vector_codes_equal_plain_lloyd(spark, rounds):
    rng = np.random.default_rng(3)
    # Coarse values, so that many distances tie.
    vectors = [v.tolist() for v in (rng.integers(-3, 4, (300, 8)) / 64).astype("float32")]
    odd = [(900, None, 1), (901, [None] + [0.0] * 7, 1), (902, [float("inf")] * 8, 1), (903, [], 1)]
    rows = [(i, v, None if i % 3 else i % 2) for i, v in enumerate(vectors)] + odd
    rng.shuffle(rows)
    table = spark.createDataFrame([(int(i), v, c) for i, v, c in rows], "vec_id long, embedding array<float>, error int")
    coded, codebooks = vector_codes.compress_vectors(table.repartition(3), kept_columns=("error",), parts=4, entries=9, rounds=rounds)
    codes, errors, books = naive_codes(vectors, 4, 9, rounds)
    assert codebooks.tolist() == books
    got = sorted(coded.collect())
    assert [(r[0], list(r[1]), r[2]) for r in got] == list(zip(range(300), codes, errors, strict=True))
    scaled = np.floor(np.array(vectors) * 256)
    assert all(((vector_codes.approximate(bytes(r[1]), codebooks) - scaled[r[0]]) ** 2).sum() == r[2] for r in got)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.25, 1.0]), (2, None)], "vec_id long, embedding array<double>")
    assert sorted(r.error for r in vector_codes.compress_vectors(table, parts=2)[0].collect()) == [0, 0]
    assert vector_codes.compress_vectors(table.where("vec_id = 2"))[0].count() == 0


def test_jobs_cover_their_tables(spark, sf001, odd):
    for root in (sf001, odd):
        read = lambda name, root=root: spark.read.parquet(f"{root}/{name}.parquet")
        cut = queries.infilling_documents(spark, root)
        assert cut.count() == queries.contaminated_documents(spark, root).count() == read("documents").count()
        codes = queries.compressed_vectors(spark, root)
        assert codes.count() == read("embeddings").where("embedding is not null").count()
        assert codes.where("length(code) != 32 or error > label_error").count() == 0
