"""Mixing, whitening and the filter audit against brute force, on rows made up for the tests."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.llm import filter_audit, mixing, whitening


def water_filled(sizes, weights, epochs, words):
    """Targets by clamping one source after the other."""
    capped = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in capped and w > 0}
        left = words - sum(capped.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s, t in share.items() if t > epochs * sizes[s]]
        if not over:
            return {s: capped.get(s, share.get(s, 0.0)) for s in sizes}
        capped.update({s: epochs * sizes[s] for s in over})


@pytest.fixture(scope="module")
def mixed_input(spark):
    rows = [(None, "x y", "b", 0), (7, None, "b", 0), (8, "", "empty", 0), (9, " \t\n", None, 0)]
    rows += [(100 + i, "w " * (i % 7 + 1), "big", i) for i in range(900)]
    rows += [(2000 + i, "one two three", "a", i) for i in range(9)]
    rows += [(3000, "u v w x y", None, 1)] * 2 + [(4000 + i, "p q r", "b", 1) for i in range(30)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target int")


def test_mix_reaches_the_targets(mixed_input):
    got = mixing.mix(mixed_input, (1.0, 2.0, 3.0)).toPandas()
    rows = mixed_input.toPandas()
    sizes = Counter()
    for text, source in zip(rows["text"], rows["source"]):
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = water_filled(sizes, {s: 1.0 + i % 3 for i, s in enumerate(order)}, 3, sum(sizes.values()))
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    taken = got.groupby(["source_size", "target"])["taken"].sum().to_dict()
    assert np.allclose(sorted(taken), sorted((sizes[s], want[s]) for s in sizes))
    assert all(abs(n - target) <= 0.5 for (_, target), n in taken.items())


def test_mix_is_repeatable_and_seeded(mixed_input):
    def taken(docs, seed):
        return sorted(map(tuple, mixing.mix(docs, (1.0, 2.0), seed=seed).fillna(-1).select("doc_id", "taken").collect()))

    assert taken(mixed_input, 1) == taken(mixed_input.repartition(5), 1) != taken(mixed_input, 2)


def test_mix_by_a_table_of_weights(spark, mixed_input):
    weights = spark.createDataFrame([("big", 1.0), ("a", 1.0), (None, 0.0)], "source string, weight double")
    got = mixing.mix(mixed_input, weights, max_epochs=2.0, words=1000)
    by_source = got.join(mixed_input.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken")).collect()
    assert {s: n for s, n in by_source if n} == {"a": 36, "big": 964}


def test_repeated_texts_have_the_taken_words(spark):
    docs = spark.createDataFrame([(i, f" a{i}  b c\td e") for i in range(20)], "doc_id long, text string")
    mixed = mixing.mix(docs.withColumn("source", F.lit("s")), (1.0,), words=133)
    texts = [r.text for r in mixing.repeated(docs, mixed).collect()]
    assert sum(len(t.split()) for t in texts) == 133 and len(texts) == 27
    assert sorted(len(t.split()) for t in texts)[:2] == [3, 5]


def test_mix_of_nothing(spark, mixed_input):
    assert mixing.mix(mixed_input.limit(0), (1.0, 2.0)).count() == 0
    assert [r.taken for r in mixing.mix(mixed_input.where("doc_id = 8"), (1.0,)).collect()] == [0]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, whitened double")


def test_whitening_equals_a_dense_solution(spark):
    chance = np.random.default_rng(5)
    made = chance.standard_normal((700, 70)) * np.linspace(0.1, 0.6, 70)
    rows = [*made.tolist(), *made[:300].tolist(), None, [None] * 70, [float("nan")] * 70, [float("inf")] * 70, made[0].tolist()[:60]]
    got, fitted, error = whitening.whiten(vectors(spark, rows), "vec_id", "embedding")
    kept = [np.pad(np.array(r, np.float32), (0, 70 - len(r))) for r in [*made.tolist(), *made[:300].tolist(), rows[-1]]]
    x = np.floor(64 * np.stack(kept).astype(float)).astype(int) + 1_000_000
    different = np.unique(x, axis=0)
    mean = different.mean(axis=0)
    values, turn = np.linalg.eigh(np.cov(different.T, bias=True))
    want = (x - mean) @ turn[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    rows = got.orderBy("id").collect()
    found = np.array([r.whitened for r in rows])
    assert fitted.n == len(different) == 701 and error < 1e-10
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-7
    assert [r.deviation for r in rows] == ((701 * x - different.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("rows, components", [([], 0), ([None, []], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 1)])
def test_whitening_of_few_vectors(spark, rows, components):
    got, fitted, _ = whitening.whiten(vectors(spark, rows), "vec_id", "embedding")
    assert {len(r.whitened) for r in got.collect()} <= {components}
    assert fitted.components.shape[1] == components


def test_deviation_beyond_64_bits_is_null():
    x = np.array([[1_000_000, 1 << 45], [1_000_000, 1_000_000]])
    fitted = whitening.Whitening(2, x.sum(axis=0), np.zeros((2, 0)), np.zeros(0), 0.0)
    assert fitted.deviation(x) == [None, None]


def test_eigenvectors_of_a_flat_spectrum():
    chance = np.random.default_rng(3)
    turn = np.linalg.qr(chance.standard_normal((200, 200)))[0]
    spectrum = np.linspace(1.0, 0.8, 200)
    values, found = whitening.leading_eigenvectors(lambda q: turn @ (spectrum[:, None] * (turn.T @ q)), 200, 16)
    assert np.abs(values - spectrum[:16]).max() < 1e-12
    assert np.abs(np.abs((turn[:, :16] * found).sum(axis=0)) - 1).max() < 1e-9


def audited(docs, labels):
    """The audit by removing documents one filter at a time."""
    least = {}
    for i, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    fails = []
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": i is not None and i > least[text],
        }
        fails.append({f for f, failed in checks.items() if failed})
    out, removed = {}, Counter()
    for part in {p or "" for _, _, p in docs}:
        rows = [(i, f) for (i, _, p), f in zip(docs, fails) if (p or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = [f for _, f in rows if name in f]
                removed[part, name] += len(gone)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1))
                unique = sum(f == {name} for f in failing)
                out[part, order, step] = (len(left), len(gone), len(failing) - len(gone), unique, good, toxic)
    return {(p, o, s): (*v, removed[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_filter_audit_equals_removing_documents(spark):
    many = " ".join(f"w{i}" for i in range(220))
    texts = [many, many + " #", "A " + many, "AB" * 40 + many, "same " * 210, "Same$ " * 210, "", None, " É x"]
    docs = [(i, texts[i * i % len(texts)], ["en", "de", None, ""][i % 4]) for i in range(60)]
    docs += [(None, many, "en"), (None, many, "en"), (3, many, "de"), (0, many, "en"), (0, many, "de")]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)} | {61: (1, 1)}
    label_rows = [(i, *v) for i, v in labels.items()] + [(None, 1, 1), (1, None, None)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, good int")
    cells = filter_audit.mask_cells(frame, spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int"))
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.interactions(cells).collect()}
    assert got == audited(docs, labels)


def test_filter_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.mask_cells(docs, labels)).count() == 0
