"""Near-duplicate groups against the alignment of all pairs, on texts made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest

from clicktide.llm import neardup

WORDS = [a + b for a in "ka lo mi ne tu ras vel dor fin gor".split() for b in "pa ri so ten gul mor zet".split()]


def edited(chance, words, changes):
    words = list(words)
    for at in chance.sample(range(len(words)), changes):
        words[at] = chance.choice(WORDS) + "x"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(11)

    def prose(n):
        return [chance.choice(WORDS) for _ in range(n)]

    original, other = prose(230), prose(200)
    made = [" ".join(original)] + [edited(chance, original, chance.choice([2, 4, 5, 7])) for _ in range(160)]
    made += [edited(chance, other, 6) for _ in range(60)]
    template = prose(150)
    made += [" ".join(template + prose(40)) for _ in range(80)]
    made += [" ".join(prose(60)) for _ in range(20)] + ["a b", "a b", "a  b", None, None, " \n", ""]
    return made


def test_groups_equal_the_alignment_of_all_pairs(spark, texts):
    hashes = {i: neardup.shingles(t.encode()) for i, t in enumerate(texts) if t and t.strip()}
    group = list(range(len(texts)))
    for a, b in combinations(hashes, 2):
        if group[a] != group[b] and neardup.similarity(hashes[a], hashes[b]) >= neardup.SIMILARITY:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, gone string, root long")
    found = {r.doc_id: r.group_id for r in neardup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert len({g for g in group if g < 161}) < 100 and len({g for g in group if 221 <= g < 301}) == 80

    kept = neardup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_blocks_find_all_pairs_that_agree_in_a_table(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 16)
    chance = random.Random(12)
    original = [chance.choice(WORDS) for _ in range(200)]
    texts = [edited(chance, original, chance.choice([1, 3, 5])) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    nodes = docs.select("doc_id", neardup._node(docs["text"]).alias("node")).collect()
    sketches = neardup._written(neardup._sketches(docs), "sketches")
    members = neardup._members(sketches, sketches.selectExpr("explode(values) AS value").distinct())
    alone = members.withColumn("root", members["node"])
    found = {tuple(r) for r in neardup._block_pairs(docs, alone, None).collect()}
    hashes = {r.node: neardup._labelled(neardup.shingles(texts[r.doc_id].encode())) for r in nodes}
    shared = {
        (a, b): len(np.intersect1d(hashes[a], hashes[b])) / len(np.union1d(hashes[a], hashes[b])) for a, b in combinations(sorted(hashes), 2)
    }
    alike = {pair for pair, share in shared.items() if share >= neardup.SIMILARITY}
    assert found <= alike and len(found) >= 0.97 * len(alike) > 0
