"""Groups of near-duplicate documents against all pairs in plain Python."""

import random
import re
from collections import Counter
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from thetaforge.llm import near_duplicates
from thetaforge.llm.near_duplicates import least_matches, near_duplicate_groups, without_near_duplicates
from thetaforge.llm.tiles import tiled

WORDS = [f"word{i}" for i in range(400)]


def shingle_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def groups_by_all_pairs(rows, words):
    sets = {i: shingle_set(t, words) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def changed(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE  two", "one two three", "Ä b c d e", "ä b c d e", "x " * 5000]
    for _ in range(12):
        base = " ".join(rng.choices(WORDS, k=rng.choice([8, 60, 150, 400])))
        texts += [base, base, base.upper(), base.replace(" ", "\n")]
        texts += [changed(rng, base, k) for k in (1, 1, 2, 3, 4, 6, 9, 20)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words", [4, 5])
def test_groups_equal_those_of_all_pairs(spark, rows, words):
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_all_pairs(rows, words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_group_larger_than_a_tile(spark):
    rng = random.Random(6)
    base = " ".join(rng.choices(WORDS, k=300))
    rows = [(i, changed(rng, base, 1)) for i in range(1200)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_heavy_groups_are_cut_and_keep_every_link(spark, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "tiled", partial(tiled, tile_weight=400))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_all_pairs(rows, 4)


def test_every_two_members_meet_in_one_tile(spark):
    members = spark.createDataFrame([(1, i, 50 if i < 20 else 1) for i in range(40)] + [(2, 7, 9000), (2, 8, 9000), (3, 9, 1)], "grp long, node long, weight long")
    placed = tiled(members, members.select("node").distinct(), tile_weight=200).collect()
    tiles = {}
    for r in placed:
        tiles.setdefault((r.grp, r.tile, r.within), []).append(r)
    assert len(tiles) > 10
    met = Counter()
    for (grp, _, within), some in tiles.items():
        met.update((grp, *sorted((a.node, b.node))) for a, b in combinations(some, 2) if within or a.part != b.part)
    assert met == Counter([(1, a, b) for a, b in combinations(range(40), 2)] + [(2, 7, 8)])


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = "the same seven words in each row"
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "b"), (2, None, "c"), (2, None, "c"), (None, "other words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    docs = docs.withColumns({c: F.lit(0) for c in ("node", "grp", "row", "kept", "_id", "_hash", "key", "document")})
    found = near_duplicate_groups(docs).collect()
    assert len(found) == 6 and sum(r.kept for r in found) == 4
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "other words"), (1, text), (2, ""), (2, "")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []
    assert without_near_duplicates(docs).collect() == []


def test_fewer_matches_are_asked_of_less_similar_pairs():
    for (n, low), (_, high) in zip(least_matches(0.5), least_matches(0.8)):
        assert 0 <= low < high < 0.8 * n
