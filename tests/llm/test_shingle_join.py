"""Linked documents against comparing all pairs of sets."""

import random
import re

import numpy as np
import pytest

from ordertrail.llm import shingle_join
from ordertrail.llm.shingle_join import link_documents, one_of_each_group

from .corpus import DOCS, rows, words


def _set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def _expected(docs, size, percent):
    sets = [_set(t, size) for _, t in docs]
    part = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both) and part[i] != part[j]:
                part = [part[i] if p == part[j] else p for p in part]
    least = {}
    for (i, _), p in zip(docs, part, strict=True):
        least[p] = min(i, least.get(p, i))
    return sorted((i, len(s), least[p]) for (i, _), s, p in zip(docs, sets, part, strict=True))


def _documents():
    """Invented documents with edited copies on both sides of the limit, in sizes from one word up."""
    pick = random.Random(11)
    docs = []
    for base in range(45):
        own = words(pick.choice([3, 5, 12, 13, 22, 30, 60, 120, 150, 400, 900]), base, 3000)
        for _ in range(pick.choice([1, 2, 8, 14])):
            copy = list(own)
            for _ in range(pick.randrange(1 + len(own) // 25)):
                copy[pick.randrange(len(copy))] = "changed" + str(pick.randrange(5))
            docs.append(" ".join(copy[:len(copy) - pick.randrange(1 + len(own) // 20)]))
    docs += ["", None, " \n", "one", "One", "one two", "ONE\ttwo", "É a b", "é a b", "a a a a a a", "a a a", "x " * 5000]
    pick.shuffle(docs)
    return list(enumerate(docs)) + [(3, docs[3]), (4, docs[9])]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_matches_comparing_all_pairs(spark, size, percent, monkeypatch):
    monkeypatch.setattr(shingle_join, "_BLOCK", 2000)  # several blocks a cluster
    docs = _documents()
    got = link_documents(spark.createDataFrame(rows(docs), DOCS).repartition(6), size, percent)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == _expected(docs, size, percent)


def test_a_chain_through_many_blocks_is_one_group(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_BLOCK", 500)
    text = words(400, 5, 10**6)
    docs = [(k, " ".join(text[5 * k:5 * k + 150])) for k in range(50)]  # only neighbours link
    got = link_documents(spark.createDataFrame(rows(docs), DOCS)).collect()
    assert {r.component_id for r in got} == {0}
    assert _expected(docs, 3, 90)[-1][2] == 0


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_linked_sets_have_a_key_in_common(percent):
    pick = np.random.default_rng(4)
    sets = []
    for n in np.repeat(np.arange(1, 16), 400):
        own = pick.integers(0, 2**63, n + 1, np.uint64)
        if n % 2:  # all in one narrow range of hashes, and so in one slice
            own >>= np.uint64(12)
        sets += [np.sort(own[1:]), np.sort(own)]
    keys, of = shingle_join.slice_keys(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), percent)
    held = [set() for _ in sets]
    for key, i in zip(keys.tolist(), of.tolist(), strict=True):
        held[i].add(key)
    for i in range(0, len(sets), 2):
        assert 100 * len(sets[i]) < percent * len(sets[i + 1]) or held[i] & held[i + 1]


def test_search_counts_over_short_and_long_lists():
    pick = random.Random(2)
    base = pick.sample(range(10**6), 200)
    sets = [np.array(sorted({*base[pick.randrange(20):], *pick.sample(range(10**6), pick.randrange(25))}), np.uint64) for _ in range(400)]
    index = shingle_join.ShingleIndex(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    for own in sets[:40]:
        plain = [j for j, s in enumerate(sets) if 100 * len(np.intersect1d(own, s)) >= 90 * len(np.union1d(own, s))]
        assert index.search(own, 90, np.zeros(400, bool)).tolist() == plain


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame(rows([(None, "a b c d"), (7, "a b c d"), (None, "other words here"), (8, None)]), DOCS)
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in link_documents(docs).collect())
    assert got == [(0, 1, 0), (0, 2, 7), (7, 2, 7), (8, 0, 8)]
    assert link_documents(docs.limit(0)).count() == 0


def test_one_of_each_group_stays_with_and_without_ids(spark):
    one, two, three = (" ".join(words(60, seed, 10**6)) for seed in (1, 2, 3))
    docs = [(None, one), (None, one), (None, one + " end"), (5, two), (None, two), (None, two + " end"), (None, three), (6, three + " end"), (7, three)]
    left = one_of_each_group(spark.createDataFrame(rows(docs), DOCS)).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 5, 6]
    assert [r.text.removesuffix(" end") for r in left if r.doc_id is None] == [one]


def test_further_columns_may_have_any_name(spark):
    text = " ".join(words(40, 1))
    df = spark.createDataFrame([(i, text, "r", "n", 7, 8) for i in (3, 2)], "doc_id long, text string, root string, node string, n long, key int")
    assert sorted(tuple(r) for r in link_documents(df).collect()) == [(i, "r", "n", 7, 8, len(set(zip(text.split(), text.split()[1:], text.split()[2:], strict=False))), 2) for i in (2, 3)]


def test_texts_stay_in_place_when_few_are_left_out(spark, monkeypatch):
    one, two = (" ".join(words(60, seed, 10**6)) for seed in (1, 2))
    docs = spark.createDataFrame(rows([(1, one), (2, one + " end"), (3, two), (4, None)]), DOCS)
    left = one_of_each_group(docs)
    assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    twice = docs.unionByName(docs)
    monkeypatch.setattr(shingle_join, "_BROADCAST_SETS", 0)  # as in a table with very many copies
    for found in (left, one_of_each_group(docs), one_of_each_group(twice)):
        assert sorted(r.doc_id for r in found.collect()) == [1, 3, 4]
