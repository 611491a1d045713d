"""Repeated runs against a dictionary of all runs."""

import random
import re
from collections import Counter

import pytest

from ordertrail.llm.repeated_spans import cut_repeated_spans

from .corpus import DOCS, rows, words


def _expected(docs, length):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    runs = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for (i, _), w in zip(docs, split, strict=True):
        gone = {j for s in range(len(w) - length + 1) if runs[tuple(w[s:s + length])] > 1 for j in range(s, s + length)}
        out.append((i, " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return sorted(out, key=repr)


def _documents():
    """Invented texts that share passages of lengths around the limit, inside and across documents."""
    pick = random.Random(3)
    passages = [words(n, 100 + n) for n in (33, 34, 35, 36, 37, 60, 90, 200)]
    docs = []
    for i in range(120):
        text = words(pick.randrange(0, 80), i)
        for _ in range(pick.randrange(3)):
            part = pick.choice(passages)
            a = pick.randrange(len(part) // 4)
            text += part[a:] + words(pick.randrange(4), 999 + i)
        docs.append((i, pick.choice([" ", "\n", " \t"]).join(text)))
    same = " ".join(words(50, 7))
    return [*docs, (200, same), (200, same), (None, same), (201, None), (202, ""), (203, "a b " * 100), (204, "x " * 34),
            (205, "x " * 35), (206, "x " * 36), (207, "one word " * 36), (208, " ".join(words(20000, 8, 10**6)))]


@pytest.mark.parametrize("length", [35, 12])
def test_matches_counting_all_runs(spark, length):
    docs = _documents()
    got = cut_repeated_spans(spark.createDataFrame(rows(docs), DOCS).repartition(5), length)
    assert got.columns == [*DOCS.replace(" long", "").replace(" string", "").split(", "), "n_words", "n_removed"]
    assert sorted([(r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()], key=repr) == _expected(docs, length)


def test_a_phrase_in_every_document_is_spread_over_tasks(spark):
    phrase = " ".join(words(8, 5))
    docs = [(i, " ".join([*words(40, i, 10**6), phrase, *words(40, 5000 + i, 10**6)])) for i in range(400)]
    result = cut_repeated_spans(spark.createDataFrame(rows(docs), DOCS).repartition(8))
    # Rows are compared by anchor and edge, never by their anchor alone.
    partitions = re.findall(r"windowspecdefinition\(([^)]*)", result._jdf.queryExecution().analyzed().toString())
    assert [p.count("#") for p in partitions] == [3]
    assert result.where("n_removed > 0").count() == 0


def test_empty_table(spark):
    assert cut_repeated_spans(spark.createDataFrame([], DOCS)).count() == 0
