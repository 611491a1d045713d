"""Benchmark passages in invented documents, whole, edited, partial and by chance."""

from itertools import combinations

from ordertrail.llm.decontaminate import find_passages, without_passages

from .corpus import DOCS, rows, words

ITEMS = [(1, " ".join(words(30, 1))), (2, " ".join(words(9, 2))), (3, "too short"), (4, None), (5, ""), (1, " ".join(words(30, 1)))]


def _edited(text, places):
    return " ".join("other" if i in places else w for i, w in enumerate(text.split()))


def _around(part, seed):
    return " ".join([*words(40, seed), part, *words(40, seed + 1)])


def test_finds_leaks_and_leaves_clean_documents(spark):
    one, two = ITEMS[0][1], ITEMS[1][1]
    leaks = {10: _around(one, 10), 11: one, 12: _around(_edited(one, {3, 10, 17, 24}), 12), 13: _around(two.upper().replace(" ", ", "), 14),
             14: " ".join(one.split()[15:]), 15: " ".join(one.split()[:14] + words(50, 16)), 16: " ".join(words(9000, 17)) + " " + one,
             25: "too short"}
    clean = {20: _around(_edited(one, set(range(0, 30, 3))), 20), 21: " ".join(words(500, 22)), 22: "", 23: None,
             24: _around(" ".join(one.split()[:8]), 24), 26: "too long, short"}
    docs = spark.createDataFrame(rows([*leaks.items(), *clean.items(), (10, leaks[10]), (20, leaks[11]), (None, one)]), DOCS)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_passages(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 1), *sorted([*[(i, {13: 2, 25: 3}.get(i, 1)) for i in leaks], (20, 1)])]
    assert {r.n_equal for r in found if r.doc_id == 12} == {26}
    left = without_passages(docs, items)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == sorted((i, t or "") for i, t in clean.items())


def test_finds_replaced_words_in_all_places(spark):
    items = [(n, " ".join(f"{n}x{i}" for i in range(n))) for n in range(7, 15)]
    edited = [(n, _edited(text, places)) for n, text in items for places in combinations(range(n), min(n, 13) // 5)]
    docs = spark.createDataFrame(rows([(k, f"before {text} after") for k, (_, text) in enumerate(edited)]), DOCS)
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, n) for k, (n, _) in enumerate(edited)]


def test_finds_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Yes"), (2, "one two three four five six"), (3, "今天天气很好我们去公园"), (4, "สวัสดีครับ"), (5, "a b a b")]
    docs = {1: "yes, yes and yes", 2: "so one two, three four five six.", 3: "他说今天天气很好我们去公园吧", 4: "他说今天天气不好我们去公园吧",
            5: "พูดว่าสวัสดีครับทุกคน", 6: "x a b a b a b", 7: "one two three four five seven", 8: "今天很好", 9: "yesterday a b a"}
    found = find_passages(spark.createDataFrame(rows(docs), DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.n_equal) for r in found.collect()) == [
        (1, 1, 1), (2, 2, 6), (3, 3, 11), (4, 3, 10), (5, 4, 7), (6, 5, 4)]


def test_short_items_drop_only_texts_that_say_nothing_else(spark):
    docs = {1: "Yes, we know that.", 2: "yes", 3: "YES!", 4: "no yes", 5: "", 6: None, 7: "one two three four five six", 8: "one two three four five six seven"}
    items = spark.createDataFrame([(1, "Yes"), (2, "one two three four five six"), (3, " ".join(words(20, 1)))], "item_id long, text string")
    left = without_passages(spark.createDataFrame(rows(docs), DOCS), items)
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 5, 6, 8]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(rows({1: "a b c"}), DOCS), spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, items).count() == 0
    assert without_passages(docs, items).count() == 1
    assert find_passages(docs.limit(0), spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0
