"""Benchmark passages in documents, found by spaced seeds.

A seed hashes a few words at fixed distances and leaves out those between
them, so one word that was replaced spoils only the seeds that select it.
Seeds of the benchmark and of the documents are joined; each hit fixes how the
two texts lie against each other, and the words around it are then compared
one by one.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.shared import written

# Selected word positions of each seed, by the least and the greatest number of words in a passage.  Wherever a fifth
# of the words is replaced, one seed selects none of them; short passages need seeds of fewer words for that.
# Passages of fewer than _EDITED words are found whole only.
_EDITED = 7
SEEDS = (
    *((n, n, (tuple(range(n)),)) for n in range(1, _EDITED)),
    (_EDITED, 11, ((0, 1, 2, 3), (0, 3, 4, 5))),
    (12, 1 << 30, ((0, 1, 3, 4, 6), (0, 2, 3, 5, 6), (0, 1, 4, 5, 6))),
)
# Scripts written without spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# Benchmark seeds up to this number (about 24 bytes each) are sent to every task; more are joined by shuffle.
_BROADCAST_SEEDS = 1_000_000


def word_codes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case.

    In scripts without spaces every character is a word.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _UNSPACED, " $0 ")
    words = F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, codes: str, masks: Sequence[tuple[int, ...]], *ids: str) -> DataFrame:
    """One row for each mask and position: ``ids``, the word position ``at`` and the ``seed``, NULL beyond the last word."""
    # The shifted copies stand side by side, so every position is one flat row of its next words.
    shifted = [F.slice(F.col(codes), i + 1, F.size(codes)).alias(f"w{i}") for i in range(1 + max(map(max, masks)))]
    flat = rows.select(*ids, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    seed = lambda mask: F.xxhash64(F.lit(sum(1 << i for i in mask)), *[F.col(f"w.w{i}") for i in mask])
    seeds = F.array(*[F.when(F.col(f"w.w{mask[-1]}").isNotNull(), seed(mask)) for mask in masks])
    return flat.select(*ids, "at", F.explode(seeds).alias("seed"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 80) -> DataFrame:
    """Documents (``doc_id, text``) that hold passages of benchmark items (``item_id, text``).

    A document holds a passage if ``window`` consecutive words of the item, or
    all if it has fewer, agree in at least ``percent`` of their places with
    consecutive words of the document.  Returns one row for each such
    ``doc_id, text_hash, item_id`` with ``n_equal``, the number of the item's
    words that agree in the best position.

    NULL and empty texts hold nothing.  Items of fewer than seven words are
    found only where all their words agree; such a hit can be chance, most of
    all for a single common word.  Repeated rows are found once; rows of one
    ``doc_id`` with different texts are told apart by ``text_hash`` (xxhash64 of
    the text).  Other columns are ignored.
    """
    coded = items.select("item_id", word_codes(F.col("text")).alias("item")).where(F.size("item") > 0).distinct()
    width = F.least(F.size("item"), F.lit(window))
    widths = [r[0] for r in coded.select(width).distinct().collect()]
    # Documents get only the seeds that some item has.
    used = [kind for kind in SEEDS if any(kind[0] <= n <= kind[1] for n in widths)] or SEEDS[:1]
    seeds = reduce(DataFrame.unionByName, [_seeds(coded.where(width.between(least, most)), "item", masks, "item_id")
                                           .withColumn("whole", F.lit(most < _EDITED))
                                           for least, most, masks in used])
    known = written(seeds.where("seed is not null").select("item_id", F.col("at").alias("item_at"), "seed", "whole").distinct(), "benchmark-seeds")
    known = F.broadcast(known) if known.count() <= _BROADCAST_SEEDS else known
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.select("doc_id", text_hash.alias("text_hash"), "text")
    hits = (_seeds(texts.select("doc_id", "text_hash", word_codes(F.col("text")).alias("words")), "words",
                   list(dict.fromkeys(mask for _, _, masks in used for mask in masks)), "doc_id", "text_hash")
            .join(known, "seed")
            .select("doc_id", "text_hash", "item_id", "whole", (F.col("at") - F.col("item_at")).alias("shift"))
            # One place is enough for an item found whole.
            .groupBy("doc_id", "text_hash", "item_id", F.when(~F.col("whole"), F.col("shift")).alias("place"))
            .agg(F.min("shift").alias("shift")))
    hits = written(hits, "seed-hits").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "item_id", "shift")

    # Only texts with a hit are read again; each is coded once, whatever the number of its hits.
    places = hits.groupBy("_id", "_hash").agg(F.collect_set(F.struct("item_id", "shift")).alias("places"))
    again = (texts.join(places, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
             .select("doc_id", "text_hash", word_codes(F.col("text")).alias("words"), "places"))
    longest = coded.agg(F.max(F.size("item"))).first()[0] or 0
    near = again.select("doc_id", "text_hash", F.explode("places").alias("place"), "words").select(
        "doc_id", "text_hash", "place.item_id", F.col("place.shift").alias("shift"),
        F.slice("words", F.greatest(F.col("place.shift"), F.lit(0)) + 1, F.lit(longest)).alias("words"))
    # Words before the document's start agree with nothing.
    beside = lambda i: F.get("words", i + F.least(F.col("shift"), F.lit(0)))
    same = F.transform("item", lambda code, i: F.when(code == beside(i), 1).otherwise(0))
    agree = lambda start: F.aggregate(F.slice("same", start, width), F.lit(0), lambda total, x: total + x)
    found = F.exists(F.sequence(F.lit(1), F.size("item") - width + 1), lambda start: agree(start) * 100 >= width * percent)
    return (near.join(coded, "item_id").select("doc_id", "text_hash", "item_id", "item", same.alias("same")).where(found)
            .groupBy("doc_id", "text_hash", "item_id")
            .agg(F.max(F.aggregate("same", F.lit(0), lambda total, x: total + x)).cast("long").alias("n_equal")))


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all others stay as they are.

    The words of an item of fewer than seven words stand in many documents by
    chance ("Yes" is one), so it drops only those that have no other words.
    """
    sized = items.select("item_id", "text", word_codes(F.col("text")).alias("_codes"))
    found = (find_passages(docs, sized.where(F.size("_codes") >= _EDITED))
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    own = F.xxhash64(F.coalesce("text", F.lit("")))
    left = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (own == F.col("_hash")), "left_anti")
    short = sized.where(F.size("_codes").between(1, _EDITED - 1)).select(F.xxhash64("_codes").alias("_codes")).distinct()
    if short.isEmpty():
        return left
    return left.join(short, F.xxhash64(word_codes(F.col("text"))) == F.col("_codes"), "left_anti")
