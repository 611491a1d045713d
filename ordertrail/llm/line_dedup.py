"""Removal of lines that many documents share.

Lines are exploded with their position and hashed under a normal form; each
hash gets the first document that holds it and whether others do too.  Only
hashes, ids and positions are shuffled for that.  The positions to drop then
meet their documents again, which are put together from the lines that stay.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.shared import written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\u000b\f\r"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(_BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def drop_shared_lines(docs: DataFrame, min_length: int = 10, min_documents: int = 2) -> DataFrame:
    """Drop every line that at least ``min_documents`` documents hold, save in the first of them.

    Lines are compared by ``line_key``; those shorter than ``min_length`` code
    points always stay.  The document with the smallest ``doc_id`` keeps its
    copies.  Returns ``docs`` with the remaining lines as ``text`` and with
    ``n_lines`` (before) and ``n_dropped``.

    A NULL or empty text is one empty line.  Rows that repeat a ``doc_id`` are
    parts of the same document.  Rows without ``doc_id`` keep all their lines
    and do not count.  Further columns pass through; ``n_lines`` and
    ``n_dropped`` are replaced if present.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.xxhash64(text)
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", row.alias("row"), F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
             .select("doc_id", "row", "pos", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_length)
             .select("doc_id", "row", "pos", F.unhex(F.md5(F.col("key"))).alias("key")))
    lines = written(lines, "lines")
    # Copies within one document are combined before the count, so a very common line costs one row a task.
    if min_documents == 2:
        counted = lines.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        shared = counted.where("first < last").select("key", "first")
    else:
        counted = lines.select("key", "doc_id").distinct().groupBy("key")
        shared = (counted.agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= min_documents).select("key", "first"))
    # Read back from files, the join is one that Spark can split where a single line is very common.
    dropped = (lines.join(written(shared, "shared-lines"), "key").where("doc_id != first")
               .groupBy("doc_id", "row").agg(F.collect_set("pos").alias("_dropped")))

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else _without(text, gone)
                          for text, gone in zip(texts, positions, strict=True)], dtype=object)

    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped", "_row", "_dropped")]
    joined = (docs.select(*others, text.alias("text")).withColumn("_row", F.xxhash64("text"))
              .join(dropped.select(F.col("doc_id").alias("_id"), F.col("row").alias("_row2"), "_dropped"),
                    (F.col("doc_id") == F.col("_id")) & (F.col("_row") == F.col("_row2")), "left"))
    touched = F.when(F.col("_dropped").isNotNull(), F.col("text"))
    result = joined.select(
        *others, F.coalesce(remaining(touched, "_dropped"), "text").alias("text"),
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    return result.select(*[c for c in docs.columns if c in result.columns and c not in ("n_lines", "n_dropped")],
                         "n_lines", "n_dropped")


def _without(text: str, gone) -> str:
    gone = set(gone)
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
