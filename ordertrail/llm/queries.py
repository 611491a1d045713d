"""The operators applied to the corpus tables of a folder, as jobs of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm import (
    bpe,
    curve_shards,
    decontaminate,
    license_scan,
    license_templates,
    line_dedup,
    main_text,
    nearest,
    ranked_search,
    repeated_spans,
    shingle_join,
    toxicity,
    url_rules,
    vector_codes,
)
from ordertrail.session import table_path

URL_RULES = (
    url_rules.Rule("allow", "com/"),
    url_rules.Rule("block", "example.com/en/"),
    url_rules.Rule("allow", "www.example.com/en/"),
    url_rules.Rule("block", "net/es/"),
    url_rules.Rule("block", "net/fr/"),
)

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every 50th vector with all others, in steps of 1/256."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", nearest.quantised(F.col("embedding")).alias("vector"))
    return nearest.largest_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, along a curve through source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    docs = curve_shards.with_name_rank(docs, "source", "source_rank")
    dimensions = {"source": F.col("source_rank"), "lang": curve_shards.text_rank(F.col("lang")),
                  "size": F.col("size")}
    placed = curve_shards.shard_by_curve(docs, dimensions, shards=8, tie_break=["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when lines of at least ten characters stay only in their first one."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs, min_length=10, min_documents=2).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the word-level vocabulary and decoded again."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return bpe.token_digests(bpe.encode_texts(docs, bpe.read_vocabulary(), decode=True))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address judged by the crawl rules."""
    pages = _read(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _read(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by at least 90 % common three-word shingles, with their component."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return shingle_join.link_documents(docs, size=3, percent=90).select("doc_id", "n_shingles", "component_id")


def spans_cut(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 35 words that occur more than once."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return repeated_spans.cut_repeated_spans(docs, length=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out of learning."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.train(docs, _read(spark, folder, "labels"), usable=~held_out)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.find_passages(docs, _read(spark, folder, "benchmark")).select("doc_id", "item_id", "n_equal")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return ranked_search.rank_documents(docs, _read(spark, folder, "benchmark"), k=50)


def vector_codebook_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as the indexes of its four parts in codebooks of 256 entries."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    return vector_codes.compress_vectors(vectors, parts=4, entries=256, rounds=4)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """What every document says about licenses: known phrases, and the wording of whole licenses and notices."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return license_scan.scan_licenses(docs, LICENSE_PHRASES, license_templates.TEMPLATES)
