"""Predefined queries that apply each operator to a full table in a corpus directory."""

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.llm.decontamination import find_contamination
from bordereau.llm.extraction import fit_extractor
from bordereau.llm.minhash import SimilarityConfig
from bordereau.llm.mixing import plan_mixture, cyclic_weights
from bordereau.llm.near_duplicates import find_near_duplicates
from bordereau.llm.neighbours import build_index
from bordereau.llm.sharding import assign_shards, stored_size
from bordereau.llm.token_counts import token_count
from bordereau.llm.toxicity import THRESHOLD, fit_toxicity
from bordereau.llm.warc import write_archive
from bordereau.sources.workspace import materialize, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table at ``<corpus_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mixture the same size as the corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return plan_mixture(docs, cyclic_weights(SOURCE_WEIGHTS)).account()


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive and read them back through the capture index."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    archive = write_archive(pages, scratch_path(spark, "archive"))
    return archive.read(archive.locate(pages)).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 100 = 0"))


def count_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's benchmark contamination and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(hit_words) AS BIGINT) AS n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
        "longest_match",
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to sixteen size-balanced shards, clustered by language and length."""
    manifest = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        "lang",
        stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    sharded = assign_shards(
        materialize(manifest, "listing"),
        ["lang", F.log("size")],
        target_bytes=math.inf,
        min_shards=SHARDS,
        size=F.col("size"),
        content="text_crc32",
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag the ones to keep."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    text = fit_extractor().main_text(F.col("html")).alias("text")
    texts = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url", text)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.filter(~_is_held_out()))
    return model.with_scores(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
