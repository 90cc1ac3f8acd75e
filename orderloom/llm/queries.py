"""Corpus jobs over a folder of tables, each ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.bpe import encode_texts
from orderloom.llm.contamination import find_contamination
from orderloom.llm.embeddings import near_duplicate_vectors
from orderloom.llm.html_text import extract_main_text
from orderloom.llm.jaccard import near_duplicate_groups
from orderloom.llm.language import count_runs, predict_language
from orderloom.llm.neighbour_graph import nearest_neighbours
from orderloom.llm.periodic import collapse_runs, longest_run
from orderloom.llm.quality import QualityModel, fit_quality, score_quality, with_statistics
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.sharding import assign_shards
from orderloom.llm.training_order import in_training_order, pack_sequences, write_shards
from orderloom.session import scratch_root
from orderloom.sources.tables import read_table

# Documents at or above this score are good ones.
GOOD = 0.3
ORDER_KEY = 20_260_101


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(doc_id: str, parts: int) -> Column:
    """A fixed part number for each document, for setting some aside when learning."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = extract_main_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fit_on_labels(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents that are not held out."""
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    return fit_quality(described.where(remainder("doc_id", 5) != 0).join(known, "doc_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    path = scratch_root(spark, "statistics")
    with_statistics(read_table(spark, root, "documents").select("doc_id", "text")).write.parquet(path)
    described = spark.read.schema("doc_id long, statistics array<double>").parquet(path)
    scored = score_quality(described, fit_on_labels(described, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed token sequences in the order in which training reads them.

    The shard files are written to ``training-shards-*`` in the shared folder;
    each row tells the shard and the record that hold it.
    """
    packed = pack_sequences(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    ordered = in_training_order(packed, ORDER_KEY)
    write_shards(ordered, scratch_root(spark, "training-shards"))
    return ordered


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document by its id, now and with one shard more."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = encode_texts(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    counts = count_runs(docs.where(remainder("doc_id", 3) != 1))
    return predict_language(docs.select("doc_id", "text"), counts).select(
        "doc_id", F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates of each embedding: how many, and the group they form."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of passages that stand elsewhere too, and a digest of the rest."""
    docs = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the most repetitive one, and digests of all runs and of the rest."""
    found = collapse_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = longest_run("runs")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(lines, "").alias("lines"),
                        "collapsed").select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
