"""Preparing a corpus of documents for training, stage by stage.

Each stage takes all documents that the one before it kept. Its result is
written to the shared folder and read again, so a lost executor or a restart
never goes back further than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.bpe import encode_texts
from orderloom.llm.contamination import drop_contaminated
from orderloom.llm.jaccard import near_duplicate_groups
from orderloom.llm.quality import score_texts, with_statistics
from orderloom.llm.queries import GOOD, fit_on_labels, tokenizer_file
from orderloom.llm.repeats import remove_repeats
from orderloom.session import scratch_root
from orderloom.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality score rejects."""
    labels = read_table(spark, root, "labels")
    model = fit_on_labels(with_statistics(docs.select("doc_id", "text")), labels)
    return score_texts(docs, model).where(F.col("score") >= GOOD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one of rows that repeat."""
    groups = near_duplicate_groups(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages that stand in the corpus more than once; documents of which nothing is left go."""
    rest = remove_repeats(docs, as_text=True)
    rest = rest.where((F.size("removed") == 0) | (F.trim("kept") != ""))
    changed = F.size("removed") > 0
    new = {"text": F.when(changed, F.col("kept")).otherwise(F.col("text")),
           "n_chars": F.when(changed, F.length("kept").cast("long")).otherwise(F.col("n_chars"))}
    return rest.withColumns(new).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of each text and the text they decode to."""
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents table through all stages and return what the last one makes of it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_root(spark, name.replace(" ", "-"))
        made = stage(spark, docs, root)
        made.write.parquet(path)
        docs = spark.read.schema(made.schema).parquet(path)
    return docs
