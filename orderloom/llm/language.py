"""Language of each text by naive Bayes over hashed runs of three letters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import schema_with, text_slices
from orderloom.session import ship_package

BUCKETS = 1 << 16
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def runs_of_three(text: str) -> np.ndarray:
    """Buckets of all runs of three characters of the lower-cased text; digits and signs count as blanks."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    plain = (points < 128) & ((points < 97) | (points > 122))
    points = np.where(plain, np.uint64(32), points)
    x = (points[:-2] * np.uint64(0x9E3779B1) + points[1:-1]) * np.uint64(0x85EBCA77) + points[2:]
    x = x[(points[:-2] != 32) | (points[1:-1] != 32)]
    return ((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def _documents(column: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Slices of about a megabyte: first row, row after the last, and the runs of each of their texts."""
    for first, last, data, offsets in text_slices(column):
        raw = data.tobytes()
        yield first, last, [runs_of_three(raw[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:])]


def count_runs(labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each bucket occurs in each language: (lang, bucket, n), and the documents under bucket -1."""
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for first, _, runs in _documents(batch.column(0)):
                for name, r in zip(names[first:], runs):
                    held = sums.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    held[:BUCKETS] += np.bincount(r, minlength=BUCKETS)
                    held[BUCKETS] += 1
        for name, held in sums.items():
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(np.where(at == BUCKETS, -1, at)), pa.array(held[at])],
                names=["lang", "bucket", "n"],
            )

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    return rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def predict_language(df: DataFrame, counts: DataFrame, text: str = "text", name: str = "lang_pred") -> DataFrame:
    """Add the likeliest language of each whole text and its probability ``score``.

    ``counts`` comes from :func:`count_runs`. It has at most 65,537 rows per
    language, and its logarithms are broadcast as one matrix. Texts that are
    null or have no letter get ``und`` and 0; so does every text if nothing was
    learned. Equal probabilities go to the first language by name.
    """
    spark = df.sparkSession
    ship_package(spark)
    found = counts.toPandas()
    langs = sorted(found["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(langs)))
    table[found["bucket"].to_numpy(), [langs.index(x) for x in found["lang"]]] = found["n"]
    prior = np.log(table[-1] / max(table[-1].sum(), 1)) if langs else np.zeros(0)
    smooth = table[:-1] + 0.5
    logs = spark.sparkContext.broadcast(np.log(smooth / smooth.sum(axis=0)).astype(np.float32) if langs else None)
    kept = df.select(text, *[df[c] for c in df.columns if c not in (text, name, "score")])
    schema = schema_with(kept, **{name: "string", "score": "double"})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for first, _, runs in _documents(batch.column(0)):
                for row, r in enumerate(runs, first):
                    if langs and texts[row] and LETTER.search(texts[row]):
                        seen, n = np.unique(r, return_counts=True)  # a text has few of all buckets
                        fit = prior + n @ logs.value[seen].astype(float)
                        best = int(fit.argmax())
                        names[row], scores[row] = langs[best], 1 / np.exp(fit - fit[best]).sum()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores)], names=schema.names
            )

    return kept.mapInArrow(predict, schema)
