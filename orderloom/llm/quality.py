"""A quality score for documents, learned from labelled ones.

Each text is described by a few statistics of its bytes and words. Random
Fourier features of them approximate a Gaussian kernel, so a linear fit can
draw curved borders. The normal equations of that fit are sums over rows:
every task adds up its own, and only the sums meet. Isotonic regression then
turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import schema_with, text_slices, words
from orderloom.session import ensure_checkpoint_dir, ship_package

# Kinds of bytes whose shares describe a text; bytes of letters beyond ASCII are the last kind.
KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "blanks": b" \t\r\x0b\x0c",
    "line_ends": b"\n",
    "stops": b".,;:'\"-()",
    "shouts": b"!?",
    "signs": b"#$%&*+/<=>@[\\]^_`{|}~",
}
N_STATISTICS = len(KINDS) + 1 + 7
FOURIER = 256
RIDGE = 1e-3
WIDTH = 3.0
# Fitted values are gathered in steps of this size before the isotonic fit.
STEP = 1 / 256


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text; an empty text has zeros."""
    size = np.diff(offsets)
    safe = np.maximum(size, 1)
    columns = []
    kind = np.full(256, len(KINDS), np.uint8)
    for k, chars in enumerate(KINDS.values()):
        kind[list(chars)] = k
    kinds = kind[data]
    for k in range(len(KINDS) + 1):
        total = np.concatenate([[0], np.cumsum(kinds == k)])
        columns.append(np.diff(total[offsets]) / safe)
    hashes, first = words(data, offsets)
    n = np.diff(first)
    doc = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((hashes, doc))
    h, d = hashes[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
    distinct = np.bincount(d[new], minlength=len(n))
    start = np.flatnonzero(new)
    most = np.zeros(len(n))
    np.maximum.at(most, d[start], np.diff(np.append(start, len(h))))
    twice = np.zeros(len(hashes), bool)
    twice[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    some = np.maximum(n, 1)
    columns += [
        np.log1p(n), size / some / 10, distinct / some, most / some, np.bincount(doc[twice], minlength=len(n)) / some,
        np.log1p(n / (np.diff(lines[offsets]) + 1)), (n > 0).astype(float),
    ]
    return np.column_stack(columns)


def with_statistics(df: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Replace each text by its statistics; a null text counts as empty."""
    ship_package(df.sparkSession)
    kept = df.select(text, *[df[c] for c in df.columns if c not in (text, name)])
    schema = schema_with(kept, text, **{name: "array<double>"})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(0)):
                rows = pa.array(list(text_statistics(data, offsets)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[1:], rows], names=schema.names)

    return kept.mapInArrow(describe, schema)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the good label, 0 to 1."""
        fitted = fourier((statistics - self.mean) / self.scale) @ self.weights
        return np.clip(np.interp(fitted, self.steps, self.chances), 0.0, 1.0)


def fourier(x: np.ndarray) -> np.ndarray:
    """Cosine features whose products approximate a Gaussian kernel, and a constant."""
    draw = np.random.default_rng(17)
    direction = draw.normal(size=(N_STATISTICS, FOURIER)) / WIDTH
    phase = draw.uniform(0, 2 * np.pi, FOURIER)
    return np.column_stack([np.cos(np.clip(x, -8, 8) @ direction + phase) * np.sqrt(2 / FOURIER), np.ones(len(x))])


def isotonic(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means of blocks of neighbours, merged until they rise with x: (x of each block, share of good ones)."""
    blocks: list[list[float]] = []
    for a, b, c in zip(x * n, good, n):
        blocks.append([a, b, c])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
    a, b, c = np.array(blocks).T
    return a / c, b / c


def fit_quality(labelled: DataFrame, label: str = "label", statistics: str = "statistics") -> QualityModel:
    """Fit on rows of (statistics, label 0 or 1), all of them; rows with a null in either are left out.

    Only sums of a fixed size reach the driver. Without any usable row every score is 0.5.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.select(F.col(statistics).alias("s"), F.col(label).cast("double").alias("y")).where(
        F.col("s").isNotNull() & F.col("y").isNotNull()
    ).checkpoint()  # read three times below
    spread = rows.agg(F.count("*"), *[f(F.col("s")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    if not spread[0]:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(FOURIER + 1), np.zeros(1), np.array([0.5]))
    mean, scale = np.array(spread[1:], float).reshape(2, -1)
    scale = np.where(scale > 1e-9, scale, 1.0)

    def matrix(column: pa.Array) -> np.ndarray:
        return (column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS) - mean) / scale

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOURIER + 1, FOURIER + 2))
        for batch in batches:
            z = fourier(matrix(batch.column(0)))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOURIER + 1) * (FOURIER + 2))
        for batch in batches:
            for one in batch.column(0).to_pylist():
                total += np.frombuffer(one)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    parts = rows.mapInArrow(equations, "sums binary").repartition(8).mapInArrow(added, "sums binary").collect()
    total = sum(np.frombuffer(r[0]) for r in parts).reshape(FOURIER + 1, FOURIER + 2)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * spread[0] * np.eye(FOURIER + 1) / FOURIER, total[:, -1])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.clip(np.round(fourier(matrix(batch.column(0))) @ weights / STEP), -2 / STEP, 3 / STEP)
            yield pa.RecordBatch.from_arrays([pa.array(step.astype(np.int64)), batch.column(1)], names=["step", "y"])

    steps = sorted(rows.mapInArrow(fitted, "step long, y double").groupBy("step").agg(F.sum("y"), F.count("*")).collect())
    x, good, n = np.array(steps, float).T
    return QualityModel(mean, scale, weights, *isotonic(x * STEP, good, n))


def score_texts(df: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the score of each whole text; a null text counts as empty. An existing column of that name is replaced."""
    ship_package(df.sparkSession)
    kept = df.select(text, *[df[c] for c in df.columns if c not in (text, name)])
    schema = schema_with(kept, **{name: "double"})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(0)):
                scores = pa.array(model.score(text_statistics(data, offsets)))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, scores], names=schema.names)

    return kept.mapInArrow(score, schema)


def score_quality(described: DataFrame, model: QualityModel, statistics: str = "statistics", name: str = "score") -> DataFrame:
    """Replace the statistics of each row by its score."""
    ship_package(described.sparkSession)
    kept = described.select(statistics, *[described[c] for c in described.columns if c not in (statistics, name)])
    schema = schema_with(kept, statistics, **{name: "double"})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(model.score(x))], names=schema.names)

    return kept.mapInArrow(score, schema)
