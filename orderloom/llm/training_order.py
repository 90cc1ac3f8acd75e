"""Training sequences in a shuffled order that can be read from disk one after the other.

Documents are turned into token ids and packed into sequences of equal
length. A keyed permutation gives every sequence its slot in the training
order, and runs of slots are gathered into shards in which every record has
the same size. A reader finds slot s in shard s // per_shard at byte
(s % per_shard) * stride, so training resumes anywhere with one seek.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import mix
from orderloom.session import scratch_root, ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 6


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map 0..size-1 onto itself in an order drawn by ``key``.

    A Feistel network permutes the smallest square power of two that holds
    ``size``; values that fall outside walk on along their cycle until they
    come back inside, which keeps the map one to one.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out = np.asarray(index).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


def pack_sequences(df: DataFrame, ranks_file: str, length: int = 1024, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pack the token ids of all texts into sequences of ``length`` ids.

    ``ranks_file`` is a byte-level vocabulary (a base64 token and its rank a
    line) of fewer than 65,536 tokens; the id after the last rank ends every
    document and fills up the last sequence of a partition. Null and empty
    texts give only the end mark. Returns part, number (in the part), tokens
    (little-endian 16-bit ids) and doc_ids, the documents it holds parts of.
    """
    ship_package(df.sparkSession)
    with open(ranks_file, "rb") as f:
        ranks = df.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        vocab = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.value.splitlines())}
        end = max(vocab.values()) + 1
        enc = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocab, special_tokens={})
        part, number = TaskContext.get().partitionId(), 0
        ids, docs, held = [], [], 0

        def cut(last: bool = False) -> pa.RecordBatch:
            nonlocal ids, docs, held, number
            flat = np.concatenate(ids) if ids else np.zeros(0, np.uint16)
            size = np.array([len(x) for x in ids], np.int64)
            n = -(-len(flat) // length) if last else len(flat) // length
            whole = np.full(n * length, end, np.uint16)
            whole[: len(flat)] = flat[: n * length]
            stop = np.cumsum(size)
            begin = stop - size
            seq = np.arange(n)
            lo = np.searchsorted(stop, seq * length, side="right")
            hi = np.searchsorted(begin, np.minimum((seq + 1) * length, len(flat)), side="left")
            out = pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(n, part), pa.int32()), "number": pa.array(number + seq, pa.int64()),
                "tokens": pa.array([r.tobytes() for r in whole.reshape(n, length)], pa.binary()),
                "doc_ids": pa.array([docs[a:b] for a, b in zip(lo, hi)], pa.list_(pa.int64())),
            })
            number += n
            open_from = int(np.searchsorted(stop, n * length, side="right"))  # the first document with ids left
            docs = docs[open_from:]
            ids = np.split(flat[n * length :], stop[open_from:-1] - n * length) if docs else []
            held = sum(map(len, ids))
            return out

        for batch in batches:
            for doc, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes = enc.encode_to_numpy(t, disallowed_special=()) if t else np.zeros(0)
                ids.append(np.append(codes, end).astype("<u2"))
                docs.append(doc)
                held += len(ids[-1])
                if held >= 1024 * length:
                    yield cut()
        if held:
            yield cut(last=True)

    return df.select(doc_id, text).mapInArrow(pack, "part int, number long, tokens binary, doc_ids array<long>")


def in_training_order(sequences: DataFrame, key: int, per_shard: int = 32_768) -> DataFrame:
    """Give every packed sequence its slot in the training order.

    The sequences are first written to the shared folder, so that all later
    steps see the same ones. One number per partition, its count, passes
    through the driver. Returns slot, shard, record (place in the shard),
    tokens and doc_ids. The rows stay where they are: their slot tells the
    order, and ``write_shards`` is what sorts them.
    """
    spark = sequences.sparkSession
    path = scratch_root(spark, "sequences")
    sequences.write.option("compression", "zstd").parquet(path)
    packed = spark.read.schema(sequences.schema).parquet(path)
    counts = sorted(packed.groupBy("part").count().collect())
    size, starts = 0, []
    for part, n in counts:
        starts.append((part, size))
        size += n
    offsets = F.broadcast(spark.createDataFrame(starts, "part int, start long"))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size, key))

    return (
        packed.join(offsets, "part")
        .withColumn("slot", slot(F.col("start") + F.col("number")))
        .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
        .select("slot", "shard", (F.col("slot") % per_shard).alias("record"), "tokens", "doc_ids")
    )


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write one file per shard under ``path``/shard=N: the ids of each record and one closing byte.

    Spark's own writer commits the files, so a task that is run again after a
    lost executor leaves no half-written or double shard.
    """
    # Sorted by shard first, as the writer wants it; it would otherwise sort anew and lose the slots' order.
    rows = ordered.select("shard", "slot", "tokens").repartitionByRange("shard").sortWithinPartitions("shard", "slot")
    rows = rows.select("shard", F.col("tokens").cast("string"))
    rows.write.partitionBy("shard").text(path)


def record_type(length: int) -> np.dtype:
    """How a record lies in a shard file, for ``numpy.memmap`` or ``numpy.fromfile``."""
    return np.dtype([("ids", "<u2", length), ("end", "u1")])
