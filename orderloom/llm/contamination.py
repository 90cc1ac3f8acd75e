"""Finding test items inside training documents.

An item counts as contained when at least three quarters of its distinct
five-word shingles stand in the document. Items are sketched by the shingles
with the smallest hashes. Their number depends on the item's size class: one
more than may be missing, so a document that contains the item shares at least
one of them, however long it is. What the sketches find is then verified
against all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import schema_with, shingles, text_slices, words
from orderloom.session import ensure_checkpoint_dir, ship_package

WORDS = 5
# Shingles of test items that are handed to the tasks at once (8 bytes each, some 50 MB with
# their index). A larger test set is searched block by block, each over all documents.
BLOCK = 2_000_000
TABLE_BITS = 22


@dataclass
class Sketches:
    """Items whose shingles are ``width`` words wide."""

    width: int
    items: np.ndarray  # item ids
    sets: list[np.ndarray]  # sorted shingle hashes of each item
    keys: np.ndarray  # sketch hashes, sorted
    owners: np.ndarray  # place of the item of each key
    table: np.ndarray  # by the top bits of a hash: can it be a key?


def shingled_items(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item_id, width, shingles) of each item with words; items of fewer than five words have one, all of them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                hashes, at = shingles(data, offsets, WORDS)
                width = np.minimum(np.diff(words(data, offsets)[1]), WORDS)
                sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(width.astype(np.int32)),
                     pa.array(sets, pa.list_(pa.int64()))], names=["item_id", "width", "shingles"],
                )

    return items.select(F.col(item_id).cast("long"), text).mapInArrow(
        cut, "item_id long, width int, shingles array<long>").where("width > 0")


def sketch(rows: list, missing: float) -> list[Sketches]:
    """Sketches of the items by shingle width; ``missing`` is the share of shingles that may be absent."""
    out = []
    for width in sorted({r["width"] for r in rows}):
        own = [r for r in rows if r["width"] == width]
        sets = [np.sort(np.array(r["shingles"], np.int64).view(np.uint64)) for r in own]
        small = [s[: int(len(s) * missing + 1e-9) + 1] for s in sets]
        keys = np.concatenate(small)
        owners = np.repeat(np.arange(len(own)), [len(s) for s in small])
        order = np.argsort(keys, kind="stable")
        table = np.zeros(1 << TABLE_BITS, bool)
        table[keys >> np.uint64(64 - TABLE_BITS)] = True
        out.append(Sketches(width, np.array([r["item_id"] for r in own]), sets, keys[order], owners[order], table))
    return out


def contained(s: Sketches, data: np.ndarray, offsets: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int]]:
    """Yield (text, item, shared shingles, shingles of the item) for each item that a text contains."""
    hashes, at = shingles(data, offsets, s.width)
    hit = np.flatnonzero(s.table[hashes >> np.uint64(64 - TABLE_BITS)])
    lo, hi = np.searchsorted(s.keys, hashes[hit], "left"), np.searchsorted(s.keys, hashes[hit], "right")
    hit, lo, hi = hit[hi > lo], lo[hi > lo], hi[hi > lo]
    docs = np.searchsorted(at, hit, side="right") - 1
    pairs = {(int(d), int(o)) for d, a, b in zip(docs, lo, hi) for o in s.owners[a:b]}
    own: dict[int, np.ndarray] = {}
    for doc, item in sorted(pairs):
        if doc not in own:
            own = {doc: np.unique(hashes[at[doc] : at[doc + 1]])}
        wanted = s.sets[item]
        place = np.minimum(np.searchsorted(own[doc], wanted), len(own[doc]) - 1)
        shared = int((own[doc][place] == wanted).sum())
        if shared >= least * len(wanted) - 1e-9:
            yield doc, item, shared, len(wanted)


def sketched_blocks(items: DataFrame, item_id: str, text: str, least: float) -> Iterator[Broadcast]:
    """Sketches of all items, broadcast in blocks of a bounded number of shingles."""
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    cut = shingled_items(items, item_id, text).where(F.col("item_id").isNotNull()).distinct().checkpoint()
    total = cut.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // BLOCK) or 1
    for block in range(blocks):
        rows = cut.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        yield spark.sparkContext.broadcast(sketch(rows, 1 - least))


def find_contamination(df: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", least: float = 0.75) -> DataFrame:
    """Return (doc_id, item_id, shared, n_shingles, containment) for every document and item it contains.

    Upper and lower case ASCII letters are equal, and so is all white space.
    Null and empty texts contain nothing and are contained in nothing. An item
    of fewer than five words is found as that run of words. Documents are not
    shuffled; rows that repeat are reported again.
    """
    ship_package(df.sparkSession)
    schema = schema_with(df.select(F.col(doc_id).alias("doc_id")), item_id="long", shared="long", n_shingles="long")
    found = None
    for sketches in sketched_blocks(items, item_id, item_text, least):

        def search(batches: Iterator[pa.RecordBatch], sketches=sketches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, data, offsets in text_slices(batch.column(1)):
                    for s in sketches.value:
                        hits = list(contained(s, data, offsets, least))
                        if hits:
                            doc, item, shared, n = np.array(hits).T
                            yield pa.RecordBatch.from_arrays(
                                [batch.column(0).take(pa.array(first + doc)), pa.array(s.items[item]), pa.array(shared),
                                 pa.array(n)], names=schema.names,
                            )

        part = df.select(doc_id, text).mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found.withColumn("containment", F.col("shared") / F.col("n_shingles"))


def drop_contaminated(df: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", least: float = 0.75) -> DataFrame:
    """The rows of ``df`` whose text contains no item, found as in :func:`find_contamination`."""
    ship_package(df.sparkSession)
    place = df.columns.index(text)
    for sketches in sketched_blocks(items, item_id, item_text, least):

        def clean(batches: Iterator[pa.RecordBatch], sketches=sketches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for first, _, data, offsets in text_slices(batch.column(place)):
                    for s in sketches.value:
                        for doc, *_ in contained(s, data, offsets, least):
                            keep[first + doc] = False
                yield batch.filter(pa.array(keep))

        df = df.mapInArrow(clean, df.schema)
    return df
