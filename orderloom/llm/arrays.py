"""Whole Arrow batches of texts as NumPy byte arrays, for vectorised work inside Spark tasks.

A null text counts as an empty one everywhere. Batches are cut into slices of
about a megabyte of text (always at least one whole text), so the temporary
arrays stay small whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20


def schema_with(df: DataFrame, *dropped: str, **added: str) -> T.StructType:
    """The columns of ``df`` without ``dropped``, followed by new ones given as name=type."""
    new = [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in added.items()]
    return T.StructType([f for f in df.schema.fields if f.name not in dropped] + new)


# White space between words: blank and the control characters 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII capitals to small letters, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) with offsets relative to the bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offs, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(offs, np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


BYTE_VALUES = constants(256, 11)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        size = max(n, 2 * SLICE_BYTES)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = _powers[name] = np.cumprod(have, dtype=np.uint64)
    return have


def prefix_sums(data: np.ndarray, skip: np.ndarray | None = None) -> np.ndarray:
    """Running sums from which the hash of any stretch of bytes follows; bytes in ``skip`` count as nothing."""
    values = BYTE_VALUES[data] * _power("up", _BASE, len(data) + 1)[: len(data)]
    if skip is not None:
        values[skip] = 0
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes [start, end), the same wherever those bytes stand."""
    return mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-cased word, and for each text the number of its first word (one more entry at the end)."""
    data = LOWER[data]
    blank = SPACE[data]
    before = np.ones(len(data) + 1, bool)  # what stands before each byte: blank or the edge of a text
    before[1:] = blank
    before[offsets] = True
    starts = np.flatnonzero(~blank & before[:-1])
    after = np.ones(len(data) + 1, bool)
    after[:-1] = blank
    after[offsets] = True
    ends = np.flatnonzero(~blank & after[1:]) + 1
    return stretch_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, offsets)


_PLACE = constants(16, 29)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words of each text, and each text's first run.

    A text with fewer words has one run, all of them; one without words has none.
    """
    hashes, first = words(data, offsets)
    n_words = np.diff(first)
    n = np.where(n_words >= width, n_words - width + 1, (n_words > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(n)])
    doc = np.repeat(np.arange(len(n)), n)
    at = first[:-1][doc] + np.arange(bounds[-1]) - bounds[:-1][doc]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    end = first[1:][doc]
    for k in range(width):
        out += np.where(at + k < end, padded[at + k] * _PLACE[k], np.uint64(0))
    return mix(out), bounds


def sums_of(values: np.ndarray) -> np.ndarray:
    """Running sums like ``prefix_sums``, over any 64-bit values instead of bytes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", _BASE, len(values) + 1)[: len(values)], out=sums[1:])
    return sums
