"""Encoding and decoding texts with a word-level byte-pair vocabulary.

Text is cut at white space; each distinct piece is encoded once per task and
looked up afterwards. New pieces are encoded together: one row per word holds
the parts between the remaining boundaries and the merge rank of every
adjacent pair. Each step finds the lowest rank of each row, deletes that
boundary and refreshes the ranks beside it, until no row has a pair to merge.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderloom.llm.arrays import schema_with
from orderloom.session import ship_package

NO_RANK = np.int64(1 << 40)
# Words up to this many bytes are encoded together as rows of one array.
SHORT_WORD = 48
# Distinct pieces a task remembers (about 150 MB); beyond it, the memory starts afresh.
REMEMBERED = 300_000
# Rows handed on at once, so long texts do not pile up in memory.
ROWS_AT_ONCE = 500


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the
    code points from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with the vocabulary of one tokenizer file (its JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab: dict[str, int] = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in vocab.items()}
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)
        self.n = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.n + vocab[b] for a, b in spec["model"]["merges"]], np.int64)
        joined = np.array([vocab[a + b] for a, b in spec["model"]["merges"]], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.joined = pairs[order], order.astype(np.int64), joined
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.ids: dict[str, bytes] = {}
        self.text: dict[str, str] = {}
        self._remember_specials()

    def _remember_specials(self) -> None:
        self.ids = {t: np.uint32(i).tobytes() for t, i in self.special.items()}
        self.text = {t: t for t in self.special}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of adjacent parts."""
        key = left * self.n + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)

    def _short_words(self, words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of the same number of bytes, one after the other, and how many each has."""
        data = np.frombuffer("".join(words).encode(), np.uint8).reshape(len(words), size)
        parts = self.inner[data]
        parts[:, -1] = self.last[data[:, -1]]
        done = np.full(parts.shape, -1)
        rows = np.arange(len(words))
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while True:
            if not ranks.shape[1]:
                done[rows, : parts.shape[1]] = parts
                break
            at = ranks.argmin(axis=1)  # the first of the lowest
            low = ranks[np.arange(len(rows)), at]
            go = low < NO_RANK
            done[rows[~go], : parts.shape[1]] = parts[~go]
            if not go.any():
                break
            rows, parts, ranks, at, low = rows[go], parts[go], ranks[go], at[go], low[go]
            parts[np.arange(len(rows)), at] = self.joined[low]
            # Delete the boundary: what stands right of it moves up by one.
            keep = np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, keep + (keep > at[:, None]), axis=1)
            keep = np.arange(ranks.shape[1] - 1)
            ranks = np.take_along_axis(ranks, keep + (keep >= at[:, None]), axis=1)
            for side in (at - 1, at):
                ok = (side >= 0) & (side < ranks.shape[1])
                r, c = np.flatnonzero(ok), side[ok]
                ranks[r, c] = self.rank(parts[r, c], parts[r, c + 1])
        used = done >= 0
        return done[used], used.sum(axis=1)

    def _long_word(self, word: bytes) -> np.ndarray:
        """Encode one long word; a heap finds the next pair, so the time stays near its length."""
        parts = self.inner[np.frombuffer(word, np.uint8)]
        parts[-1] = self.last[word[-1]]
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.rank(parts[:-1], parts[1:])
        heap = [(int(r), i, int(parts[i]), int(parts[i + 1])) for i, r in enumerate(ranks) if r < NO_RANK]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = self.joined[r], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n:
                    new = int(self.rank(parts[x : x + 1], parts[y : y + 1])[0])
                    if new < NO_RANK:
                        heapq.heappush(heap, (new, x, int(parts[x]), int(parts[y])))
        return parts[parts >= 0]

    def encode_words(self, words: Iterable[str]) -> tuple[dict[str, bytes], dict[str, str]]:
        """Token ids of each word, and the text that they decode to."""
        by_size: dict[int, list[str]] = {}
        for w in words:
            by_size.setdefault(len(w) if w.isascii() else len(w.encode()), []).append(w)
        codes, texts = {}, {}
        for size, group in by_size.items():
            if size <= SHORT_WORD:
                flat, n = self._short_words(group, size)
            else:
                each = [self._long_word(w.encode()) for w in group]
                flat, n = np.concatenate(each), np.array([len(e) for e in each])
            names = list(map(self.tokens.__getitem__, flat.tolist()))
            raw = flat.astype("<u4").tobytes()
            end = np.cumsum(n).tolist()
            for w, i, j in zip(group, [0, *end], end):
                codes[w] = raw[4 * i : 4 * j]
                texts[w] = " ".join(names[i:j])
        return codes, texts

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces between white space that were not met before."""
        if len(self.ids) + len(pieces) > REMEMBERED:
            self._remember_specials()
        # Letter by letter, so a capital sigma ends up the same at a word's end.
        plain = unicodedata.normalize("NFC", "\n".join(pieces)).replace("Σ", "σ").lower().split("\n")
        cut = list(map(self.word.findall, plain))
        codes, texts = self.encode_words(set(chain.from_iterable(cut)))
        for p, ws in zip(pieces, cut):
            if len(ws) == 1:
                self.ids[p], self.text[p] = codes[ws[0]], texts[ws[0]]
            else:
                self.ids[p] = b"".join([codes[w] for w in ws])
                self.text[p] = " ".join([texts[w] for w in ws])

    def pieces(self, text: str) -> list[str]:
        if self.cut and "<|" in text:
            parts = self.cut.split(text)
            return [p for k, t in enumerate(parts) for p in ([t] if k % 2 else self._between_blanks(t))]
        return self._between_blanks(text)

    @staticmethod
    def _between_blanks(text: str) -> list[str]:
        # str.split also cuts at the four separators 0x1C to 0x1F, which are no white space here.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [p for p in regex.split(r"\s+", text) if p]
        return text.split()

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        """Token ids (little-endian, four bytes each) and the decoded text of each text."""
        cut = [self.pieces(t or "") for t in texts]
        met = set(chain.from_iterable(cut))
        new = met.difference(self.ids)
        if len(self.ids) + len(new) > REMEMBERED:
            new = met.difference(self.special)
        if new:
            self.learn(new)
        ids, text = self.ids.__getitem__, self.text.__getitem__
        return [b"".join(map(ids, ps)) for ps in cut], [" ".join(map(text, ps)) for ps in cut]


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer file, built once per Python process."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids",
                 decoded: str | None = "decoded_text") -> DataFrame:
    """Add the token ids of each text (binary, four little-endian bytes each) and the text they decode to.

    A null text counts as empty; an empty one has no tokens and decodes to an
    empty text. Existing columns of the same names are replaced. The vocabulary
    file is read once, where the job starts, and handed to the tasks; its size
    does not depend on the data. Pass ``decoded=None`` to leave decoding out.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    new = [ids, *([decoded] if decoded else [])]
    kept = df.select(text, *[df[c] for c in df.columns if c not in (*new, text)])
    schema = schema_with(kept, **{ids: "binary"}, **({decoded: "string"} if decoded else {}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(definition.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                codes, texts = enc.encode(batch.column(0).to_pylist())
                extra = [pa.array(codes, pa.binary())] + ([pa.array(texts, pa.string())] if decoded else [])
                yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=schema.names)

    return kept.mapInArrow(encode, schema)
