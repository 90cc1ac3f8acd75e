"""Corpus jobs over whole tables: their columns, what they learn from, and all stages one after another."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderloom.llm import queries as llm
from orderloom.sources.tables import read_table
from tests.conftest import SMALL


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up documents; the first two share a passage of 300 bytes."""
    shared = "".join(chr(97 + i * i % 23) + " " * (i % 7 == 0) for i in range(300))[:300]
    return {1: "start " + shared, 2: shared + " end", 3: None, 4: "", 5: "Ünï çode 12"}


def test_what_is_held_out_teaches_nothing(spark, tmp_path):
    docs, labels = (read_table(spark, SMALL, name) for name in ("documents", "labels"))
    third, fifth = (F.crc32(F.col("doc_id").cast("string")) % n for n in (3, 5))
    docs.withColumn("lang", F.when(third == 1, "made-up").otherwise(F.col("lang"))).write.parquet(f"{tmp_path}/documents.parquet")
    turned = F.when(fifth == 0, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels.withColumn("quality", turned.cast(labels.schema["quality"].dataType)).write.parquet(f"{tmp_path}/labels.parquet")
    for job, part, columns in ((llm.document_languages, third == 1, ["doc_id", "held_out", "lang_pred", "score"]),
                               (llm.document_quality, fifth == 0, ["doc_id", "held_out", "score", "predicted"])):
        before, after = (job(spark, root).toPandas().sort_values("doc_id", ignore_index=True) for root in (SMALL, str(tmp_path)))
        assert list(before) == columns and len(before) == docs.count()
        assert set(before.doc_id[before.held_out]) == {r[0] for r in docs.where(part).select("doc_id").collect()}
        assert np.allclose(before.score, after.score) and before.score.between(0, 1).all()
        assert before.drop(columns="score").equals(after.drop(columns="score"))


def test_digests_of_documents(spark, tables, texts):
    root = tables("documents", [dict(doc_id=i, text=text) for i, text in texts.items()])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    want = []
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), digest(np.array(ids, "<u4").tobytes()),
                     digest(tokenizer.decode(ids, skip_special_tokens=False).encode())))
    assert [tuple(r) for r in llm.document_tokens(spark, root).orderBy("doc_id").collect()] == want

    rest = {1: b"start ", 2: b" end", 3: b"", 4: b"", 5: texts[5].encode()}
    passages = llm.repeated_passages(spark, root).orderBy("doc_id").collect()
    assert [tuple(r) for r in passages] == [
        (i, len((text or "").encode()), 300 * (i < 3), int(i < 3), digest(rest[i])) for i, text in texts.items()]

    shards = llm.document_shards(spark, root).orderBy("doc_id").collect()
    assert [(r.doc_id, r["size"], r.text_crc32, r.law) for r in shards] == [
        (i, len((text or "").encode()) + 1, zlib.crc32((text or "").encode()), "key") for i, text in texts.items()]
    assert all(0 <= r.shard < 16 and r.grown_shard in (r.shard, 16) for r in shards)


def test_all_stages(spark, tmp_path):
    kept = corpus_pipeline.run(spark, SMALL)
    rows = kept.select("doc_id", "text", "decoded_text").collect()
    docs = read_table(spark, SMALL, "documents")
    assert 0 < len(rows) == len({r.doc_id for r in rows}) < docs.count()
    assert all(r.text for r in rows)
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, SMALL, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    nothing = corpus_pipeline.run(spark, str(tmp_path))
    assert nothing.columns == kept.columns and nothing.count() == 0
    for job in (llm.page_texts, llm.document_tokens, llm.document_shards, llm.document_quality):
        if job is llm.page_texts:
            read_table(spark, SMALL, "pages").limit(0).write.parquet(f"{tmp_path}/pages.parquet")
        assert job(spark, str(tmp_path)).count() == 0
