"""The queries over a tables folder: their columns and digests against direct computations."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from panelkit.llm import queries
from tokenizers import Tokenizer

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()}


def columns(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_near_copies(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        w = words(text.translate(LOWER))
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    moved = True
    while moved:
        low = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        moved, group = low != group, low
    got = queries.near_copies(spark, folder)
    assert columns(got) == "doc_id bigint, fingerprint string, component_id bigint"
    assert {tuple(r) for r in got.collect()} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_repeated_passages(spark, folder, texts):
    seen, want = set(), set()
    for i in sorted(texts):
        w = words(texts[i])
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone[k : k + 20] = True
            seen.add(window)
        want.add((i, len(w), int(gone.sum()), sha256(" ".join(x for x, out in zip(w, gone) if not out).encode())))
    got = queries.repeated_passages(spark, folder)
    assert columns(got) == "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    assert {tuple(r) for r in got.collect()} == want


def test_token_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    want = set()
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want.add((i, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(tokenizer.decode(ids, skip_special_tokens=False).encode())))
    got = queries.token_ids(spark, folder)
    assert columns(got) == "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert {tuple(r) for r in got.collect()} == want


def test_document_shards(spark, folder, texts):
    got = queries.document_shards(spark, folder)
    assert columns(got) == "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    rows = got.collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {(i, len(t.encode()) + 8, crc32(t.encode())) for i, t in texts.items()}
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in counts.items() for k in range(n)}


@pytest.mark.parametrize(
    "query,want",
    [
        ("benchmark_matches", "item_id bigint, rank int, doc_id bigint, score bigint"),
        ("whitened_vectors", "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"),
        ("document_likelihoods", "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"),
        ("exact_neighbours", "query_id bigint, rank int, vec_id bigint, score bigint"),
        ("vector_neighbours", "query_id bigint, rank int, vec_id bigint, score double"),
    ],
)
def test_columns(spark, folder, query, want):
    assert columns(getattr(queries, query)(spark, folder)) == want
