"""Token ids against the tokenizers library: encoding, files and packing."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskledger.llm import bpe, packing, token_files
from riskledger.llm.chunks import read_tokenizer
from riskledger.session import fresh_folder
from tests.llm.made_up import documents, odd_texts, sentence

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def library_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_encoding_and_decoding_equal_the_library(spark):
    texts = odd_texts()
    want = library_ids(BYTES, texts)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTES))
    got = {r.doc_id: r for r in bpe.encode_texts(documents(spark, texts), read_tokenizer(BYTES)).collect()}
    for i, ids in enumerate(want):
        assert bytes(got[i].ids) == as_bytes(ids), texts[i]
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_words_with_shared_prefixes_equal_the_library():
    rng = random.Random(5)
    codec = bpe.TrieBpe(read_tokenizer(BYTES))
    words = ["".join(rng.choices("aeiounrstlé 0", k=rng.randint(1, 14))) for _ in range(3000)]
    assert codec.encode_pieces(words) == library_ids(BYTES, words)


def test_token_files_return_what_was_written(spark):
    texts = odd_texts()
    path = fresh_folder(spark, "token-files-test")
    token_files.write_token_files(documents(spark, texts, first=-3), path, read_tokenizer(BYTES), end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksum(token_files.read_token_files(spark, path)).collect()}
    start = 0
    for i, (row, ids) in enumerate(zip(rows, library_ids(BYTES, texts), strict=True)):
        ids = [*ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.tokens) == (i - 3, start, len(ids), ids)
        assert sums[row.doc_id] == crc32(as_bytes(ids))
        start += len(ids)


def test_reading_lengths_leaves_the_ids_on_disk(spark):
    path = fresh_folder(spark, "token-files-test")
    token_files.write_token_files(documents(spark, ["one", "two"]), path, read_tokenizer(BYTES), end_id=2)
    rows = token_files.read_token_files(spark, path).where("doc_id = 1").select("n_tokens")
    plan = rows._jdf.queryExecution().toString()
    assert "ReadSchema" not in plan or all("tokens:array" not in line for line in plan.splitlines() if "ReadSchema" in line)
    assert "EqualTo(doc_id,1)" in plan


def test_packing_keeps_every_id_once_and_without_gaps(spark):
    texts = [*odd_texts(), *(sentence(random.Random(i), 40 * (i % 9) + 1) for i in range(200))]
    pieces = packing.token_pieces(documents(spark, texts), read_tokenizer(WORDS), end_id=1, capacity=512)
    rows = packing.pack(pieces, 512, shares=2).collect()
    want = library_ids(WORDS, texts)
    found: dict[int, dict[int, bytes]] = {}
    places: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        assert r.start == 512 * r.piece and len(r.ids) == 4 * r.length
        found.setdefault(r.doc_id, {})[r.piece] = bytes(r.ids)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in enumerate(want):
        assert b"".join(found[i][k] for k in sorted(found[i])) == as_bytes([*ids, 1])
        assert all(len(found[i][k]) == 4 * 512 for k in sorted(found[i])[:-1])
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 512


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_takes_the_tightest_open_sequence(seed):
    rng = np.random.default_rng(seed)
    lengths, room = np.sort(rng.integers(1, 101, 400))[::-1], []
    bins, offsets = packing.best_fit(lengths, 100)
    for length, at, offset in zip(lengths, bins, offsets):
        fits = [r for r in room if r >= length]
        if at == len(room):
            assert not fits
            room.append(100)
        assert room[at] == (min(fits) if fits else 100) and offset == 100 - room[at]
        room[at] -= length


def test_empty_tables(spark):
    none = documents(spark, ["a"]).where("false")
    path = fresh_folder(spark, "token-files-test")
    token_files.write_token_files(none, path, read_tokenizer(BYTES), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert bpe.encode_texts(none, read_tokenizer(BYTES)).count() == 0
    assert packing.pack(packing.token_pieces(none, read_tokenizer(WORDS), 1, 64), 64, packing.shares_for(none)).count() == 0
