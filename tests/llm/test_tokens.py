"""Encoding, packing and token files against encoding each whole text."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventlens.llm import packing, token_files
from eventlens.llm.texts import in_small_batches
from eventlens.llm.tokens import Encoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
_PARTS = ["a", "b's", "don't", " ", "  ", "\n", "\n\n", "\t", ".", ",", "Ünï", "ß", "²", "23", "İ", "\xa0", "\x1c", "😀", "<|endoftext|>", "'", "中文", " the", "!!", "\r\n"]


def _whole(name: str, text: str | None) -> bytes:
    t = Tokenizer.from_file(tokenizer_file(name))
    t.encode_special_tokens = True
    return np.array([*t.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name):
    r = random.Random(4)
    encoder, t = Encoder(tokenizer_file(name), 1), Tokenizer.from_file(tokenizer_file(name))
    t.encode_special_tokens = True
    for _ in range(4000):
        text = "".join(r.choice(_PARTS) for _ in range(r.randint(0, 12)))
        ids = [*t.encode(text, add_special_tokens=False).ids, 1]
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text


def test_long_texts_come_in_small_batches(spark):
    docs = spark.range(40, numPartitions=1).selectExpr("id AS doc_id", "repeat('word ', 200000) AS text")
    sizes = in_small_batches(docs).mapInArrow(lambda found: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in found), "size long")
    assert max(r["size"] for r in sizes.collect()) < 8 << 20


def test_layout_is_gapless_and_full():
    r = random.Random(1)
    lengths = [r.randint(1, 300) for _ in range(400)] + [5000, 2048, 1]
    pieces = packing.lay_out(lengths)
    for doc, n in enumerate(lengths):
        own = sorted((start, length) for d, start, length, _, _ in pieces if d == doc)
        assert [s for s, _ in own] == [sum(k for _, k in own[:i]) for i in range(len(own))] and sum(k for _, k in own) == n
    used, costs = {}, {}
    for _, _, length, sequence, offset in sorted(pieces, key=lambda p: p[3:]):
        assert offset == used.get(sequence, 0)
        used[sequence] = offset + length
        costs[sequence] = costs.get(sequence, 0) + packing.cost(length)
    assert len(used) == -(-sum(lengths) // 2048) and max(used.values()) <= 2048
    mixed = [c for s, c in costs.items() if s > 2]
    assert max(mixed) < 1.1 * np.mean(mixed)


def test_packed_pieces_give_back_the_documents(docs, rows):
    found = packing.pack(docs, tokenizer_file(FILES[0])).toPandas().sort_values("start")
    for doc_id, text in {(r[0], r[1]) for r in rows[:90] if r[0] not in (None, 3)}:
        assert b"".join(found[found.doc_id == doc_id].ids) == _whole(FILES[0], text)
    assert len(found[found.doc_id.isna()]) >= 2


def test_token_files_round_trip(spark, docs, rows, none, scratch):
    token_files.write_token_files(docs, os.path.join(scratch, "t"), tokenizer_file(FILES[1]))
    read = token_files.read_token_files(spark, os.path.join(scratch, "t"))
    found = token_files.token_checksums(read).orderBy("start").collect()
    want = sorted(((r[0] is not None, r[0] or 0), _whole(FILES[1], r[1])) for r in rows)
    assert [r.doc_id for r in found][2:] == [k[1] for k, _ in want][2:]
    start = 0
    for r in found:
        assert r.start == start
        start += r.n_tokens
    assert sorted((r.n_tokens, r.ids_crc32) for r in found) == sorted((len(i) // 4, zlib.crc32(i)) for _, i in want)
    token_files.write_token_files(none, os.path.join(scratch, "e"), tokenizer_file(FILES[1]))
    assert packing.pack(none, tokenizer_file(FILES[0])).count() == 0
