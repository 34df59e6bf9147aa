"""Token ids against the tokenizer libraries run on whole texts, and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm import bpe, packing, pieces, vbyte

PARTS = ["'re", "'", "r", " ", "  ", "\n", " \n", "\t", "word", "été", "12", "!!", "中文", " ", "<|endoftext|>", "\U0001f600"]


def made_up(n: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 80))) for _ in range(n)]


def test_tree_encoding_equals_whole_encoding(spark):
    ranks = bpe.read_ranks(spark, bpe.default_ranks_path())
    encoder = bpe.encoding(ranks)
    for text in made_up(400):
        whole = encoder.encode_ordinary(text)
        for leaf in (1, 5, 40):
            assert bpe.encode_text(encoder.encode_ordinary, text, leaf) == whole
        assert bpe.decode_ids(encoder.decode_bytes, whole, 3) == text.encode()


def test_encoded_columns_round_trip(spark):
    ranks = bpe.read_ranks(spark, bpe.default_ranks_path())
    texts = [None, "", "x" * 30_000, " " * 5_000, *made_up(50), "a b " * 20_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    coded = rows.select("text", bpe.bpe_encode(F.col("text"), ranks).alias("ids"))
    for row in coded.select("text", "ids", bpe.bpe_decode(F.col("ids"), ranks).alias("back")).collect():
        assert bytes(row["back"]).decode() == (row["text"] or "")
        assert np.frombuffer(row["ids"], "<u4").tolist() == bpe.encoding(ranks).encode_ordinary(row["text"] or "")


def test_pack_and_unpack_every_length():
    rng = np.random.default_rng(0)
    for n in (0, 1, 3, 4, 5, 1000):
        ranks = (rng.integers(0, 2**32, n, np.uint64) >> rng.integers(0, 32, n).astype(np.uint64)).astype(np.uint32)
        control, data = vbyte.pack(ranks)
        assert len(control) == -(-n // 4)
        assert vbyte.unpack(control, data, n).tolist() == ranks.tolist()


def test_token_files_hold_the_library_ids(spark, tmp_path):
    path = vbyte.default_tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [None, "", *made_up(200, 3), "one two  three", " lead", "trail "]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    rows = spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string").repartition(5)
    vbyte.write_token_files(rows, pieces.read_tokenizer(spark, path), f"{tmp_path}/files")
    start = 0
    for i, row in enumerate(vbyte.read_token_files(spark, f"{tmp_path}/files").orderBy("doc_id").collect()):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, vbyte.END_ID]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (i, start, len(ids))
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([], "doc_id long, text string")
    vbyte.write_token_files(rows, pieces.read_tokenizer(spark, vbyte.default_tokenizer_path()), f"{tmp_path}/files")
    assert vbyte.read_token_files(spark, f"{tmp_path}/files").count() == 0


def test_tokenizer_folder_is_named():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


MORE_PARTS = [*PARTS, "_", "N'T", "'ll", "\x1c", "\x85", "\xa0", "İ", "Σ", "é", "½", "²", "\u200b", "\x00", "ß", "Word", "“so”"]


@pytest.mark.parametrize("path", [packing.default_tokenizer_path, vbyte.default_tokenizer_path])
def test_pieces_have_the_library_ids(monkeypatch, path):
    rng = random.Random(1)
    texts = ["".join(rng.choice(MORE_PARTS) for _ in range(rng.randint(0, 20))) for _ in range(20_000)]
    tokenizer = Tokenizer.from_file(path())
    tokenizer.encode_special_tokens = True
    # A small memory, so that pieces are forgotten and learned again.
    monkeypatch.setattr(pieces, "REMEMBERED", 500)
    with open(path(), encoding="utf-8") as file:
        encoder = pieces.encoder(file.read())
    got = [ids for at in range(0, len(texts), 100) for ids in encoder.encode(texts[at : at + 100])]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in got] == expected
