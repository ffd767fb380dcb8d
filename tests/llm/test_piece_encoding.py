"""SentencePiece ids against the library, on made-up texts."""

import os
import random

import pytest

from wxverify.llm.encoding import tokenizer_path
from wxverify.llm.piece_encoding import PieceEncoder, SharedPieces, decode_pieces, encode_pieces

TEXTS = ["", " ", "  two  spaces ", "aaaa aaa", "line\n\nbreak\ttab", "中文字 한글", "😀 émigré naïve", "<s> </s> <unk> ▁▁", "\x00",
         "x" * 50_000, "1234567890", "http://a.b/c?d=e&f", "ABCabc" * 300]


@pytest.fixture(scope="module")
def encoder():
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return PieceEncoder(file.read(), keep=2000)


def test_ids_equal_those_of_the_library(encoder):
    r = random.Random(2)
    signs = ["a", "e", "th", "in", "the", "ing", " ", "   ", "\n", "é", "ß", "中", "aaa", ".", "...", "1", "▁", "😀", "²", "²."]
    texts = TEXTS + ["".join(r.choices(signs, k=r.randrange(30))) for _ in range(5000)]
    for text in texts:
        assert encoder.encode(text).tolist() == encoder.library.encode(text, add_eos=True), repr(text[:80])


def test_words_without_a_cut_give_the_same_ids(encoder):
    """With a model whose pieces may span words, whole texts take the place of words."""
    encoder.splits = False
    try:
        for text in TEXTS:
            assert encoder.encode(text, end=False).tolist() == encoder.library.encode(text)
    finally:
        encoder.splits = True


def test_rows_keep_their_columns_and_texts_come_back(spark):
    pieces = SharedPieces(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(i, t, "x") for i, t in enumerate([None, *TEXTS, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r["doc_id"]: r for r in decode_pieces(encode_pieces(docs, pieces), pieces).collect()}
    assert found[0]["ids"] == [2] and found[0]["decoded"] == ""
    for i, text, _ in rows[1:]:
        if "▁" not in text and "\x00" not in text:
            assert found[i]["decoded"] == text
    assert encode_pieces(docs.limit(0), pieces).count() == 0
