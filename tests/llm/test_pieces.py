"""Token ids against those of the SentencePiece library, on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from marquee.llm.pieces import MODEL, PieceEncoder, decode_tokens, encode_texts

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return PieceEncoder(file.read())


def test_ids_equal_the_library(encoder):
    texts = ["", " ", "  a", "\n", "\n\n a", "a\x00b", "<s>", "<0x0A>", "▁a", "Ａ①", "é é", "a\tb ", "𝒳", " " * 40 + "x" + " " * 17, "a" * 5000, "=-" * 400]
    pick = random.Random(1)
    pieces, letters = list(encoder.ids), "etaoin shrdlu.,\n-=_*#éü0123456789ABC"
    texts += ["".join(pick.choices(pieces, k=pick.randint(1, 12))).replace("▁", " ") for _ in range(3000)]
    texts += ["".join(pick.choices(letters, k=pick.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == [1, *encoder.processor.encode(text), 2], text


def test_round_trip(spark):
    texts = ["Some text.\n  More", None, "", "é " * 100_000, "Some text.\n  More"]
    docs = spark.createDataFrame([(None if i == 1 else i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    out = decode_tokens(encode_texts(docs))
    assert out.columns == ["doc_id", "text", "tokens", "decoded"]
    rows = out.collect()
    assert [r.text for r in rows] == texts and [r.decoded for r in rows] == [t or "" for t in texts]
    assert bytes(rows[1].tokens) == np.array([1, 2], "<u4").tobytes()
    assert encode_texts(docs.limit(0)).count() == 0
