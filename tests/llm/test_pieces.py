"""Piece encoding against the SentencePiece library."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece

from skymart.llm import jobs, pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_odd_texts_get_the_library_s_ids(library):
    rng = random.Random(3)
    texts = ["", " ", "   ", " a  b ", "a\nb", "\n", "\n\n x", "x \n", "<s> a </s>", "日本語テキスト  漢字", "a　b\xa0c\td", "\x01\x7f", "\U0001f600 ok",
             "aaaaaaaaaaaaaaaaa", "----------------------", "  日", "é" * 40, "includegraphics representation", *(" " * n + "x" for n in range(2, 40))]
    texts += ["".join(rng.choices("aeinorst ▁lhdTA.,0\n", k=rng.randrange(1, 60))) for _ in range(3000)]
    model = jobs.piece_model()
    found = [np.frombuffer(ids, "<u4").tolist() for ids in pieces.PieceEncoder(model).encode(texts)]
    assert found == [library.encode(t) for t in texts]
    assert [pieces.decode(model, np.array(ids, "<u4").tobytes()) for ids in found] == [t.replace("▁", " ") for t in texts]


def test_whole_table_gets_the_library_s_ids_and_comes_back(spark, library, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for row in jobs.encode_pieces(spark, odd_dir).collect():
        ids = np.array(library.encode(texts[row.doc_id]), "<u4")
        assert (row.n_ids, row.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
        assert row.text_crc32 == zlib.crc32(texts[row.doc_id].encode())


def test_very_long_runs_get_the_library_s_ids(library):
    """Made-up texts of one long run each, which take seconds only if the time grows in step with their length."""
    rng = random.Random(4)
    texts = [" " * 300_000 + "x", "7" * 300_000, "a-" * 150_000, "".join(rng.choices("aeinorstlhd", k=300_000))]
    found = pieces.PieceEncoder(jobs.piece_model()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t) for t in texts]
