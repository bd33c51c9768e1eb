"""Ids and decoded texts against the library whose model files they read."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from matchday.llm.piece_table import decode_pieces, document_pieces, encode_pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def texts():
    """Made-up texts of blanks, marks, rare characters and strings that look like special pieces."""
    rng = random.Random(11)
    signs = [*"abcdeE'stré  \n\t\r!?#012\u0085\x00漢字ßéñ😀▁", "the", " ing", "<s>", "</s>", "<unk>", "<0x41>", "    "]
    made = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(400)]
    return made + ["", " ", "▁", "a" * 20000, "ab" * 9000, " " * 5000, "word " * 4000, "no-blank\n" * 3000]


def test_ids_and_texts_match_the_library(documents, path, library):
    given = texts()
    docs = documents(*enumerate(given), (10**6, None), (3, given[3]))
    rows = decode_pieces(encode_pieces(docs, path), path, text="decoded").collect()
    assert len(rows) == len(given) + 2
    for r in rows:
        want = library.encode(given[r.doc_id] if r.doc_id < 10**6 else "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want, repr(r.text)
        assert r.decoded == library.decode(want)


def test_any_ids_decode_as_in_the_library(spark, path, library):
    rng = random.Random(12)
    some = [[rng.choice([rng.randrange(32000), rng.randrange(300), 0, 1, 2, 259]) for _ in range(rng.randrange(12))] for _ in range(500)]
    rows = spark.createDataFrame([(i, np.array(ids, "<u4").tobytes()) for i, ids in enumerate(some)] + [(-1, None)], "n int, ids binary")
    for r in decode_pieces(rows, path).collect():
        assert r.text == (library.decode(some[r.n]) if r.n >= 0 else ""), some[r.n]


def test_other_columns_pass_through(documents, path):
    docs = documents((1, "a b")).withColumnRenamed("lang", "row").withColumnRenamed("source", "ids")
    out = encode_pieces(docs, path)
    assert sorted(out.columns) == sorted(docs.columns) and out.first().row == "en"
    assert encode_pieces(docs.limit(0), path).count() == 0
    assert encode_pieces(docs.select("text"), path, ids="text").columns == ["text"]


def test_unsupported_models_are_refused(documents, tmp_path, path):
    from sentencepiece import sentencepiece_model_pb2 as model_format

    with open(path, "rb") as file:
        model = model_format.ModelProto.FromString(file.read())
    model.pieces[300].piece = "a▁b"
    (changed := tmp_path / "changed.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="across words"):
        encode_pieces(documents((1, "a")), str(changed))


def test_stored_documents(spark, small_dir, library):
    import hashlib

    stored = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_pieces(spark, small_dir).collect()
    assert len(rows) == len(stored)
    for r in rows:
        ids = library.encode(stored[r.doc_id] or "", add_bos=True, add_eos=True)
        digests = hashlib.sha256(np.array(ids, "<u4").tobytes()), hashlib.sha256(library.decode(ids).encode())
        assert tuple(r) == (r.doc_id, len(ids), *(d.hexdigest() for d in digests))
