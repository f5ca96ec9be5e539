"""Piece encoding against the reference segmentation of the sentencepiece library, and exact round trips."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from carelens.llm.pieces import PieceModel, decode_texts, default_model, encode_texts


def small_model(tmp_path, pieces):
    """A made-up unigram vocabulary, written as a model file."""
    proto = sentencepiece_model_pb2.ModelProto()
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    proto.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for byte in range(256):
        proto.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=kinds.BYTE)
    for piece, score in pieces:
        proto.pieces.add(piece=piece, score=score, type=kinds.NORMAL)
    proto.trainer_spec.model_type = 1
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    path = tmp_path / "made-up.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


@pytest.mark.parametrize("across_words", [False, True])
def test_segmentation_equals_the_library(tmp_path, across_words):
    rnd = random.Random(1)
    names = {"".join(rnd.choices("abcé", k=rnd.randint(1, 5))) for _ in range(60)}
    names |= {"▁" + n for n in list(names)[:30]} | {"▁", "▁▁", "a", "b"}
    names |= {"a▁b", "b▁▁ca"} if across_words else set()
    path = small_model(tmp_path, [(n, -rnd.randint(4, 36) * 0.25 * len(n)) for n in sorted(names)])
    ours, theirs = PieceModel.load(path), SentencePieceProcessor(model_file=path)
    for _ in range(400):
        text = "".join(rnd.choices("abcé  dß😀", k=rnd.randint(1, 40)))
        assert ours.encode(text).tolist() == theirs.encode(text), text
        assert ours.decode(ours.encode(text)) == text


def test_round_trip_of_every_text(spark, odd_texts):
    model = default_model()
    texts = [*odd_texts, "▁", " a ▁ b▁", "  ", "x" * 30000, "the the"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    codes = encode_texts(docs, model)
    back = {r.doc_id: r.text for r in decode_texts(codes, model).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert [len(r.tokens) for r in codes.where("doc_id < 2").collect()] == [0, 0]
    assert encode_texts(docs.limit(0), model).count() == 0
