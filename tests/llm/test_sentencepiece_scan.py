import os
import random

import numpy as np
import pytest

from adlens.llm import sentencepiece_scan as scan
from tests.llm.made_up import documents, odd_texts, words


@pytest.fixture(scope="module")
def vocabulary():
    return scan.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], scan.MODEL))


def _score(v, ids):
    by_id = {k: v.scores[t] for t, k in v.ids.items()}
    # Byte pieces of one character share the score of an unknown character.
    total, k = 0, 0
    while k < len(ids):
        if ids[k] in by_id:
            total, k = total + by_id[ids[k]], k + 1
        else:
            first = v.spelled[ids[k]][0]
            total, k = total + v.byte_score, k + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
    return total


def _best_score(v, text):
    best = [0] + [None] * len(text)
    for end in range(1, len(text) + 1):
        ways = [best[at] + v.scores[text[at:end]] for at in range(max(0, end - v.longest), end) if text[at:end] in v.scores]
        best[end] = max(ways or [best[end - 1] + v.byte_score])
    return best[-1]


def test_chunks_of_any_size_give_back_the_text_at_the_best_score(spark, vocabulary):
    draw = random.Random(1)
    texts = [t if t is None or len(t) < 5000 else t[:5000] for t in odd_texts()]
    texts += [" " * 90, "".join(draw.choice("ab \n漢é") for _ in range(400))]
    for chunk in (20, 333, 1 << 16):
        rows = scan.encoded(documents(spark, texts), vocabulary, ["doc_id"], chunk_chars=chunk)
        back = rows.select("doc_id", "ids", "exact", scan.decoder(spark, vocabulary)("ids").alias("back")).collect()
        assert {r.doc_id: r.back for r in back} == dict(enumerate(texts))
        assert {r.exact for r in back} == {True, None}
        for r in back:
            if texts[r.doc_id]:
                assert _score(vocabulary, r.ids) == _best_score(vocabulary, " " + texts[r.doc_id]), (chunk, r.doc_id)


def test_pieces_match_the_library_when_it_uses_the_same_scores(vocabulary, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    import sentencepiece

    model = model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], scan.MODEL), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        text = piece.piece.replace("▁", " ")
        if text in vocabulary.scores and piece.type == model_pb2.ModelProto.SentencePiece.NORMAL:
            piece.score = vocabulary.scores[text] / scan.UNIT
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    encoder = scan.Encoder(vocabulary)
    text = " ".join(words(5, 400))
    assert np.frombuffer(encoder.chunk(" " + text, len(text) + 1, 0, 0), np.int32).tolist() == library.encode(text)


def test_empty_table(spark, vocabulary):
    assert scan.encoded(documents(spark, []), vocabulary, ["doc_id"]).count() == 0
