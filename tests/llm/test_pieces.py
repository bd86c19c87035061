import os
import random

import pytest
from accessweave.llm.pieces import PieceEncoder, decode_documents, encode_documents
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_texts():
    rng = random.Random(4)
    fixed = ["", " ", "  a", "a  b ", "a\n\nb\t c", "▁x ▁", "<s> </s> <unk> <0x41>", "漢字 😀 é", "\x00a", "é", "x" * 3000, "    " * 50, "\n"]
    return fixed + ["".join(rng.choices("ab ñÜ.\n ▁ the9漢", k=rng.randrange(1, 80))) for _ in range(300)]


def test_ids_and_text_equal_the_library(model):
    library, own = SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    for text in odd_texts():
        ids, starts, ends = own.encode(text)
        assert ids.tolist() == library.encode(text), repr(text)
        assert (own.decode(ids.tolist()) if len(ids) else "") == library.decode(ids.tolist()), repr(text)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(starts, ends)) == source


def test_character_map_equals_the_library(model):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc")
    with_rules = sentencepiece_model_pb2.ModelProto()
    with_rules.ParseFromString(rules.serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = with_rules.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    changed = proto.SerializeToString()
    library, own = SentencePieceProcessor(model_proto=changed), PieceEncoder(changed)
    for text in [*odd_texts(), "ｶﾞ ﬁne ①②  　x", "Å é ㍿"]:
        ids, starts, ends = own.encode(text)
        assert ids.tolist() == library.encode(text), repr(text)
        assert all(a <= b for a, b in zip(starts, ends))


def test_rows(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "Hello  there", "x")], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in decode_documents(encode_documents(docs, model), model).collect()}
    assert found[1].ids == [] and found[2].text == "" and found[None].text == "Hello  there"
    assert encode_documents(docs.limit(0), model).count() == 0
