"""Ids against the model's own library; encoding as an exact round trip."""

import os

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from callgrid.llm import subwords
from callgrid.llm.subwords import Encoder, Vocabulary, decode, encode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
VOCABULARY = Vocabulary(MODEL)
TEXTS = ["hello thebleor internation étion x1,y", "  if x:\n\t\treturn  y ", "мама мыла раму", "漢字仮名交じり文" * 40, "a" * 500, "https://a.example/b?c=d%20e&" * 9,
         "internationalorganization" * 9, "\U0001f600é\x00ß", "</s><unk> <0x41>", *("a" + " " * n + "end" for n in range(40)), *(" " * n for n in range(40))]


def ids(texts):
    return [np.frombuffer(found, np.int32).tolist() for found in Encoder(VOCABULARY)(texts)]


def test_ids_equal_the_library():
    assert ids(TEXTS) == LIBRARY.encode(TEXTS)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeinorst  .,'1éжあ\n"), max_size=90))
def test_ids_of_any_text_equal_the_library(text):
    assert ids([text]) == [LIBRARY.encode(text)]


def test_words_encoded_alone_or_together_have_the_same_ids(monkeypatch):
    together = ids(TEXTS)
    monkeypatch.setattr(subwords, "WORD", 0)
    monkeypatch.setattr(subwords, "CACHED", 0)
    assert ids(TEXTS) == together


def test_round_trip_of_odd_texts(spark):
    texts = ["", " ", "  two  spaces ", "a\n\tb", "▁ ▁▁x", "y" * 63 + "▁" * 66, "漢字\U0001f600é", "\x00end", "x" * 50_000, "long text " * 20_000, "</s><unk> <0x41>", None, "same", "same"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    back = decode(encode(docs, MODEL), MODEL)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert decode(encode(docs.limit(0), MODEL), MODEL).count() == 0
