"""Tokens against the tokenizer itself; packing as an exact round trip."""

import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callgrid.llm.packing import _Encoder, expected_pieces, pack, packed_documents, piece_lengths, sequences, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WHOLE, ENCODER = Tokenizer.from_file(PATH), _Encoder(PATH)


def ids(text):
    return WHOLE.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab C's1,.\n\t  　é漢​<|>"), max_size=40))
def test_stretches_encode_like_whole_texts(text):
    assert ENCODER([text])[0] == np.array(ids(text), "<u4").tobytes()


def test_lengths_fill_their_classes():
    for tokens in range(1, 5000, 7):
        lengths = piece_lengths(tokens)
        assert sum(lengths) == tokens and all(0 < n <= 1024 for n in lengths)
        assert sum(n < 64 for n in lengths) <= 1


def test_round_trip_of_odd_documents(spark):
    rows = [(1, "one two  three"), (2, None), (3, ""), (4, "word " * 9000), (4, "again"), (5, "same"), (5, "same"), (None, "no id")]
    rows += [(100 + i, "tail " * i) for i in range(300)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, offset int")
    packed = pack(token_pieces(docs, PATH), expected_pieces(docs))
    laid, documents = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        laid[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
    for parts in laid.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    got = sorted(b"".join(x for _, x in sorted(parts)) for key, parts in documents.items() if key != (5, 2))
    assert got == sorted(np.array(ids(t or "") + [0], "<u4").tobytes() for i, t in rows if i != 5)
    assert len(documents[5, 2]) in (2, 4)
    whole = {r.sequence_id: (r.tokens, len(r.ids) // 4) for r in sequences(packed, pad=9).collect()}
    assert whole == {k: (n := sum(x for _, x in v), n if n & (n - 1) == 0 else 1024) for k, v in laid.items()}
    assert pack(token_pieces(docs.limit(0), PATH), 0).count() == 0


def test_long_documents_get_more_buckets(spark):
    docs = spark.createDataFrame([(1, "x" * 10_240_000), (2, None), (3, "é" * 512)], "doc_id long, text string")
    assert expected_pieces(docs) == 10_000 + 1 + 3 * 4 and expected_pieces(docs.limit(0)) == 0


def test_little_padding_on_documents(spark, sf001):
    rows = packed_documents(spark, sf001).toPandas()
    used = rows.groupby("sequence_id").length.sum()
    assert used.max() <= 1024 and used.sum() / (1024 * len(used)) > 0.99
    texts = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("doc_id < 40").collect()
    for doc in texts:
        whole = ids(doc.text) + [0]
        for r in rows[rows.doc_id == doc.doc_id].itertuples():
            assert zlib.crc32(np.array(whole[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
