"""Counts against the tokenizer itself."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callgrid.llm.token_counts import SymbolMerger, TokenCounter, document_token_counts, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE, COUNTER = Tokenizer.from_file(PATH), TokenCounter(PATH)


def tokens(text):
    return len(WHOLE.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"aAhC's1,.\n\t\x1c\x1f\x85 　́éßİςΣ漢한<|>😀½", "<|endoftext|>", "haha"]), max_size=12), max_size=4))
def test_counts_equal_the_tokenizer(texts):
    texts = ["".join(x) for x in texts]
    assert COUNTER(texts).tolist() == [tokens(x) for x in texts]


def test_long_words():
    word = "".join(np.random.default_rng(0).choice(list("abcdefgh"), 50_000))
    assert COUNTER([word, "a" * 9999]).tolist() == [tokens(word), tokens("a" * 9999)]


def test_overlapping_pairs_join_every_second_one():
    merger = SymbolMerger([(0, 0, 1), (1, 1, 2)])  # aa, then aaaa
    symbols = np.zeros(4 + 3 + 7, int)
    assert merger.surviving(symbols, np.array([4, 0, 3, 7])).tolist() == [1, 0, 2, 3]


def test_merges_out_of_order_are_refused():
    with pytest.raises(ValueError):
        SymbolMerger([(2, 0, 3), (0, 1, 2)])


def test_odd_documents(spark):
    rows = [(1, "One two"), (2, None), (3, ""), (4, "é " * 3000), (4, "again"), (None, "<|endoftext|>")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_counts(docs, PATH).collect()), key=str)
    want = [(i, len((t or "").encode()), tokens(t), tokens(t) > 2048) for i, t in rows]
    assert got == sorted(want, key=str)
    assert token_counts(docs.limit(0), PATH).count() == 0


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r.doc_id: r.n_tokens for r in document_token_counts(spark, sf001).collect()} == {i: tokens(t) for i, t in texts.items()}
