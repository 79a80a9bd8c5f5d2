"""Byte-pair encoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.llm import bpe

# Made up for this test: odd white space, accents in two spellings, special tokens in the text, long and broken words.
TEXTS = [None, "", " \n\t", "Hello  World's DON'T stop, we'll see: 12345 times!!!", "naïve café und ÜBERGRÖSSE ΑΣ İstanbul",
         "日本語 のテスト", "a<|endoftext|>b <|EndOfText|> <|startoftext|><|endoftext|>", "one\x85two\xa0three\x1cfour​five　six\x00",
         "é ́x 'S ''s 's's", "a" * 30000, "x1y2" * 3000, "\U0001f600\U0001f468‍\U0001f469 ok", "the of and " * 4000]


@pytest.fixture(scope="module")
def rules():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_ids_and_decoded_texts_equal_the_library(spark, rules):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzäéß'0-. \n"
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("decoded", F.lit("another column"))
    library = Tokenizer.from_file(rules)
    got = bpe.with_decoded_text(bpe.with_token_ids(docs, rules, decoded="at_once"), rules).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == row["at_once"] == library.decode(ids, skip_special_tokens=False)


def test_words_of_older_texts_are_encoded_alike(rules, monkeypatch):
    texts = [t for t in TEXTS if t] * 3
    with open(rules, encoding="utf-8") as file:
        whole, forgetful = bpe.Codec(file.read()), bpe.Codec(open(rules, encoding="utf-8").read())
    want = [whole.encode(t) for t in texts]
    monkeypatch.setattr(bpe, "REMEMBERED", 20)
    assert [forgetful.encode(t) for t in texts] == want


def test_no_rows(spark, rules):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert bpe.with_decoded_text(bpe.with_token_ids(empty, rules), rules).count() == 0
