"""Byte-pair encoding of whole texts, and decoding.

A word starts as a doubly linked list of single symbols. A priority queue holds the
merges that neighbours allow, by rank and then by place. The best one is applied
until the queue is empty; entries whose symbols have changed since are stale and
skipped. Decoding puts the vocabulary's strings of the ids together.

How texts are normalised and cut into words is read from the tokenizer file. No
word spans white space (this is checked when the file is loaded), so the ids of a
part between white space that was seen before are looked up.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtally.sources.tables import read_table

# Unicode's white space.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PARTS = re.compile(f"[^{SPACES}]+")
# Stands where a symbol was merged into its neighbour.
GONE = -1
# Parts of this many characters together are remembered, and as many older ones.
REMEMBERED = 2_000_000


class Codec:
    """Encodes and decodes texts by the rules of a tokenizer file, given as its JSON text."""

    def __init__(self, rules: str):
        whole, model = json.loads(rules), json.loads(rules)["model"]
        special = {token["content"]: token for token in whole["added_tokens"]}
        if (model["type"] != "BPE" or whole["decoder"] or any(model.get(k) for k in ("continuing_subword_prefix", "dropout", "unk_token", "byte_fallback", "ignore_merges"))
                or any(t[k] for t in special.values() for k in ("normalized", "single_word", "lstrip", "rstrip"))):
            raise ValueError("the tokenizer file uses rules that are not supported")
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        ids = [(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in pairs]
        self.ranks = {a << 32 | b: rank for rank, (a, b, _) in enumerate(ids)}
        self.made = [made for _, _, made in ids]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special = {content: token["id"] for content, token in special.items()}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.strings = {i: s for s, i in (self.vocabulary | self.special).items()}
        self.rules = Tokenizer.from_str(rules)
        if self.words_of(["a", "b"]) != [["a"], ["b"]]:
            raise ValueError("the tokenizer's words hold white space")
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.held = 0

    def words_of(self, parts: list[str]) -> list[list[str]]:
        """The normalised words of each part."""
        text = " ".join(parts)
        if self.rules.normalizer:
            text = self.rules.normalizer.normalize_str(text)
        ends = list(accumulate(len(part) + 1 for part in text.split(" ")))
        out: list[list[str]] = [[] for _ in parts]
        at = 0
        for word, (start, _) in self.rules.pre_tokenizer.pre_tokenize_str(text):
            while start >= ends[at]:
                at += 1
            out[at].append(word)
        return out

    def merged(self, word: str) -> list[int]:
        """The ids of one word."""
        names, vocabulary, ranks = [*word[:-1], word[-1] + self.word_end], self.vocabulary, self.ranks
        symbols = [vocabulary[s] for s in names if s in vocabulary]
        n = len(symbols)
        before, after = list(range(-1, n)), list(range(1, n + 2))
        # An entry is a merge's rank and its left symbol's place in one number.
        queue = [ranks[pair] << 32 | i for i in range(n - 1) if (pair := symbols[i] << 32 | symbols[i + 1]) in ranks]
        heapify(queue)
        while queue:
            best = heappop(queue)
            rank, left = best >> 32, best & 0xFFFFFFFF
            right = after[left]
            if symbols[left] < 0 or right >= n or ranks.get(symbols[left] << 32 | symbols[right]) != rank:
                continue  # stale
            symbols[left], symbols[right] = self.made[rank], GONE
            following, earlier = after[right], before[left]
            after[left], before[following] = following, left
            if following < n and (pair := symbols[left] << 32 | symbols[following]) in ranks:
                heappush(queue, ranks[pair] << 32 | left)
            if earlier >= 0 and (pair := symbols[earlier] << 32 | symbols[left]) in ranks:
                heappush(queue, ranks[pair] << 32 | earlier)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        out, start, text = [], 0, text or ""
        for match in self.special_pattern.finditer(text):
            out += [*self.encode_plain(text[start:match.start()]), self.packed([self.special[match[0]]])]
            start = match.end()
        return b"".join([*out, *self.encode_plain(text[start:])])

    def encode_plain(self, text: str) -> list[bytes]:
        parts = PARTS.findall(text)
        if self.held > REMEMBERED:
            # What is still in use comes back from the older half.
            self.older, self.older_words, self.known, self.known_words, self.held = self.known, self.known_words, {}, {}, 0
        known, known_words = self.known, self.known_words
        new = [part for part in dict.fromkeys(parts) if part not in known]
        unseen = [part for part in new if part not in self.older]
        for part, words in zip(unseen, self.words_of(unseen)):
            for word in words:
                if word not in known_words:
                    known_words[word] = self.older_words.get(word) or self.packed(self.merged(word))
            known[part] = b"".join([known_words[word] for word in words])
        for part in new:
            if part not in known:
                known[part] = self.older[part]
            self.held += len(part)
        return [known[part] for part in parts]

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def decode(self, ids: bytes | None) -> str:
        """The vocabulary's strings of packed ids, with a space between them as the file names no decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def codec_of(rules: str) -> Codec:
    """One codec for all tasks of a worker, so that later tasks know the words of earlier ones."""
    return Codec(rules)


def shipped_rules(docs: DataFrame, tokenizer_file: str):
    """The tokenizer file, sent to the tasks. Its size is the tokenizer's, whatever the data."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def with_token_ids(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as little-endian
    unsigned 32-bit integers (null and empty texts: none). If ``decoded`` names a
    column, it gets the text that the ids stand for.

    Strings of special tokens in a text become these tokens. Rows and other
    columns pass unchanged; existing columns of these names are replaced.
    """
    rules = shipped_rules(docs, tokenizer_file)

    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(rules.value)
        for texts in batches:
            ids = [codec.encode(t) for t in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series([codec.decode(i) if decoded else None for i in ids], dtype=object)})

    made = docs.withColumn(name, encode(F.col(text)))
    return made.withColumns({name: F.col(name)["ids"]} | ({decoded: F.col(name)["decoded"]} if decoded else {}))


def with_decoded_text(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its packed token ids stand for (null and no ids: empty)."""
    rules = shipped_rules(encoded, tokenizer_file)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(rules.value)
        for packed in batches:
            yield pd.Series([codec.decode(p) for p in packed], dtype=object)

    return encoded.withColumn(name, decode(F.col(ids)))


def token_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: ``doc_id, n_tokens, ids_sha256,
    decoded_sha256``, by the word tokenizer in the folder that TOKENIZER_DIR names."""
    rules = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_ids(docs, rules, decoded="decoded").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
