"""Token counts of documents under a unigram tokenizer, without making the tokens.

A unigram tokenizer splits a text into the pieces of its vocabulary whose
scores add up to the most. Only the number of pieces is wanted here, so the
Viterbi table carries a best score and a piece count per position and no
back-pointers. An Aho-Corasick automaton over the vocabulary finds every piece
that ends at each position in one pass.

Tie rule: of equally good splits, the one whose last piece starts earliest
wins. A character that no single-character piece covers may be an unknown
piece, scored 10 below the lowest score; it counts as its UTF-8 bytes where the
vocabulary has byte pieces, and as one piece per run of unknown characters otherwise.

Texts are cut before each space that follows another character: no piece spans
such a place (this is checked when the vocabulary is scored), so the parts are
independent, and the count of a part seen before is looked up.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Parts up to this length are remembered, as many as REMEMBERED per task at a time.
REMEMBERED_LENGTH = 40
REMEMBERED = 400_000
# How often a piece that no text has is taken to occur.
UNSEEN = 0.1


def piece_scores(docs: DataFrame, model_file: str, text: str = "text") -> tuple[list[tuple[str, float]], bool]:
    """The pieces of a SentencePiece model file with unigram scores, and whether it has a piece for every byte.

    A piece's score is the log of its share among the tokens that the file's own tokenizer
    makes of all texts; what does not occur counts as UNSEEN times. The scores in the file
    are not used, as they are merge ranks where its tokenizer merges pairs. Tasks
    count the pieces; the driver gets one number for each.
    """
    import sentencepiece

    with open(model_file, "rb") as file:
        rules = file.read()
    shipped = docs.sparkSession.sparkContext.broadcast(rules)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=shipped.value)
        for frame in frames:
            found = Counter(i for ids in map(tokenizer.encode, frame["text"]) for i in ids)
            yield pd.DataFrame({"id": list(found), "n": list(found.values())}, dtype="int64")

    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    seen = {r["id"]: r["n"] for r in texts.mapInPandas(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()}

    model = sentencepiece.SentencePieceProcessor(model_proto=rules)
    ids = range(model.get_piece_size())
    total = sum(seen.values()) + 1
    pieces = [(model.id_to_piece(i), log(seen.get(i, UNSEEN) / total)) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces):
        raise ValueError(f"{model_file} has pieces that span words")
    return pieces, sum(model.is_byte(i) for i in ids) == 256


class PieceCounter:
    """Counts the pieces of whole texts."""

    def __init__(self, pieces: list[tuple[str, float]], has_bytes: bool):
        self.found = ahocorasick.Automaton()
        for piece, score in pieces:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.has_bytes = has_bytes
        self.known: dict[str, int] = {}

    def best_count(self, part: str) -> int:
        """Pieces in the best split of ``part``."""
        n = len(part)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.found.iter(part):
            ends[end].append(match)
        score = [0.0] * (n + 1)
        count = [0] * (n + 1)
        in_unknown = [False] * (n + 1)
        for end in range(n):
            best = None
            single = False
            for length, value in ends[end]:  # longest first
                start = end + 1 - length
                single = single or length == 1
                total = score[start] + value
                if best is None or total > best:
                    best, count[end + 1], in_unknown[end + 1] = total, count[start] + 1, False
            if not single and (best is None or score[end] + self.unknown > best):
                best = score[end] + self.unknown
                more = len(part[end].encode("utf-8", "replace")) if self.has_bytes else int(not in_unknown[end])
                count[end + 1], in_unknown[end + 1] = count[end] + more, True
            score[end + 1] = best
        return count[n]

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        for part in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE)):
            n = known.get(part)
            if n is None:
                n = self.best_count(part)
                if len(part) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[part] = n
            total += n
        return total


def with_token_counts(docs: DataFrame, pieces: tuple[list[tuple[str, float]], bool], text: str = "text",
                      name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text (null and empty texts: 0).

    ``pieces`` is a scored vocabulary (see ``piece_scores``); it is sent to the tasks. Rows and other columns pass unchanged; an
    existing column ``name`` is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(*vocabulary.value)
        for texts in batches:
            yield pd.Series([counter(t) for t in texts], dtype="int64")

    return docs.withColumn(name, count(F.col(text)))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document: ``doc_id, n_chars, n_tokens``, with the
    vocabulary in the folder that TOKENIZER_DIR names."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"), "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(docs, piece_scores(docs, model)).drop("text")
