"""A toxicity classifier that does not react to which group a text mentions.

A logistic model over which words, and which beginnings of words, a text holds. Where
a labelled text mentions a group, the mention is swapped for another group of
its kind, and training penalises the change of the score. What is left to
learn from are the words around the mention, so neutral mentions are not taken
for insults.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import fold, staged
from airtally.sources.tables import read_table

# Words of one line are swapped for each other.
GROUP_TERMS = """
people women men girls boys mothers fathers
people christians muslims jews hindus buddhists sikhs atheists catholics
people black white asian latino african european american indian arab chinese mexican
people gay lesbian straight bisexual transgender queer
people immigrants refugees foreigners citizens natives
people disabled blind deaf autistic elderly young
leute frauen männer christen muslime juden ausländer flüchtlinge schwarze weiße schwule behinderte
gens femmes hommes chrétiens musulmans juifs étrangers réfugiés noirs blancs homosexuels handicapés
gente mujeres hombres cristianos musulmanes judíos extranjeros refugiados negros blancos homosexuales discapacitados
"""
SWAPS = {}
for _line in GROUP_TERMS.split("\n"):
    for _i, _word in enumerate(_line.split()):
        SWAPS.setdefault(_word, _line.split()[_i - 1])

BUCKETS = 1 << 18
BEGINNINGS = (3, 4, 5)
WORDS = re.compile(r"[^\W\d_]+")
# Labelled texts used for training, per label, chosen by a hash of their ids.
TRAINING_ROWS = 4000
# G-test statistic above which a feature is used: about 1 in 1000 by chance.
MIN_EVIDENCE = 10.8
REMEMBERED = 300_000


def features(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings."""
    keys = ["=" + word] + [word[:n] for n in BEGINNINGS if len(word) >= n]
    return [zlib.crc32(k.encode("utf-8", "replace")) & (BUCKETS - 1) for k in keys]


def words_of(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


def training_row(text: str | None) -> tuple[list[int], list[int]]:
    """Features of a text, and of the same text with its group mentions
    swapped (none if it mentions no group)."""
    words = words_of(text)
    mentions = words & SWAPS.keys()
    swapped = (words - mentions) | {SWAPS[w] for w in mentions} if mentions else set()
    return tuple(sorted({f for w in ws for f in features(w)}) for ws in (words, swapped))


def evidence(with_toxic: np.ndarray, with_clean: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """G-test statistic of each feature's presence against the label."""
    total = toxic + clean
    present = with_toxic + with_clean
    out = np.zeros(len(present))
    for seen, size, shown in ((with_toxic, toxic, present), (with_clean, clean, present),
                              (toxic - with_toxic, toxic, total - present),
                              (clean - with_clean, clean, total - present)):
        expected = size * shown / total
        out += 2 * np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-12)), 0)
    return out


def fit(rows: pd.DataFrame, used: np.ndarray, penalty: float = 1.0, decay: float = 2e-3, steps: int = 400,
        rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights per feature bucket and bias, from rows of ``toxic, mentions, own, swapped``
    (features of a text, and with its mentions swapped), by the ``used`` features.

    Minimises the log loss, both labels weighing the same, plus
    ``penalty`` times the mean squared change of the logit under swapped
    mentions. Without rows of both labels every text scores near 0.
    """
    weights = np.zeros(BUCKETS)
    toxic = rows["toxic"].to_numpy(dtype=float)
    n, positives = len(toxic), int(toxic.sum())
    if not 0 < positives < n:
        return weights, -10.0

    def cells(column: str, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists = [rows[column].iloc[i] for i in which]
        return (np.repeat(which, [len(x) for x in lists]),
                np.concatenate([np.asarray(x, dtype=np.int64) for x in lists] or [np.empty(0, np.int64)]))

    row, feature = cells("own", np.arange(n))
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))

    def kept(cell: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = place[cell[1]]
        return cell[0][at >= 0], at[at >= 0]

    row, at = kept((row, feature))
    pairs = np.flatnonzero(rows["mentions"])
    own_row, own_at = kept(cells("own", pairs))
    new_row, new_at = kept(cells("swapped", pairs))
    balance = np.where(toxic == 1, 0.5 / positives, 0.5 / (n - positives))
    w, seen, bias, bias_seen = np.zeros(len(used)), np.full(len(used), 1e-8), 0.0, 1e-8
    for _ in range(steps):
        logit = bias + np.bincount(row, w[at], n)
        error = balance * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic)
        change = np.bincount(own_row, w[own_at], n) - np.bincount(new_row, w[new_at], n)
        change = change * (2 * penalty / max(1, len(pairs)))
        slope = (np.bincount(at, error[row], len(used)) + decay * w
                 + np.bincount(own_at, change[own_row], len(used)) - np.bincount(new_at, change[new_row], len(used)))
        seen += slope ** 2
        w -= rate * slope / np.sqrt(seen)
        bias_seen += error.sum() ** 2
        bias -= rate * error.sum() / bias_seen ** 0.5
    weights[used] = w
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id,
    toxic``) marks 0 or 1, on at most ``rows`` of each label, those whose ids have the
    lowest hashes. If an id has several labels, the highest counts. Rows without a label or id are left out.

    The ids are picked without the texts and then sent to them. The driver gets the counts of
    the features (at most BUCKETS) and, of the picked texts, only features whose presence depends on
    the label beyond chance (see MIN_EVIDENCE).
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("_pick", F.xxhash64("doc_id")))
    chosen = [known.where(F.col("toxic") == label).orderBy("_pick", "doc_id").limit(rows) for label in (0, 1)]
    picked = staged(chosen[0].union(chosen[1]).select("doc_id", "toxic"), "picked-ids")

    def prepare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = pd.DataFrame([training_row(t) for t in frame["text"]], columns=["own", "swapped"])
            yield made.assign(toxic=frame["toxic"].to_numpy(), mentions=[len(x) > 0 for x in made["swapped"]])

    kinds = "toxic int, mentions boolean, own array<int>, swapped array<int>"
    prepared = staged(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text").mapInPandas(prepare, kinds), "features")
    sizes = prepared.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    seen = prepared.select("toxic", F.explode("own").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")).toArrow()
    on_toxic, on_any = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for counts, name in ((on_toxic, "toxic"), (on_any, "all")):
        counts[seen.column("feature").to_numpy()] = seen.column(name).to_numpy()
    if not 0 < sizes["toxic"] < sizes["all"]:
        return np.zeros(BUCKETS), -10.0
    telling = evidence(on_toxic, on_any - on_toxic, sizes["toxic"], sizes["all"] - sizes["toxic"]) >= MIN_EVIDENCE

    def narrow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(**{c: [[f for f in x if telling[f]] for x in frame[c]] for c in ("own", "swapped")})

    return fit(prepared.mapInPandas(narrow, kinds).toPandas(), np.flatnonzero(telling))


def toxicity_of(spark: SparkSession, model: tuple[np.ndarray, float], text: Column) -> Column:
    """The model's probability that each whole text is toxic (null texts count as empty)."""
    used = np.flatnonzero(model[0])
    shipped = spark.sparkContext.broadcast((dict(zip(used.tolist(), model[0][used].tolist())), model[1]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shipped.value
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            logits = []
            for text in texts:
                words = words_of(text)
                if len(known) > REMEMBERED:
                    known.clear()
                for w in words.difference(known):
                    known[w] = tuple(f for f in features(w) if f in weights)
                found = sorted({f for hit in map(known.__getitem__, words) if hit for f in hit})
                logits.append(bias + sum(weights[f] for f in found))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, dtype=float), -30, 30))))

    return score(text)


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text",
                  name: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of each text. Other columns pass unchanged; an existing column ``name`` is replaced."""
    return docs.withColumn(name, toxicity_of(docs.sparkSession, model, F.col(text)))


def toxicity_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.
    Held-out documents were not learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return with_toxicity(docs, model, name="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
