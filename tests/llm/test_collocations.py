"""Phrases that hold together, against plain counting."""

import random
import re
from collections import Counter, defaultdict

from airtally.llm import collocations


def expected(rows, fewest=10, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= fewest}
        found = []
        for phrase, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(phrase) and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))]
            if all(100 * b < 50 * a for b in longer):
                score, _, l, r = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(2)
    words = "The of and Über mañana x1 copper river stone lamp\x1c glass\x00 wind".split(" ")
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", ",", ".", "\n", "\t", "\r\n", "  "]) for _ in range(n))
    passage = text(60)
    rows = [(rng.choice(["", text(5)]) + " " + passage + " " + text(rng.randrange(80)), rng.choice(["en", "de", None, "und"])) for _ in range(150)]
    rows += [(None, "en"), ("", None), (" ., \n", "fr"), ("one", "fr"), ("same same same " * 500, "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "'x' as phrase")
    want = expected(rows)
    assert len(want) > 100
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == want
    # Neither the places of the cuts nor the size of the sieve changes a result.
    assert sorted(map(tuple, collocations.collocations(docs, top=20, chunk_words=2, sieve_bits=6).collect())) == expected(rows, top=20)
    assert collocations.collocations(docs.limit(0)).count() == 0
