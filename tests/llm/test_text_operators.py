"""The text operators against plain definitions, on small rows made up for these tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from airtally.llm import (backoff_lm, contamination, fingerprints, line_chunks, main_text, mixing,
                          near_duplicates, sharding, token_counts, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def texts():
    """Invented texts: random words, exact and near copies, empty, null, long and odd ones."""
    rng = random.Random(3)
    make = lambda n: " ".join(rng.choice("the of and Über mañana x1 copper river stone lamp under glass wind paper orange".split()) + rng.choice(["", "s", "ing", "ly"]) for _ in range(n))
    base = [make(n) for n in (3, 4, 5, 12, 40, 80, 120, 200, 400, 3000)]
    near = []
    for i in range(12):
        changed = base[7].split()
        changed[i * 15] = f"changed{i}"
        near.append(" ".join(changed))
    return base + near + [base[5]] * 6 + [None, "", " \n\t ", "one", "One", "日本語 のテスト", "a" * 5000, make(60) + "\n" + make(60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", [None, "a", "b", "c"][i % 4], 0) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_equal_the_tokenizer(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    model = os.path.join(folder, "piece_bpe_32k.model")
    scored = token_counts.piece_scores(docs, model)
    pieces, _ = scored
    low = min(s for _, s in pieces)
    vocabulary = [("<unk>", 0.0), *pieces, *((f"<0x{i:02X}>", low) for i in range(256))]
    whole = tokenizers.Tokenizer(tokenizers.models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    for row in token_counts.with_token_counts(docs, scored).collect():
        want = len(whole.encode("▁" + row["text"].replace(" ", "▁")).ids) if row["text"] else 0
        assert row["n_tokens"] == want
    assert token_counts.with_token_counts(empty, token_counts.piece_scores(empty, model)).count() == 0


def test_token_totals_are_near_those_of_the_file(spark, sf0001, odd):
    """Scores learned on one folder's texts, totals compared on another's."""
    sentencepiece = pytest.importorskip("sentencepiece")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    model = os.path.join(folder, "piece_bpe_32k.model")
    read = lambda path: spark.read.parquet(f"{path}/documents.parquet")
    counted = token_counts.with_token_counts(read(sf0001), token_counts.piece_scores(read(odd), model)).select("text", "n_tokens").collect()
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    assert sum(r["n_tokens"] for r in counted) == pytest.approx(sum(len(own.encode(r["text"] or "")) for r in counted), rel=0.02)


def test_fingerprints_follow_the_text(docs, empty):
    got = by_id(fingerprints.compare_with_edits(docs))
    rows = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    assert len(got) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        after, n = rows[(i + 1) % len(rows)][1], len(text)
        edited = text[:n - n // 4] + after[:n // 4]
        row = got[doc_id]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == fingerprints.as_text(fingerprints.chunk_set(text))
        assert (fingerprints.from_text(row["fingerprint"]) == fingerprints.chunk_set(text)).all()
        assert 0 <= row["near_next"] <= 1 and (n < 1000 or len(set(text)) == 1 or 0.6 < row["near_edited"] < 0.9)
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_shifted_text_keeps_its_chunks():
    text = texts()[9]
    assert fingerprints.containment(fingerprints.chunk_set(text), fingerprints.chunk_set("Some words before. " + text))[0] > 0.98


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {}
    for r in docs.collect():
        w = words(r["text"])
        sets[r["doc_id"]] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    part = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[a] = min(part[a], part[b])
    got = by_id(near_duplicates.near_duplicates(docs))
    assert {d: (r["n_shingles"], r["component_id"], r["kept"]) for d, r in got.items()} == {
        d: (len(s), part[d], part[d] == d) for d, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_shared_rare_shingles_find_every_similar_pair(spark):
    """Copies with a few or many changed words, so that similarities lie on both sides of the limit."""
    rng = random.Random(8)
    rows = []
    for doc_id in range(120):
        text = [f"w{i}" for i in range(rng.choice([6, 60, 150, 160]))]
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = f"new{rng.randrange(50)}"
        rows.append((doc_id, " ".join(text)))
    sets = {d: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for d, t in rows}
    loose = lambda d: d % 3 > 0
    similar = {frozenset((a, b)) for a, b in product(sets, sets)
               if a % 10 != b % 10 and (loose(a) or loose(b)) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    members = spark.createDataFrame([(d, d % 10, loose(d)) for d in sets], "id bigint, part bigint, loose boolean")
    found = near_duplicates.sharing_rare_shingles(spark.createDataFrame(rows, "doc_id bigint, text string"), members).collect()
    assert len(similar) > 100
    assert similar <= {frozenset(pair) for pair in found}
    assert all(loose(a) and a % 10 != b % 10 for a, b in found)


@pytest.mark.parametrize("part_bytes", [10**8, 60])
def test_contamination_equals_brute_force(spark, docs, empty, part_bytes):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    all_texts = texts()
    items = [(1, " ".join(all_texts[6].split()[20:45])), (2, "One"), (3, None), (4, ""), (5, "words that no text holds at all"),
             (10, " ".join(all_texts[9].split()[100:112]).upper()), (None, "the of and")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for item, text in items:
        w = words(text, pattern)
        for i in range(max(1, len(w) - 9) if w and item is not None else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    got = by_id(contamination.contamination(docs, benchmark, part_bytes))
    for r in docs.collect():
        w, hit, held = words(r["text"], pattern), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    held |= owners
        row = got[r["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (len(w), len(hit), len(held), bool(hit))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert row["n_near_items"] >= row["n_items"]
    assert contamination.contamination(empty, benchmark).count() == 0
    assert contamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_language_model(docs, empty):
    got = by_id(backoff_lm.score(docs, docs))
    tokens = {r["doc_id"]: [*words(r["text"]), None] for r in docs.collect()}
    counts = Counter(w for t in tokens.values() for w in t)
    total = sum(counts.values())
    for doc_id, t in tokens.items():
        row = got[doc_id]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(t), len(t), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), rel_tol=1e-9)
    assert backoff_lm.score(docs, empty).where("n_known = 0 and score = 0").count() == len(tokens)


def plain_katz(learn, texts):
    """Log10 probabilities by the textbook definition, with plain dictionaries."""
    tokens = lambda text: [*words(text), None]
    single, pair = Counter(), Counter()
    for text in learn:
        t = tokens(text)
        single.update(t)
        pair.update(zip([None, *t], t, strict=False))

    def factors(counts):
        n = Counter(counts.values())
        common = 6 * n[6] / n[1] if n[1] else 1
        out = {}
        for r in range(1, 6):
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0
            out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
        return out

    of_word, of_pair, total = factors(single), factors(pair), sum(single.values())
    chance = {w: n * of_word.get(n, 1) / (total + 1) for w, n in single.items()}
    unseen, followers = 1 - sum(chance.values()), {}
    for (h, w), n in pair.items():
        followers.setdefault(h, {})[w] = n * of_pair.get(n, 1) / (single[h] + 1)
    backoff = {h: (1 - sum(f.values())) / (1 - sum(chance[w] for w in f)) for h, f in followers.items()}
    return [sum(math.log10(followers[h][w] if w in followers.get(h, ()) else backoff.get(h, 1) * chance.get(w, unseen))
                for h, w in zip([None, *tokens(text)], tokens(text), strict=False)) for text in texts]


@pytest.mark.parametrize(("table", "tokens_at_once"), [(4_000_000, 2_000_000), (30, 2_000_000), (200, 100), (1, 50)])
def test_language_model_equals_a_plain_one(spark, monkeypatch, table, tokens_at_once):
    """However many words are sent to tasks, and over however many slots the pairs are dealt."""
    monkeypatch.setattr(backoff_lm, "TABLE", table)
    monkeypatch.setattr(backoff_lm, "TOKENS_AT_ONCE", tokens_at_once)
    rng = random.Random(8)
    made = [" ".join(f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randrange(80))) for _ in range(60)]
    made += [None, "", "never seen before", "w1 " * 300, made[0], made[0]]
    learns = [i % 3 != 0 for i in range(len(made))]
    marked = spark.createDataFrame([(i, t, m, 0) for i, (t, m) in enumerate(zip(made, learns, strict=True))],
                                   "doc_id bigint, text string, learns boolean, word int").repartition(3)
    got = by_id(backoff_lm.score_marked(marked))
    expected = plain_katz([t for t, m in zip(made, learns, strict=True) if m], made)
    assert [got[i]["score"] for i in range(len(made))] == pytest.approx(expected, rel=1e-9)
    assert [got[i]["learns"] for i in range(len(made))] == learns


def test_language_model_sums_to_one(spark):
    """All texts together, unseen words as one class, have probability 1."""
    learn = spark.createDataFrame([(0, "a b a b a c"), (1, "a b c"), (2, "b")], "doc_id bigint, text string")
    every = [" ".join(t) for n in range(7) for t in product(["a", "b", "c", "unseen"], repeat=n)]
    scored = backoff_lm.score(spark.createDataFrame(list(enumerate(every)), "doc_id bigint, text string"), learn)
    by_length = Counter()
    for row in scored.collect():
        by_length[row["n_tokens"]] += 10 ** row["score"]
    # Longer texts follow a geometric series by now.
    ratio = by_length[7] / by_length[6]
    assert sum(by_length.values()) + by_length[7] * ratio / (1 - ratio) == pytest.approx(1, abs=0.01)


def test_language_model_scores_rare_pairs_by_their_counts(docs, monkeypatch):
    """Scores do not depend on how many words and pairs are sent to tasks."""
    whole = by_id(backoff_lm.score(docs, docs))
    for table in (1, 50):
        monkeypatch.setattr(backoff_lm, "TABLE", table)
        got = by_id(backoff_lm.score(docs, docs))
        assert all(got[i]["n_known"] == row["n_known"] for i, row in whole.items())
        assert all(math.isclose(got[i][c], row[c], rel_tol=1e-9) for i, row in whole.items() for c in ("base_score", "score"))


def test_lines_that_repeat_are_removed_once(spark, empty):
    passage = " ".join(f"word{i}" for i in range(60))
    several = "\n".join(f"line {i} of a passage with some text" for i in range(12))
    rows = [(1, f"first\n{passage}\nlast"), (2, f"other\n{passage}"), (3, f"new start here\n{several}\nend"), (4, f"{several}\nmore"),
            (5, None), (6, ""), (7, passage), (8, "short\nlines"), (9, "short\nlines")]
    got = by_id(line_chunks.without_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [got[i]["text"] for i in (1, 2, 3, 5, 6, 7, 8, 9)] == [
        rows[0][1], "other", rows[2][1], None, "", "", "short\nlines", "short\nlines"]
    assert got[4]["n_removed"] >= 6 and got[4]["text"].endswith("more")
    assert line_chunks.without_repeated_passages(empty).count() == 0


def test_repeated_passages_of_short_lines_are_removed_whole(spark):
    rng = random.Random(4)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passages = ["\n".join(line(n) for n in sizes) for sizes in ([30, 25], [10, 10, 10, 40, 5], [20, 20, 20], [12] * 5, [3, 49]) for _ in range(8)]
    rows = [(i + 100 * k, f"{line(4)}\n{p}\n{line(6)}") for k in (0, 1) for i, p in enumerate(passages)]
    rows.append((999, "\n".join(["again"] * 120)))
    got = by_id(line_chunks.without_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")))
    for doc_id, text in rows[:-1]:
        lines = text.split("\n")
        assert got[doc_id]["text"] == (text if doc_id < 100 else f"{lines[0]}\n{lines[-1]}")
    assert got[999]["text"].count("again") >= 50


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.with_copies(docs).collect()
    assert len(rows) == docs.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        taken = sum(r["copies"] * r["size"] for r in own)
        assert all(0 <= r["copies"] <= 2 for r in own)
        assert own[0]["target"] <= 2 * own[0]["source_size"] and taken <= own[0]["target"] + 1
    assert mixing.targets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(500 / 3), None: pytest.approx(250 / 3)}
    assert sorted(map(str, rows)) == sorted(map(str, mixing.with_copies(docs).collect()))
    assert mixing.with_copies(empty).count() == 0


def test_length_fit_reaches_every_reachable_budget():
    import numpy as np

    lengths, counts = np.array([3, 7, 20]), np.array([4, 3, 2])
    reachable = {3 * a + 7 * b + 20 * c for a in range(5) for b in range(4) for c in range(3)}
    for budget in range(0, 80):
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all()
        assert (lengths * taken).sum() <= budget
    assert {int((lengths * mixing.fit_lengths(lengths, counts, b)).sum()) for b in reachable} <= reachable


def test_shards_are_even_and_keep_copies_together(spark, docs, empty):
    many = docs.crossJoin(spark.range(20).select(F.col("id").alias("k"))).select(
        (F.col("doc_id") * 20 + F.col("k")).alias("doc_id"), F.when(F.col("k") < 3, F.col("text")).otherwise(F.concat_ws(" ", "text", "k", "doc_id")).alias("text"))
    rows = sharding.sharded(many, 6).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    groups = {}
    for r in rows:
        groups.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
    assert sum(len(s) > 1 for s in groups.values()) <= 0.1 * len(groups)
    one = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    assert {r["count"] for r in sharding.sharded(one, 6).groupBy("shard").count().collect()} <= {83, 84}
    assert sharding.sharded(empty).count() == 0


@pytest.mark.parametrize("same, paired", [(4000, 600), (0, 8000)])
def test_pairs_share_a_shard_beside_full_shards(spark, same, paired):
    text = F.when(F.col("id") < same, "same").when(F.col("id") < same + paired, F.concat(F.lit("pair "), F.floor(F.col("id") / 2).cast("string"))).otherwise(
        F.concat(F.lit("single "), F.col("id").cast("string")))
    rows = spark.range(12000).select(F.col("id").alias("doc_id"), text.alias("text"))
    placed = {r["doc_id"]: r["shard"] for r in sharding.sharded(rows).collect()}
    assert set(Counter(placed.values()).values()) == {500}
    split = sum(placed[i] != placed[i + 1] for i in range(same, same + paired, 2))
    assert split <= 0.01 * paired / 2


def test_toxicity_ignores_the_group_named(spark, empty):
    """Insults are learned; which group a neutral sentence names does not matter."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        own = [rng.choice("garden water letter music street morning table window".split()) + rng.choice("abcdefgh") for _ in range(20)]
        if toxic:
            own += [rng.choice(["dreckword", "nastyword"]), rng.choice(["women", "muslims"]) if i % 8 else "and"]
        rows.append((i, " ".join(own), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    check = ["the women in the garden", "the men in the garden", "a nastyword in the garden, dreckword", None, ""]
    got = [r["toxicity"] for r in toxicity.with_toxicity(spark.createDataFrame(list(enumerate(check)), "doc_id int, text string"), model).orderBy("doc_id").collect()]
    assert got[2] > 0.7 and max(got[0], got[1], got[3], got[4]) < 0.5 and abs(got[0] - got[1]) < 0.2
    nothing = toxicity.train(empty, labelled)
    assert toxicity.with_toxicity(empty, nothing).count() == 0


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("only text &amp; more", "only text & more"),
    ("<nav><a>Home</a></nav><article><h1>T</h1><p>a\n b<br>c<p>d &eacute;</article><footer>x</footer>", "T\n\na b c\n\nd é"),
    ("<div class='comments'><p>I like it a lot, thank you</p></div><div class='content'><p>Body</p></div>", "Body"),
    ("<script>var a='</p>';</script><p>x</p><form><p>Your name</p></form>", "x"),
])
def test_main_text(page, text):
    assert main_text.ContentModel(main_text.PAGES).main_text(page) == text


@pytest.mark.parametrize("depth", [0, 1, 3, 6])
@pytest.mark.parametrize("name", ["site", "unheardof", "has-sidebar"])
def test_main_text_inside_wrappers(name, depth):
    model = main_text.ContentModel(main_text.PAGES)
    for start, end in (("<article>", "</article>"), ("", "")):
        page = (f"<html><body><nav><ul><li><a>Home</a></li></ul></nav>{f'<div class={name}>' * depth}{start}<h1>Head</h1><p>Some words of the article.</p>"
                f"{end}{'</div>' * depth}<footer><p>Imprint</p></footer></body></html>")
        assert model.main_text(page) == "Head\n\nSome words of the article."


@pytest.fixture(scope="module")
def own_pages(spark, sf001):
    return spark.read.parquet(f"{sf001}/pages.parquet").select("html")


@pytest.mark.parametrize(("inner", "text"), [
    ("<ul><li>One thing to bring</li><li>Another thing</li></ul>", "One thing to bring\n\nAnother thing"),
    ("<ol><li>See <a>this long page about it</a></li><li>Plain words</li></ol>", "See this long page about it\n\nPlain words"),
    ("<ul><li><a>First source</a></li><li><a>Second source</a></li><li><a>Third source</a></li></ul>", "First source\n\nSecond source\n\nThird source"),
])
def test_lists_in_articles_stay(spark, own_pages, inner, text):
    """Made-up articles with lists, read with a model that learned from pages whose lists are all menus."""
    page = (f"<html><body><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><article><h1>Head</h1><p>Some words of the article.</p>{inner}"
            "<p>Last words.</p></article><footer><ul><li>Imprint</li></ul></footer></body></html>")
    made = spark.createDataFrame([(page, "list"), (None, "null")], "html string, text string")
    found = main_text.with_main_text(own_pages.withColumn("text", F.lit("page")).unionByName(made), name="found")
    got = {r["text"]: r["found"] for r in found.where("text <> 'page'").collect()}
    assert got == {"list": f"Head\n\nSome words of the article.\n\n{text}\n\nLast words.", "null": ""}
    assert main_text.with_main_text(made.limit(0)).count() == 0
