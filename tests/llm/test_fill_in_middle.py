"""Fill-in-the-middle texts against a plain version."""

import hashlib
import re

from airtally.llm import fill_in_middle

# Made up for this test.
TEXTS = ["", None, "a", ".", "one two", "Über\nmañana  x1", "$1 costs \\ more", "has <P> in it", "<M>", "a<", "P>b <S", "日本語\U0001f600 mixed words",
         "word " * 40000, "x" * 100000, "\n\n\n", "é" * 5000]


def expected(doc_id, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    spm = h[3] % 100 < 20
    return (n, "spm" if spm else "psm", len(prefix), len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_outputs_equal_a_plain_version_and_can_be_undone(spark):
    rows = [(i * len(TEXTS) + k, text) for i in range(12) for k, text in enumerate(TEXTS)] + [(None, "no id here"), (5, "same id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as n", "'x' as output")
    made = fill_in_middle.rearranged(docs).withColumn("back", fill_in_middle.restored(fill_in_middle.F.col("output"), fill_in_middle.F.col("form")))
    got = sorted(((r["doc_id"], r["text"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in made.collect()), key=str)
    want = sorted(((d, t or "", *expected(d, t)) for d, t in rows), key=str)
    assert got == want
    assert {r[3] for r in got} == {"plain", "psm", "spm"}
    assert made.where("back <> text").count() == 0
    assert fill_in_middle.rearranged(docs.limit(0)).count() == 0
