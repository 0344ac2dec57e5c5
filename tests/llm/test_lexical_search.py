"""Ranked search against a plain scoring of all documents."""

import math
import re
from collections import Counter

import pytest

from tabloom.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(items, docs):
    held = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 10 + (90 * c.total() * n_docs) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if t in c)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:10])]
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_equals_scoring_all(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    items, docs = (spark.read.parquet(f"{tables_dir}/{t}.parquet").select(k, "text").collect()
                   for t, k in (("benchmark", "item_id"), ("documents", "doc_id")))
    found = lexical_search.benchmark_search(spark, tables_dir).collect()
    assert sorted(map(tuple, found)) == sorted(expected(items, docs))


def test_ties_copies_and_odd_rows(spark):
    texts = ["Red fox", "red FOX", "red-fox!", "été Été", "fox " * 500, None, "", "...", "blue", *["a b c"] * 30]
    docs = [(i, t) for i, t in enumerate(texts)][::-1]
    items = [(1, "RED fox"), (2, "été"), (3, None), (4, "nothing here"), (5, "c a a"), (None, "blue")]
    found = lexical_search.search(
        spark.createDataFrame([(*r, 1) for r in items], "item_id int, text string, score int"),
        spark.createDataFrame([(*r, "x") for r in docs], "doc_id bigint, text string, terms string")).collect()
    assert sorted(map(str, found)) == sorted(
        f"Row(item_id={i}, rank={r}, doc_id={d}, score={s})" for i, r, d, s in expected(items, docs))
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert lexical_search.search(spark.createDataFrame(items, "item_id int, text string"), empty).isEmpty()
    assert lexical_search.search(empty.withColumnRenamed("doc_id", "item_id"),
                                 spark.createDataFrame(docs, "doc_id bigint, text string")).isEmpty()
