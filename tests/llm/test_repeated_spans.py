"""Repeated passages against brute force.  All texts here are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabloom.llm import repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts):
    """Kept words of each text, by listing all windows."""
    words = [WORD.findall(t or "") for t in texts]
    size = repeated_spans.WINDOW
    windows = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    result = []
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if windows[tuple(w[i:i + size])] > 1
                for j in range(i, i + size)}
        result.append((len(w), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return result


def made_up_texts():
    rng = random.Random(5)

    def some(n):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n)]

    shared = [some(n) for n in (34, 35, 36, 60, 200)]
    texts = [None, "", " \n", "one", "x " * 34, "y " * 35, "z " * 36, "a b " * 60]
    for i in range(60):
        parts = [some(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 10)
            parts += [passage[cut:], some(rng.choice([0, 1, 40]))]
        texts.append("\n ".join(" ".join(p) for p in parts))
    return [*texts, texts[-1], " ".join(some(20_000)), " ".join(shared[4] * 3)]


def test_repeats_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, row int, words string")
    found = {r.doc_id: r for r in repeated_spans.drop_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, (n, kept) in enumerate(expected(texts)):
        assert (found[i].n_words, found[i].kept) == (n, kept), i
        assert found[i].n_removed == n - len(kept.split())
    assert repeated_spans.drop_repeats(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repeats_in_documents(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").orderBy("doc_id").collect()
    found = {r.doc_id: r for r in repeated_spans.document_repeats(spark, tables_dir).collect()}
    import hashlib
    for doc, (n, kept) in zip(docs, expected([d.text for d in docs])):
        r = found[doc.doc_id]
        assert (r.n_words, r.kept_sha256) == (n, hashlib.sha256(kept.encode()).hexdigest())


def test_rows_that_repeat_an_id(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (None, text), (1, "a"), (1, "b")], "doc_id bigint, text string")
    rows = repeated_spans.drop_repeats(docs).collect()
    assert sorted((r.n_words, r.n_removed, r.kept) for r in rows) == [
        (1, 0, "a"), (1, 0, "b"), (50, 50, ""), (50, 50, "")]
