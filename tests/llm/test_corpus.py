"""The corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tabloom.llm import (byte_bpe, exact_dedup, language_id, links, mixing, near_dedup,
                         quality_classifier, quality_rules, sharding, spread, text_stats,
                         token_files, warc)

DOCS = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
        "row int, kept string, pass int")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def odd_texts():
    rng = random.Random(3)
    base = sentence(rng, 120).split(" ")
    near = [*base[:60], "changed", *base[61:]]
    return [None, "", " \n\t", "one", "a  b \n\n c ", "x y z " * 40, "été 你好\U0001f600",
            " ".join(base), " ".join(base), " ".join(near), "line\nline\n\nline \n",
            sentence(rng, 30_000), *(sentence(rng, 80) for _ in range(12)), "one", None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}",
             None, i, "x", i) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([(1, None), (99, 1)], "doc_id bigint, quality int")


def test_text_stats_equal_brute_force(docs, texts):
    for r in text_stats.with_text_stats(docs.select("doc_id", "text")).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(covered)


def test_many_repeated_windows_take_the_sorted_path(spark):
    text = " ".join(f"w{i}" for i in range(200)) + " end "
    df = spark.createDataFrame([(text * 2,)], ["text"])
    assert text_stats.with_text_stats(df).first().n_repeat_words == 402


@pytest.mark.parametrize("size", [1, 2, 7, 100, 4099])
def test_permutation_hits_every_place_once(spark, size):
    moved = spark.range(size).select(spread.permuted(F.col("id"), F.lit(size), F.lit("k")))
    assert sorted(r[0] for r in moved.collect()) == list(range(size))


def test_running_totals_and_hot_joins(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")).alias("k"), (F.col("id") % 5).alias("v"))
    total = sorted((r.before, r.v) for r in spread.running_total(rows, "v", "id", "before").collect())
    assert total[-1][0] + total[-1][1] == 6000 and total[0][0] == 0
    table = spark.createDataFrame([("hot", 1), ("1", 2)], "k string, w int")
    joined = spread.join_spread(rows, table, ["k"], "left")
    assert joined.count() == 3000
    assert Counter(r.w for r in joined.collect()) == {None: 1999, 1: 1000, 2: 1}


def test_exact_binomial_tail():
    assert quality_rules.at_most(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality_rules.at_most(2, 4, 0.5) == pytest.approx(11 / 16)
    assert quality_rules.at_most(4, 4, 0.5) == 1


def test_rules_stop_before_they_lose_good_documents(spark):
    """A rule that good documents break as well must not act."""
    rows = [("en", 5.0 if i < 400 else 0.0, 0.0 if i % 2 else 1.0) for i in range(1000)]
    holdout = spark.createDataFrame(rows, ["stratum", "symbols_per_word", "capital_share"])
    assert quality_rules.certify(holdout, [("symbols_per_word", 9.0), ("capital_share", 0.5)],
                                 0.03, 0.05)["en"] == 1


def test_quality_on_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality_classifier.document_quality_scores(spark, sf001).join(labels, "doc_id")
    rows = scored.where("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    judged = quality_rules.document_quality_rules(spark, sf001).join(labels, "doc_id").where(
        "not base_failed").collect()
    assert np.mean([r.kept for r in judged if r.quality == 1]) > 0.97
    assert np.mean([r.kept for r in judged if r.quality == 0]) < 0.5


def test_quality_without_labels(docs, empty, no_labels):
    assert quality_rules.judge(docs, no_labels).where("kept = base_failed").isEmpty()
    scores = [r.score for r in quality_classifier.classify(docs, no_labels).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality_rules.judge(empty, no_labels).isEmpty()
    assert quality_classifier.classify(empty, no_labels).isEmpty()


def test_chunks_join_to_the_data_and_follow_content():
    data = random.Random(1).randbytes(300_000)
    found = exact_dedup.chunks(data)
    assert b"".join(found) == data and max(map(len, found)) <= exact_dedup.MAX_CHUNK
    assert len(set(found) & set(exact_dedup.chunks(b"moved" + data))) > len(found) * 0.8
    assert exact_dedup.chunks(bytes(200_000))[0] == bytes(exact_dedup.MAX_CHUNK)


def test_exact_copies_equal_brute_force(docs, texts, empty):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    found = exact_dedup.find_copies(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        group = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size) == (max(group), len(group))
        assert r.kept == (r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert exact_dedup.find_copies(empty).isEmpty()
    twice = exact_dedup.find_copies(docs.unionAll(docs))
    assert twice.where("kept").count() == len(groups)


def test_shards_are_even_and_gapless(docs, texts, empty):
    slots = defaultdict(list)
    for r in sharding.assign_shards(docs, shards=4).collect():
        slots[r.shard].append(r.slot)
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(empty).isEmpty()


def test_mix_meets_targets(spark, sf001, docs, empty):
    assert mixing.targets([100, 100, 10], [1, 1, 5]) == [90, 90, 30]
    rows = mixing.document_mix(spark, sf001).collect()
    taken = defaultdict(int)
    sources = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").collect())
    for r in rows:
        taken[sources[r.doc_id], r.target] += r.taken
        assert r.taken <= 3 * r["size"]
    assert all(abs(n / target - 1) < 0.05 for (_, target), n in taken.items())
    report = mixing.mix_report(docs, block_words=16)
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r.text)) for r in mixed.collect())
    assert words == report.agg(F.sum("taken")).first()[0]
    assert mixing.mix_report(empty).isEmpty() and mixing.mixed_documents(empty).isEmpty()


def test_mix_cuts_texts_as_they_are(spark):
    rng = random.Random(8)
    texts = ["\n " + "".join(w + rng.choice([" ", "  ", "\n\n", "\t"]) for w in sentence(rng, 90).split())
             for _ in range(20)]
    docs = spark.createDataFrame([(i, f"s{i % 3}", t) for i, t in enumerate(texts)],
                                 "doc_id bigint, source string, text string")
    mixed = mixing.mixed_documents(docs, block_words=16).collect()
    assert all(r.text in texts[r.doc_id] for r in mixed)
    assert {r.text == texts[r.doc_id] for r in mixed} == {True, False}
    taken = Counter()
    for r in mixed:
        taken[r.doc_id] += len(WORD.findall(r.text))
    report = mixing.mix_report(docs, block_words=16).where("taken > 0").collect()
    assert taken == {r.doc_id: r.taken for r in report}


def test_bpe_equals_the_reference_encoder(docs, texts, empty):
    path = byte_bpe.rank_file()
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, special_tokens={},
                              mergeable_ranks=byte_bpe.read_ranks(path))
    for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        assert r.ids == known.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]
    rng = random.Random(2)
    tricky = ["".join(rng.choices("abab  \n\t.,'s1é \x1c", k=40)) for _ in range(3000)]
    coded = byte_bpe.ByteBpe.load(path).encode(tricky)
    assert [np.frombuffer(c, "<i4").tolist() for c in coded] == known.encode_ordinary_batch(tricky)
    assert byte_bpe.token_report(empty, path).isEmpty()


@pytest.mark.parametrize("ids", [[0], [7] * 9, [*range(70_000), 5, 5, 2**20]])
def test_ranked_ids_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_token_files_hold_all_documents(spark, docs, texts, empty, tmp_path):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/{token_files.TOKENIZER_FILE}"
    tokenizer, start = Tokenizer.from_file(path), 0
    found = token_files.read_ids(token_files.write_ids(docs, path, f"{tmp_path}/ids"))
    for r in found.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_ids(token_files.write_ids(empty, path, f"{tmp_path}/no")).isEmpty()


def test_archives_round_trip(spark, tmp_path):
    long = "<p>same</p>" * 200
    rows = [(1, "http://a/x y\r\nz", long), (2, None, long), (5, "http://b/", long),
            (3, "http://c/", None), (4, "http://c/", "short"), (6, "http://c/", "short")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in
             warc.read_archives(warc.write_archives(pages, f"{tmp_path}/warc")).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {1: 5, 2: 5, 3: None, 4: None, 5: None, 6: None}
    assert bytes(found[5].payload).decode() == long and found[1].record_type == "revisit"
    assert found[1].payload_bytes == len(long) and found[3].payload_bytes == 0
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{tmp_path}/none")).isEmpty()


def test_damaged_records_are_found():
    payload = b"<p>text</p>"
    data = b"".join(warc.members(__import__("io").BytesIO(
        warc.record(1, "http://a/", payload, hashlib.sha1(payload).hexdigest(), None))))
    assert warc.parse(data)["payload"] == payload
    with pytest.raises(ValueError):
        warc.parse(data.replace(b"text", b"tent"))


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(1, 9)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    roots = dict(links.components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect())
    assert roots == {**{i: 1 for i in range(2, 10)}, **{i: 100 for i in range(101, 130)}}


def test_near_copies(docs, empty):
    groups = defaultdict(set)
    found = near_dedup.find_near_copies(docs).collect()
    for r in found:
        groups[r.keep_id].add(r.doc_id)
    texts = odd_texts()
    assert {7, 8, 9} in groups.values() and {3, len(texts) - 2} in groups.values()
    assert sum(len(g) > 1 for g in groups.values()) == 2 and len(found) == len(texts)
    assert near_dedup.find_near_copies(empty).isEmpty()


def test_near_copies_of_one_text_are_not_all_compared(spark, monkeypatch):
    # Made up for the test: copies of one text with up to six words changed, so that most
    # share their keys, but many are not similar enough.
    rng = random.Random(3)
    texts = []
    for i in range(240):
        words = [f"word{n}" for n in range(150)]
        for at in rng.sample(range(150), i % 7):
            words[at] = f"changed{rng.randrange(10**9) if i % 3 else at}"
        texts.append(" ".join(words))
    compared, overlapping = [], near_dedup.overlapping

    def counted(pairs, *others):
        compared.append(pairs.count())
        return overlapping(pairs, *others)

    monkeypatch.setattr(near_dedup, "overlapping", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.keep_id for r in near_dedup.find_near_copies(docs).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(146)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if root[a] != root[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            root = [root[b] if r == root[a] else r for r in root]
    keep = {r: max(i for i, other in enumerate(root) if other == r) for r in set(root)}
    assert found == {i: keep[r] for i, r in enumerate(root)}
    assert len(keep) > 20 and sum(compared) < 10 * len(texts)


def near_pair(rng, shared, own):
    """Two texts of 20-word passages, ``shared`` of them in both and ``own`` in each alone."""
    common = [sentence(rng, 20) for _ in range(shared)]
    return [" ".join(common + [sentence(rng, 20) for _ in range(own)]) for _ in range(2)]


def similarity(a, b):
    a, b = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split()))
    return len(a & b) / len(a | b)


def test_only_texts_from_the_limit_on_are_linked(spark):
    rng = random.Random(6)
    pairs = [near_pair(rng, shared, 3) for shared in (20, 21, 22, 26, 27, 28) for _ in range(15)]
    rows = [(2 * i + j, text) for i, pair in enumerate(pairs) for j, text in enumerate(pair)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sizes = {r.doc_id: r.group_size for r in near_dedup.find_near_copies(docs).collect()}
    below = [i for i, pair in enumerate(pairs) if similarity(*pair) < 0.8]
    assert 40 < len(below) < 50 and all(similarity(*pairs[i]) > 0.75 for i in below)
    assert all(sizes[2 * i] == 1 for i in below)
    assert sum(sizes[2 * i] == 2 for i in range(len(pairs))) >= len(pairs) - len(below) - 4


@pytest.mark.parametrize("percent", [80, 82, 84, 86])
def test_similar_pairs_share_a_key(percent):
    held = np.random.default_rng(percent).integers(0, 1 << 63, (4000, 100), np.uint64)
    own = (100 - percent) // 2  # shingles that only one of the texts has
    first, second = (near_dedup.band_keys(near_dedup.throw_darts(list(part)))
                     for part in (held[:, own:], np.delete(held, np.s_[own:2 * own], axis=1)))
    assert (first == second).any(axis=1).mean() > 0.998


def test_similar_texts_are_linked_and_others_are_not(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    kept = {r.doc_id: r.keep_id for r in near_dedup.document_near_copies(spark, sf001).collect()}
    held, common = {}, Counter()
    places = defaultdict(list)
    for doc_id, text in texts.items():
        words = WORD.findall(text)
        held[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
        for shingle in held[doc_id]:
            places[shingle].append(doc_id)
    for found in places.values():
        if 1 < len(found) < 100:  # a shingle of more texts says little about any pair
            common.update((a, b) for i, b in enumerate(found) for a in found[:i])
    alike = [(a, b) for (a, b), n in common.items()
             if n / (len(held[a]) + len(held[b]) - n) >= 0.8]
    assert len(alike) > 50
    assert all(kept[a] == kept[b] for a, b in alike)
    grouped = Counter(kept.values())
    linked = {d for (a, b), n in common.items()
              if n / (len(held[a]) + len(held[b]) - n) >= 0.5 for d in (a, b)}
    assert {d for d, k in kept.items() if grouped[k] > 1} <= linked


def test_languages(spark, empty):
    rng = random.Random(4)
    letters = {"xx": "abcde", "yy": "vwxyz"}

    def text(lang, n=60):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))

    known = spark.createDataFrame([(i, lang, text(lang)) for i in range(40) for lang in letters],
                                  "doc_id bigint, lang string, text string")
    rows = [(i, f"http://{lang}{i % 3}.example.{lang}/", f'<html lang="{lang}"><p>{text(lang)}</p>')
            for i, lang in enumerate(["xx", "yy"] * 20)]
    rows += [(90, "http://yy1.example.yy/", "<html></html>"), (91, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    model = language_id.fit_text_model(known)
    found = {r.page_id: r.lang for r in language_id.identify(pages, model).collect()}
    assert all(found[i] == ("yy" if i % 2 else "xx") for i in range(40))
    assert found[90] == "yy" and found[91] in letters
    assert language_id.identify(pages.limit(0), model).isEmpty()
    unknown = language_id.identify(pages, language_id.fit_text_model(empty))
    assert unknown.where("lang is null").count() == 42


def test_pages_without_text_and_rare_languages(spark):
    rng = random.Random(2)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))

    known = spark.createDataFrame([(i, "xx", text("abcde")) for i in range(300)]
                                  + [(i, "yy", text("vwxyz")) for i in range(6)],
                                  "doc_id bigint, lang string, text string")
    model = language_id.fit_text_model(known, most=30)
    assert model[0] == ["xx", "yy"]
    rows = [(i, "http://a.example.yy/", "<p></p>") for i in range(30)]
    rows += [(100 + i, f"http://b{i}.example.yy/", f"<p>{text('vwxyz')}</p>") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r.lang for r in language_id.identify(pages, model).collect()} == {"yy"}


def test_mix_of_texts_that_share_an_id(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 60) for _ in range(15)]
    rows = [(i % 5, f"s{i % 3}", t) for i, t in enumerate(texts)] + [(0, "s0", texts[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    report = mixing.mix_report(docs, block_words=16).collect()
    mixed = mixing.mixed_documents(docs, block_words=16).collect()
    assert len(report) == 16 and all(r.taken <= 180 for r in report)
    assert sum(r.taken for r in report) == sum(len(r.text.split()) for r in mixed)
    assert 0.9 < sum(r.taken for r in report) / 960 < 1.1


def test_template_family_loses_no_pair(spark):
    """Members share 79% of their text; each pair to find shares 82%."""
    rng = random.Random(4)
    template, texts = sentence(rng, 300), []
    for _ in range(150):
        own = sentence(rng, 40).split()
        texts += [" ".join([template, *own]), " ".join([template, *own[:9], *sentence(rng, 31).split()])]
    texts += [" ".join([template, sentence(rng, 40)]) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {r.doc_id: r.keep_id for r in near_dedup.find_near_copies(docs).collect()}
    alike = [i for i in range(0, 300, 2) if similarity(texts[i], texts[i + 1]) >= 0.8]
    assert similarity(texts[-1], texts[-2]) < 0.8 and len(alike) == 150
    assert sum(kept[i] == kept[i + 1] for i in alike) >= 149
    assert len(set(kept.values())) > 900


def test_texts_that_share_an_id_both_stay(spark):
    rng = random.Random(9)
    one, two = sentence(rng, 50), sentence(rng, 50)
    docs = spark.createDataFrame([(1, one), (5, one), (2, two), (5, two), (5, two)],
                                 "doc_id bigint, text string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == sorted([(5, one), (5, two)])


def test_pipeline_run(spark, sf0001, docs, tmp_path):
    done = corpus_pipeline.run(spark, sf0001)
    assert done.columns == ["doc_id", "ids"] and done.count() > 50
    for name, rows in (("documents", docs.limit(0)), ("labels", spark.createDataFrame(
            [], "doc_id bigint, quality int"))):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_stages_keep_the_columns(spark, docs, tmp_path):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert kept.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == docs.count()
