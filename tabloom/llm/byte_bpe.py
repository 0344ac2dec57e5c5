"""Byte-level BPE encoding by replaying merges over all words at once.

Instead of merging word by word, the distinct words of a batch of texts lie in
one array of tokens.  An inverted index leads from each adjacent pair, known by
the rank of the token it makes, to its positions.  Ranks are taken in order; a
merge touches only its two neighbours and enters their new pairs in the index.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.pieces import Pieces
from tabloom.sources.tables import read_table

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
NEVER = 1 << 31
WALL, GONE = -1, -2
# Texts converted at a time, so that a worker's memory doesn't follow the size of Arrow's batches.
SLICE_ROWS = 500


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The rank file in a folder, by default the one that TOKENIZER_DIR names."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The pairs of tokens that may merge, each with the rank of the token it makes."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for text, rank in ranks.items():
            for cut in range(1, len(text)):
                left, right = ranks.get(text[:cut]), ranks.get(text[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.array([*pairs, np.iinfo(np.int64).max], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array([*pairs.values(), NEVER], np.int64)[order]
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def made_by(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of left + right, ``NEVER`` where that is no token."""
        wanted = left << 32 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)


def replay_merges(words: list[bytes], merges: Merges) -> list[np.ndarray]:
    """Token ids of each word: always the pair of lowest rank merges first, then the leftmost.

    Each step takes the lowest rank in the index and merges its first place in
    every word.  Further places in a word wait, as the merge may have taken their
    token or made a pair of an even lower rank.
    """
    if not words:
        return []
    # Position 0 and the last of each word are walls, whose pairs never merge.
    sizes = np.array([len(w) + 1 for w in words])
    spaced = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
    token = merges.single[spaced]
    token[0] = WALL
    ends = np.cumsum(sizes)
    token[ends] = WALL
    word = np.repeat(np.arange(len(words) + 1), [1, *sizes])
    after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
    after[-1] = before[0] = 0
    pair = merges.made_by(token, token[after])  # by the position of its left token

    # The index of the first pairs is one sorted array, that of later ones has lists.
    listed = np.flatnonzero(pair < NEVER)
    listed = listed[np.argsort(pair[listed], kind="stable")]
    ranks, starts = np.unique(pair[listed], return_index=True)
    first_places = dict(zip(ranks.tolist(), np.split(listed, starts[1:])))
    index: dict[int, list[int]] = {rank: [] for rank in first_places}
    heap = list(index)
    heapq.heapify(heap)
    while heap:
        now = heapq.heappop(heap)
        places = np.array(index.pop(now), np.int64)
        if now in first_places:
            places = np.concatenate([first_places.pop(now), places])
        places = np.sort(places[pair[places] == now])  # merges since may have changed the others
        if not len(places):
            continue
        owner = word[places]
        first = np.append(True, owner[1:] != owner[:-1])
        waiting, places = places[~first], places[first]
        taken = after[places]
        following, previous = after[taken], before[places]
        token[places], token[taken], pair[taken] = now, GONE, NEVER
        after[places], before[following] = following, places
        touched = np.concatenate([previous, places])
        pair[touched] = made = merges.made_by(token[touched], token[after[touched]])
        found = made < NEVER
        entries = [*zip(made[found].tolist(), touched[found].tolist()),
                   *((now, place) for place in waiting.tolist())]
        for rank, place in entries:
            if rank in index:
                index[rank].append(place)
            else:
                index[rank] = [place]
                heapq.heappush(heap, rank)
    left = token >= 0
    counts = np.bincount(word[left], minlength=len(words) + 1)[1:]
    return np.split(token[left].astype("<i4"), np.cumsum(counts)[:-1])


class ByteBpe:
    """Encoder and decoder for one rank file; loaded once by each Python worker."""

    loaded: dict[str, ByteBpe] = {}

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.made = {rank: text for text, rank in self.ranks.items()}
        self.pattern = regex.compile(SPLIT)

    @cached_property
    def merges(self) -> Merges:
        return Merges(self.ranks)

    @cached_property
    def pieces(self) -> Pieces:
        return Pieces(self._convert)

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def _convert(self, pieces: list[str]) -> list[bytes]:
        split = [[p] if p[1:].isalpha() and p[0] == " " else self.pattern.findall(p)
                 for p in pieces]
        words = list(set().union(*split))
        ids = replay_merges([w.encode() for w in words], self.merges)
        found = {w: i.tobytes() for w, i in zip(words, ids)}
        return [b"".join(map(found.__getitem__, s)) for s in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        return self.pieces.join(texts)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.made.__getitem__, ids))


def _encoded(bpe: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
    coded = bpe.encode(batch.column("text").to_pylist())
    ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
    ids = pa.array(np.frombuffer(b"".join(coded), "<i4"))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), ids)],
        ["doc_id", "ids"])


def _decoded(bpe: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch.column("ids")
    flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().to_numpy()])
    texts = pa.array((bpe.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])),
                     pa.binary())
    return pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def _texts(docs: DataFrame) -> tuple[DataFrame, str]:
    """Ids and texts, null texts as empty ones, and the type of the ids."""
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
            docs.schema["doc_id"].dataType.simpleString())


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of the whole text; null counts as empty.

    The rank file must be readable under the same path on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.load(rank_path)
        for part in _slices(batches):
            yield _encoded(bpe, part)

    texts, kind = _texts(docs)
    return texts.mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.load(rank_path)
        for part in _slices(batches):
            yield _decoded(bpe, part)

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, rank_path: str) -> DataFrame:
    """``decode(encode(docs))`` with one Python worker a task instead of two."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.load(rank_path)
        for part in _slices(batches):
            yield _decoded(bpe, _encoded(bpe, part))

    texts, kind = _texts(docs)
    return texts.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")


def token_report(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return round_trip(docs, rank_path).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again with the ranks in ``tokenizer_dir``
    (by default the folder that TOKENIZER_DIR names)."""
    return token_report(read_table(spark, tables_dir, "documents"),
                        rank_file(tokenizer_dir))
