"""Token ids in compact binary files.

Each file lists its token ids by frequency and stores ranks in that list, in as
few whole bytes as they need.  Lengths are kept apart from the data, two bits a
token, so a reader gets all positions from one table lookup and a running sum.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.llm import files
from tabloom.llm.pieces import Pieces
from tabloom.llm.spread import settled
from tabloom.session import work_path
from tabloom.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
IDS_A_FILE = 1 << 24
PIECES_KEPT = 1_000_000
RUN_PIECES = 2000
BLOCK = 1 << 20
MAGIC = b"RANKIDS1"
NO_ID = -(1 << 63)
# Bytes of the four tokens that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """Ids by falling frequency, control bytes and data bytes."""
    counts = np.bincount(ids)
    listed = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[listed] = np.arange(len(listed))
    control, data = [], []
    for at in range(0, len(ids), BLOCK):
        ranks = rank[ids[at:at + BLOCK]]
        extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
        four = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
        control.append((four << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes())
        data.append(ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes())
    return listed, b"".join(control), b"".join(data)


def unpack(listed: np.ndarray, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    result, start = np.empty(count, "<u4"), 0
    raw = np.frombuffer(data + bytes(3), np.uint8)
    for at in range(0, count, BLOCK):
        upto = min(at + BLOCK, count)
        sizes = LENGTHS[np.frombuffer(control, np.uint8, -(-(upto - at) // 4), at // 4)]
        sizes = sizes.ravel()[:upto - at]
        ends = np.cumsum(sizes) + start
        begins, start = ends - sizes, int(ends[-1])
        ranks = raw[begins].astype(np.uint32)
        for more in range(1, int(sizes.max())):
            longer = sizes > more
            ranks[longer] |= raw[begins[longer] + more].astype(np.uint32) << np.uint32(8 * more)
        result[at:upto] = listed[ranks]
    return result


def write_file(folder: str, doc_ids: list[int | None], coded: list[bytes]) -> tuple[str, int]:
    """Write documents, each given as little-endian 32-bit ids; the path and number of ids."""
    ids = np.frombuffer(b"".join(coded), "<u4")
    listed, control, data = pack(ids)
    path, out = files.create(folder, ".ids")
    with out:
        out.write(MAGIC + np.array([len(doc_ids), len(ids), len(listed)], "<u8").tobytes())
        out.write(np.array([NO_ID if d is None else d for d in doc_ids], "<i8").tobytes())
        out.write(np.array([len(c) // 4 for c in coded], "<u8").tobytes())
        out.write(listed.tobytes() + control)
        out.write(data)
    return path, len(ids)


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, in the order they were written."""
    with files.open_to_read(path) as stream:
        raw = stream.read()
    if raw[:8] != MAGIC:
        raise ValueError(f"{path} is not a file of ranked token ids")
    docs, count, ranks = map(int, np.frombuffer(raw, "<u8", 3, 8))
    doc_ids = np.frombuffer(raw, "<i8", docs, 32).tolist()
    ends = np.cumsum(np.frombuffer(raw, "<u8", docs, 32 + 8 * docs)).astype(np.int64)
    at = 32 + 16 * docs
    listed = np.frombuffer(raw, "<u4", ranks, at)
    at += 4 * ranks
    data = at + -(-count // 4)
    ids = unpack(listed, raw[at:data], raw[data:], count)
    for doc_id, part in zip(doc_ids, np.split(ids, ends[:-1])):
        yield (None if doc_id == NO_ID else doc_id), part


class IdEncoder:
    """Encodes with the tokenizer of one file, loaded once by each Python worker."""

    loaded: dict[str, Pieces] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # in a text, their names are plain text
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level vocabularies write every byte as one character.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token)

    @classmethod
    def load(cls, path: str) -> Pieces:
        if path not in cls.loaded:
            cls.loaded[path] = Pieces(cls(path).convert, PIECES_KEPT)
        return cls.loaded[path]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def convert(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece; those that start a word go through the tokenizer in long runs."""
        starts_word = [p[:1] == " " and p[1:2].strip() != "" for p in pieces]
        words = [p for p, starts in zip(pieces, starts_word) if starts]
        runs = [words[i:i + RUN_PIECES] for i in range(0, len(words), RUN_PIECES)]
        in_words = []
        for run, ids in zip(runs, self._encode(["".join(run) for run in runs])):
            raw, ends = ids.tobytes(), np.cumsum([len(p.encode()) for p in run])
            cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()
            in_words += [raw[a:b] for a, b in zip([0, *cuts], cuts)]
        others = self._encode([p for p, starts in zip(pieces, starts_word) if not starts])
        words, others = iter(in_words), (ids.tobytes() for ids in others)
        return [next(words) if starts else next(others) for starts in starts_word]


def write_ids(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode all texts and write them to files in ascending order of ``doc_id``.

    Every document ends with id 0; null texts count as empty, null ids come first.
    Returns the files: ``path``, ``part`` and ``number`` (their order), ``n_ids``.  Only files
    listed there belong to the result: a lost task may leave others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = IdEncoder.load(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        part, number, doc_ids, coded, size = TaskContext.get().partitionId(), 0, [], [], 0

        def flush() -> pa.RecordBatch:
            path, n = write_file(folder, doc_ids, coded)
            return pa.RecordBatch.from_pydict({"path": [path], "part": [part], "number": [number],
                                               "n_ids": [n]})
        for batch in batches:
            texts = encoder.join(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                doc_ids.append(doc_id)
                coded.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= IDS_A_FILE:
                    yield flush()
                    number, doc_ids, coded, size = number + 1, [], [], 0
        if doc_ids:
            yield flush()

    ordered = (docs.select(F.col("doc_id").cast("bigint"),
                           F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return settled(ordered.mapInArrow(run, "path string, part bigint, number bigint, n_ids bigint"))


def read_ids(written: DataFrame) -> DataFrame:
    """Read files back: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "first"))):
                rows = [(doc_id, len(ids), zlib.crc32(ids.tobytes()))
                        for doc_id, ids in read_file(path)]
                doc_ids, sizes, sums = map(list, zip(*rows))
                starts = start + np.cumsum([0, *sizes[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    located = written.withColumn("first", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    return located.select("path", "first").repartition(max(written.count(), 1)).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, tables_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as ranked token ids and report what the files hold."""
    folder = work_path(spark, "token_ids", fresh=True)
    written = write_ids(read_table(spark, tables_dir, "documents"),
                        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", folder)
    result = settled(read_ids(written))
    files.remove_made(folder)
    return result
