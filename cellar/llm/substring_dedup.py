"""Remove passages that occur more than once, within a text or across texts.

A passage is a run of ``window`` words. Every text is cut into fixed, non-overlapping blocks of half
that length, which serve as the index. Wherever a passage recurs, one of its copies holds a whole
block, so some run of block length in the other copy equals it: probing the index with every such
run finds all places worth a look. Each hit is then extended: of the passages around it, those that
start anywhere else too are repeated, and together they are the maximal exact repeats.

Runs are compared by hash. Texts travel in slices, compressed, and a slice sends all its hashes of one
range to one task in a single row. The task answers each of these rows with the hashes that others
know, so the number of rows follows the slices and not the texts or the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellar.llm.rolling import rolling, word_hashes
from cellar.workspace import stored


def _contained(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _joined(arrays: list[np.ndarray], kind: type = np.uint64) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *arrays])


def _pack(codes: np.ndarray) -> bytes:
    """Sorted codes in little room: the steps between them, compressed byte by byte, as their top bytes repeat."""
    if not len(codes):
        return b""
    steps = np.diff(codes, prepend=codes.dtype.type(0)).view(np.uint8).reshape(-1, codes.itemsize)
    return len(codes).to_bytes(4, "little") + pa.compress(steps.T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, width: str) -> np.ndarray:
    kind = np.dtype(width)
    if not packed:
        return np.empty(0, kind)
    n = int.from_bytes(packed[:4], "little")
    steps = np.frombuffer(pa.decompress(packed[4:], n * kind.itemsize, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(steps.reshape(-1, n).T).view(kind)[:, 0], dtype=kind)


def _slices(docs: DataFrame, size: int) -> DataFrame:
    """Texts in runs of about ``size`` bytes, stored under a number: slice, ids, ends, texts (compressed)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, texts)])
            cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // size)) + 1).tolist(), len(texts)]
            for first, last in pairwise(cuts):
                if first < last:
                    row = [
                        pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), batch.column(0)[first:last]),
                        pa.array([(ends[first : last + 1] - ends[first]).tobytes()], pa.binary()),
                        pa.array([pa.compress(b"".join(texts[first:last]), "zstd", asbytes=True)], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(row, ["ids", "ends", "texts"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    packed = rows.mapInArrow(pack, f"ids array<{kind}>, ends binary, texts binary")
    return stored(packed.withColumn("slice", F.monotonically_increasing_id()), "text-slices")


def _words(ends: pa.Scalar, texts: pa.Scalar) -> list[list[bytes]]:
    """The words of each text in a slice."""
    places = np.frombuffer(ends.as_buffer(), np.int64).tolist()
    whole = pa.decompress(texts.as_buffer(), places[-1], "zstd", asbytes=True) if places[-1] else b""
    return [whole[start:end].split() for start, end in pairwise(places)]


def _known_elsewhere(
    slices: DataFrame, parts: int, width: str, list_codes: Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Hashes of each slice that are known elsewhere: slice, found (array of long).

    ``list_codes`` gives the hashes by which a row is listed and those by which it only seeks. A listed hash
    is found if it is listed twice, a sought one if it is listed at all. A task holds the hashes of one
    range. They are kept to ``width``, since the range is taken from their other bits.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dealt = []
                for codes in list_codes(batch, row):
                    part, codes = (codes >> np.uint64(32)) % np.uint64(parts), codes.astype(width)
                    order = np.lexsort((codes, part)) if width == "uint64" else np.argsort(part << np.uint64(32) | codes)
                    ends = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
                    codes = codes[order]
                    dealt.append([_pack(codes[start:end]) for start, end in pairwise(ends.tolist())])
                used = [i for i in range(parts) if dealt[0][i] or dealt[1][i]]
                if used:
                    numbers = [pa.array(used, pa.int32()), pa.array([batch.column("slice")[row].as_py()] * len(used))]
                    codes = [pa.array([side[i] for i in used], pa.binary()) for side in dealt]
                    yield pa.RecordBatch.from_arrays([*numbers, *codes], ["part", "slice", "listed", "sought"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts_read: dict[int, list[tuple]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                part, number = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                codes = (_unpack(batch.column(i)[row].as_py(), width) for i in (2, 3))
                parts_read.setdefault(part, []).append((number, *codes))
        for part, rows in parts_read.items():
            index, n = np.unique(_joined([listed for _, listed, _ in rows], np.dtype(width)), return_counts=True)
            twice = index[n > 1]
            for number, listed, sought in rows:
                found = np.unique(np.append(listed[_contained(listed, twice)], sought[_contained(sought, index)]))
                if len(found):
                    whole = found.astype(np.int64) | part << 32 if width == "uint32" else found.view(np.int64)
                    lists = pa.ListArray.from_arrays(pa.array([0, len(whole)], pa.int32()), pa.array(whole))
                    yield pa.RecordBatch.from_arrays([pa.array([number]), lists], ["slice", "found"])

    dealt = slices.mapInArrow(deal, "part int, slice long, listed binary, sought binary")
    answers = dealt.repartitionById(parts, F.col("part")).mapInArrow(answer, "slice long, found array<long>")
    return answers.groupBy("slice").agg(F.flatten(F.collect_list("found")).alias("found"))


def remove_repeats(docs: DataFrame, window: int = 35, slice_size: int = 4_000_000) -> DataFrame:
    """Texts without repeated passages: doc_id, n_words, n_removed, text.

    Words are runs of characters other than ASCII white space, compared unchanged. A word goes if it
    lies in a run of ``window`` words that also starts anywhere else in the input, the same text
    included; ``text`` has the words that stay, joined by single spaces. Null and empty texts have
    no words. Repeated rows are copies of each other, so their passages go from all of them.

    ``slice_size`` bounds the bytes of text that a task looks at together, unless one text is longer.
    """
    if window < 3:
        raise ValueError("window must be at least 3 words")
    block = (window + 1) // 2
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    slices = _slices(docs, slice_size)

    def hashed(batch: pa.RecordBatch, row: int) -> list[np.ndarray]:
        texts = _words(batch.column("ends")[row], batch.column("texts")[row])
        return [word_hashes(words) for words in texts if len(words) >= window]

    def blocks(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
        codes = [rolling(hashes, block) for hashes in hashed(batch, row)]
        return _joined([c[::block] for c in codes]), _joined([np.delete(c, np.s_[::block]) for c in codes])

    def passages(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Passages that hold a run of block length known elsewhere, once for each text."""
        known, found = np.unique(batch.column("found")[row].values.to_numpy()), []
        for hashes in hashed(batch, row):
            codes = rolling(hashes, block)
            keys = ((codes >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | codes & np.uint64(0xFFFFFFFF)
            hits = np.append(0, np.cumsum(_contained(keys.view(np.int64), known)))
            reach = window - block + 1
            found.append(np.unique(rolling(hashes, window)[hits[reach:] > hits[:-reach]]))
        return _joined(found), _joined([])

    hits = _known_elsewhere(slices, parts, "uint32", blocks)
    repeated = _known_elsewhere(slices.join(hits, "slice"), parts, "uint64", passages)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts, total, removed = [], [], []
                found = batch.column("found")[row]
                shared = np.unique(found.values.to_numpy()).view(np.uint64) if found.is_valid else _joined([])
                shared = np.sort(shared)
                for words in _words(batch.column("ends")[row], batch.column("texts")[row]):
                    own = rolling(word_hashes(words), window)
                    order = np.sort(own)
                    twice = order[1:][order[1:] == order[:-1]]
                    starts = np.flatnonzero(_contained(own, shared) | _contained(own, twice))
                    edges = np.zeros(len(words) + 1, int)
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    keep = np.cumsum(edges)[:-1] == 0
                    texts.append(b" ".join(compress(words, keep)))
                    total.append(len(words))
                    removed.append(int(len(words) - keep.sum()))
                columns = [batch.column("ids")[row].values, pa.array(total), pa.array(removed), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    kept = slices.join(repeated, "slice", "left").mapInArrow(
        cut, f"doc_id {id_kind}, n_words long, n_removed long, text binary"
    )
    return kept.withColumn("text", F.col("text").cast("string"))
