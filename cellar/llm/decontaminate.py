"""Find benchmark passages in training texts, even where single words were changed.

Fixed masks, the spaced seeds, each read six words out of a stretch and ignore the positions between
them. Hashes of the words that a mask reads are joined between benchmark and training texts, so a
changed word hides a passage from a mask only where the mask looks. The masks are chosen so that up to
two changed words in thirteen never hide a passage from both. Benchmark items too short for that are also
looked up by their halves, one of which a single changed word leaves whole, and those that allow no
change as a whole. Around every hit the two texts are laid
side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellar.llm.rolling import mix, word_hashes
from cellar.workspace import materialize

# Word positions that each seed reads. Any two changed words in thirteen leave one of them a hit.
MASKS = ((0, 1, 2, 4, 8, 10), (0, 1, 4, 5, 6, 7))
WINDOW = 13
CHANGED = 2
# Items of fewer words are looked up by runs of words too: a changed word can hide them from both masks.
SHORT = 11
FILTER_BITS = 24

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def normal_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text in lower case without ASCII punctuation."""
    plain = (text or "").lower().encode("utf-8", "replace").translate(None, _PUNCTUATION)
    return word_hashes(plain.split())


def short_runs(size: int) -> list[tuple[int, int]]:
    """First word and length of the runs by which an item of ``size`` words is looked up."""
    if not 0 < size < SHORT:
        return []
    half = size // 2
    return [(0, half), (half, size - half)] if CHANGED * size // WINDOW else [(0, size)]


def seeds(words: np.ndarray, runs: Iterable[int] = ()) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each mask, and runs of each length in ``runs``, start positions and the hash of the words read there."""
    found = []
    masks = [*enumerate(MASKS), *((len(MASKS) + length, tuple(range(length))) for length in runs)]
    for number, mask in masks:
        n = max(0, len(words) - mask[-1])
        code = np.full(n, number + 1, np.uint64)
        for offset in mask:
            code = mix(code + words[offset : offset + n])
        found.append((np.arange(n), code))
    return found


def item_seeds(words: np.ndarray) -> list[tuple[int, int]]:
    """Hash and start of everything by which a benchmark item is looked up."""
    found = [(int(c), int(i)) for at, code in seeds(words) for i, c in zip(at, code.view(np.int64))]
    for first, length in short_runs(len(words)):
        _, code = seeds(words[first : first + length], [length])[-1]
        found.append((int(code.view(np.int64)[0]), first))
    return found


def _hit_regions(words: np.ndarray, known: np.ndarray, runs: Iterable[int]) -> list[tuple[int, int, list[dict]]]:
    """Stretches of a text around seeds that the benchmark may hold: first word, end, seeds."""
    hits = []
    for at, code in seeds(words, runs):
        slot = (code >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        there = np.flatnonzero(known[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
        hits.append((at[there], code[there]))
    at, code = (np.concatenate(x) for x in zip(*hits))
    if not len(at):
        return []
    order = np.argsort(at, kind="stable")
    at, code = at[order], code[order].view(np.int64)
    regions = []
    for run in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > WINDOW) + 1):
        first, end = max(0, int(at[run[0]]) - WINDOW), int(at[run[-1]]) + 2 * WINDOW
        regions.append((first, end, [{"code": int(code[i]), "at": int(at[i])} for i in run]))
    return regions


def overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """First word, length and equal words of the overlap of two word arrays at one alignment.

    Word i of ``item`` is held against word i + shift of ``text``. Words count if they lie in a
    stretch of WINDOW words, or the whole item if that is shorter, with at most CHANGED differences
    (in proportion for a shorter item). Without such a stretch there is no overlap.
    """
    size = min(WINDOW, len(item))
    allowed = CHANGED * size // WINDOW
    first, end = max(0, -shift), min(len(item), len(text) - shift)
    if end - first < size:
        return None
    equal = text[first + shift : end + shift] == item[first:end]
    total = np.append(0, np.cumsum(equal))
    good = np.flatnonzero(total[size:] - total[:-size] >= size - allowed)
    if not len(good):
        return None
    start, stop = int(good[0]), int(good[-1]) + size
    return start + first + shift, stop - start, int(equal[start:stop].sum())


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in training texts: doc_id, item_id, first_word, n_words, n_equal.

    One row for each document and item that share a passage, with the place in the document of the
    best match. ``docs`` has doc_id and text, ``benchmark`` has item_id and text. Null and empty texts
    match nothing. Items of up to six words match unchanged only. Repeated rows do not repeat results. A bitmap of fixed size tells the scan of
    the documents which seeds the benchmark may have; only those take part in the join.
    """
    spark = docs.sparkSession
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    doc_kind = docs.schema["doc_id"].dataType.simpleString()

    def list_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [normal_words(text) for text in batch.column(1).to_pylist()]
            found = [item_seeds(w) for w in words]
            kind = pa.list_(pa.struct([("code", pa.int64()), ("at", pa.int32())]))
            listed = pa.array([[{"code": c, "at": i} for c, i in f] for f in found], kind)
            lists = pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, listed], ["item_id", "item", "seeds"])

    seed_kind = "seeds array<struct<code: bigint, at: int>>"
    items = benchmark.select("item_id", "text").distinct().mapInArrow(
        list_items, f"item_id {item_kind}, item array<bigint>, {seed_kind}"
    )
    items = materialize(items.withColumn("item_row", F.monotonically_increasing_id()))
    sizes = items.select(F.size("item").alias("n")).where(F.col("n") < SHORT).distinct().collect()
    runs = sorted({length for row in sizes for _, length in short_runs(row["n"])})
    listed_seeds = items.select("item_row", F.inline("seeds")).withColumnRenamed("at", "item_at")
    slots = listed_seeds.select(F.shiftrightunsigned("code", 64 - FILTER_BITS).alias("slot")).distinct()
    known = np.zeros(1 << FILTER_BITS, bool)
    known[slots.toArrow()["slot"].to_numpy()] = True
    bitmap = spark.sparkContext.broadcast(np.packbits(known, bitorder="little"))

    def list_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region = [("words", pa.list_(pa.int64())), ("first", pa.int32())]
        kinds = [*region, ("seeds", pa.list_(pa.struct([("code", pa.int64()), ("at", pa.int32())])))]
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = normal_words(text)
                for first, end, listed in _hit_regions(words, bitmap.value, runs):
                    rows.append(row)
                    found.append((words[first:end].view(np.int64), first, listed))
            if rows:
                columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*found), kinds)]
                names = ["doc_id", *(name for name, _ in kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names)

    regions = docs.select("doc_id", "text").mapInArrow(
        list_regions, f"doc_id {doc_kind}, words array<bigint>, first int, {seed_kind}"
    )
    regions = materialize(regions.withColumn("region", F.monotonically_increasing_id()))
    hits = regions.select("region", "first", F.inline("seeds")).join(listed_seeds, "code")
    shift = (F.col("at") - F.col("first") - F.col("item_at")).alias("shift")
    aligned = hits.select("region", "item_row", shift).distinct()

    @F.pandas_udf("first_word int, n_words int, n_equal int")
    def compare(words, item, shift):
        import pandas as pd

        found = [overlap(w, i, s) or (None, None, None) for w, i, s in zip(words, item, shift)]
        return pd.DataFrame(found, columns=["first_word", "n_words", "n_equal"]).astype("Int32")

    pairs = (
        aligned.join(regions.select("region", "doc_id", "words", "first"), "region")
        .join(items.select("item_row", "item_id", "item"), "item_row")
        .select("doc_id", "item_id", "first", compare("words", "item", "shift").alias("match"))
        .where("match.n_equal is not null")
    )
    place = F.struct("match.n_equal", -(F.col("first") + F.col("match.first_word")), "match.n_words")
    best = pairs.groupBy("doc_id", "item_id").agg(F.max(place).alias("best"))
    return best.select(
        "doc_id",
        "item_id",
        (-F.col("best.col2")).cast("long").alias("first_word"),
        F.col("best.n_words").cast("long").alias("n_words"),
        F.col("best.n_equal").cast("long").alias("n_equal"),
    )
