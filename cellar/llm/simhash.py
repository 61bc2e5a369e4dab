"""Near-duplicate texts by SimHash fingerprints.

Texts are linked when their 64-bit fingerprints differ in few bits. Each differing bit spoils one
of the eight bytes at most, so linked fingerprints share a guaranteed number of bytes at equal
positions. An inverted index lists fingerprints under the bytes they hold at a few positions at
once, chosen so that any pair with enough shared bytes meets under at least one entry. Pairs that
meet are tallied by shared bytes, those below the guaranteed number are dropped, and the bit
distance of the rest is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from cellar.llm.batches import map_texts
from cellar.llm.components import connected_components
from cellar.workspace import materialize

BYTES = 8
SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, A-Z in lower case, as a signed 64-bit number.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, repeats included. A text
    of fewer words is one shingle. A null text, or one without words, gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, 64)
    set_bits = 2 * bits.sum(0, dtype=np.int64) > n
    return int(np.packbits(set_bits, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Fingerprint of every whole text: doc_id, print (long)."""

    def convert(texts: list) -> list:
        return [[fingerprint(text, shingle) for text in texts]]

    return map_texts(docs, convert, "print long", "binary")


def index_positions(shared: int, size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions such that any ``shared`` positions contain one of the sets."""
    open_sets = set(combinations(range(BYTES), shared))
    choices, chosen = list(combinations(range(BYTES), size)), []
    while open_sets:
        best = max(choices, key=lambda c: sum(set(c) <= set(o) for o in open_sets))
        chosen.append(best)
        open_sets = {o for o in open_sets if not set(best) <= set(o)}
    return chosen


def _byte_mask(positions: tuple[int, ...]) -> int:
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _local_links(entry: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is connected within runs of equal ``entry``: fewer than the members."""
    left, right, step = [], [], 1
    at = np.arange(len(prints) - 1)
    while len(at := at[at + step < len(prints)]) and len(at := at[entry[at] == entry[at + step]]):
        differ = prints[at] ^ prints[at + step]
        shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
        likely = np.flatnonzero(shared >= BYTES - bits)
        near = at[likely[np.bitwise_count(differ[likely]) <= bits]]
        left.append(near)
        right.append(near + step)
        step += 1
    a, b = (np.concatenate(x) if x else np.empty(0, int) for x in (left, right))
    label = np.arange(len(prints))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def near_links(prints: DataFrame, bits: int = 3, block: int = 512) -> DataFrame:
    """Links a, b that connect all distinct values of ``print`` within ``bits`` bits of each other.

    Links implied by others are left out, so their number never exceeds the index entries. An entry
    with more than ``block`` fingerprints is dealt into blocks, and each pair of blocks is compared
    by itself, so no task holds a whole entry.
    """
    if not 0 <= bits <= 4:
        raise ValueError("bits must be from 0 to 4")
    sets = index_positions(BYTES - bits, 4)
    spots = [F.struct(F.lit(i).alias("set"), F.col("print").bitwiseAND(F.lit(_byte_mask(s))).alias("held")) for i, s in enumerate(sets)]
    listed = prints.select("print", F.inline(F.array(*spots)))
    sizes = listed.groupBy("set", "held").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("print"), "blocks").cast("int")
    dealt = (
        listed.join(sizes, ["set", "held"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("set", "held", F.least("own", "other"), F.greatest("own", "other")).alias("entry"), "print")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, found = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            entry = np.append(entry, batch.column(0).to_numpy())
            found = np.append(found, batch.column(1).to_numpy())
            if not len(entry) or entry[0] == entry[-1]:
                continue
            whole = np.searchsorted(entry, entry[-1])
            yield links(entry[:whole], found[:whole])
            entry, found = entry[whole:], found[whole:]
        yield links(entry, found)

    def links(entry: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        a, b = _local_links(entry, found, bits)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return dealt.repartition("entry").sortWithinPartitions("entry").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """Group of near-duplicates of every text: doc_id, fingerprint, component_id.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest doc_id that can be
    reached over links of at most ``bits`` differing bits, the row's own included. Null and empty
    texts have fingerprint 0 and link like any other. Equal fingerprints are handled once, so large
    groups of copies cost one index entry. Repeated rows stay, with equal results.
    """
    prints = materialize(fingerprints(docs, shingle))
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_links(first.select("print"), bits))
    rooted = first.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(smallest, "root").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
