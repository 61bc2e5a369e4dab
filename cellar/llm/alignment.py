"""Align the tokens of two tokenizers over the same texts, and count which tokens correspond.

Both tokenizers cut a text into runs of bytes. Each one's ends are marked among the bytes. Where both have
a mark, the two id lists are cut into groups that cover the same bytes, and inside a group every pair of
overlapping tokens is a link.

Neither vocabulary has a token that goes on after a space inside it, so words parted by a single space
are aligned alone, and only once for all texts of a slice, a run of texts of bounded length. A slice also
asks for the count of each of its distinct links once, and not for every text or word that has it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from cellar.llm.batches import map_texts
from cellar.llm.bpe import slices
from cellar.workspace import stored

SPACE = "▁"
SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")  # the space comes first, as searching for it is fast


@dataclass
class Aligned:
    """Alignments of several pieces of text, one after the other.

    ``sizes`` has the A tokens, B tokens and groups of every piece, ``spelled`` its groups as text, and
    ``links`` those of all pieces, an A id above a B id, which end at ``ends``.
    """

    sizes: np.ndarray
    spelled: list[bytes | None]
    links: np.ndarray
    ends: np.ndarray


class Aligner:
    """Aligns byte-level BPE tokens (A) with SentencePiece tokens (B) that fall back to bytes."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = np.zeros(self.a.get_vocab_size(), np.int64)
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = len(token)  # one character stands for each byte
        self.b_spelled = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            one = bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
            self.b_spelled.append(one)
        self.b_bytes = np.array(list(map(len, self.b_spelled)))
        # An id as text, before another of its group and as the last of it, for A and then for B.
        ids = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"]
        self.ids = pa.array(ids + [f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;"])

    def parts(self, text: str | None) -> list[str]:
        """The pieces of a text that are aligned alone; each stands behind one more space."""
        return SINGLE_SPACE.split(text) if text else []

    def align(self, pieces: list[str], at_once: int = 20_000) -> Aligned:
        """Align all pieces; those that the tokens do not spell have no groups and None as text."""
        done = [self._align(pieces[i : i + at_once]) for i in range(0, len(pieces), at_once)]
        if not done:
            return Aligned(np.zeros((0, 3), np.int64), [], np.empty(0, np.int64), np.zeros(1, np.int64))
        lengths = np.concatenate([np.diff(d.ends) for d in done])
        return Aligned(
            np.concatenate([d.sizes for d in done]),
            [text for d in done for text in d.spelled],
            np.concatenate([d.links for d in done]),
            np.append(0, np.cumsum(lengths)),
        )

    def _align(self, pieces: list[str]) -> Aligned:
        texts = [" " + piece for piece in pieces]
        a_lists = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b_lists = self.b.encode(pieces, num_threads=1)
        spelled = [b"".join(map(self.b_spelled.__getitem__, ids)) for ids in b_lists]
        wrong = [i for i, (text, found) in enumerate(zip(texts, spelled)) if text.encode("utf-8", "replace") != found]
        for i in wrong:
            a_lists[i], b_lists[i] = [], []
        a_sizes, b_sizes = (np.array(list(map(len, lists))) for lists in (a_lists, b_lists))
        a, b = (np.fromiter(chain.from_iterable(lists), np.int64) for lists in (a_lists, b_lists))
        a_ends, b_ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])

        a_marks, b_marks = np.zeros((2, max(a_ends[-1:].sum(), b_ends[-1:].sum()) + 1), bool)
        a_marks[a_ends] = b_marks[b_ends] = True
        common = np.flatnonzero(a_marks & b_marks)
        a_cuts, b_cuts = (np.searchsorted(ends, common, "right") for ends in (a_ends, b_ends))

        # Within a group, every end of either tokenizer closes the overlap of one token with another.
        closed = np.flatnonzero(a_marks | b_marks)
        links = a[np.searchsorted(a_ends, closed)] << 32 | b[np.searchsorted(b_ends, closed)]

        # A group is written as its A ids, then its B ids.
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_cuts - 1] = b_last[b_cuts - 1] = 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(np.append(0, b_cuts)[:-1], np.diff(a_cuts, prepend=0))] = 2 * a + a_last
        b_first = 2 * len(self.a_bytes)
        order[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = b_first + 2 * b + b_last
        written = self.ids.take(pa.array(order))
        text = (written.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        places = np.frombuffer(written.buffers()[1], np.int32)[np.append(0, np.cumsum(a_sizes + b_sizes))].tolist()
        spelled = [text[start:end] for start, end in zip(places, places[1:])]
        for i in wrong:
            spelled[i] = None

        piece_ends = np.append(0, np.cumsum(_sums(self.a_bytes[a], np.append(0, np.cumsum(a_sizes)))))
        groups = np.searchsorted(common, piece_ends, "right")
        sizes = np.stack([a_sizes, b_sizes, np.diff(groups)], 1)
        return Aligned(sizes, spelled, links, np.searchsorted(closed, piece_ends, "right"))

    def measure(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """What a slice of texts keeps until the counts over all texts are known.

        Distinct pieces and distinct links are numbered within the slice. ``text_pieces`` has the piece
        numbers of all texts, ``piece_links`` the link numbers of all pieces, each with its ends.
        """
        number: defaultdict[str, int] = defaultdict(count().__next__)
        parted = [list(map(number.__getitem__, self.parts(text))) for text in texts]
        found = self.align(list(number))
        wrong = {i for i, text in enumerate(found.spelled) if text is None}
        if wrong:
            parted = [[] if wrong.intersection(pieces) else pieces for pieces in parted]
        text_pieces = np.fromiter(chain.from_iterable(parted), np.int64)
        text_ends = np.cumsum([0, *map(len, parted)])
        pairs, piece_links = np.unique(found.links, return_inverse=True)
        digests = [
            hashlib.sha256(b"".join(map(found.spelled.__getitem__, pieces))[:-1]).hexdigest() if pieces else ""
            for pieces in parted
        ]
        owner = np.repeat(np.arange(len(texts)), np.diff(text_ends))
        owner, piece = np.divmod(_distinct(owner * max(len(number), 1) + text_pieces), max(len(number), 1))
        spans = np.diff(found.ends)[piece]
        at = np.arange(spans.sum()) + np.repeat(found.ends[piece] - np.cumsum(spans) + spans, spans)
        held = _distinct(np.repeat(owner, spans) * max(len(pairs), 1) + piece_links[at])
        return {
            "sizes": _sums(found.sizes[text_pieces], text_ends),
            "digests": digests,
            "pairs": pairs,
            "holders": np.bincount(held % max(len(pairs), 1), minlength=len(pairs)),
            "text_pieces": text_pieces,
            "text_ends": text_ends,
            "piece_links": piece_links,
            "piece_ends": found.ends,
        }


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct numbers in order; sorting them takes less time than the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` between consecutive ends."""
    totals = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, 0, dtype=np.int64)])
    return totals[ends[1:]] - totals[ends[:-1]]


def _load(byte_bpe_file: str, piece_file: str) -> tuple[str, bytes]:
    with open(byte_bpe_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        return a.read(), b.read()


def align_texts(docs: DataFrame, byte_bpe_file: str, piece_file: str) -> DataFrame:
    """The aligned groups of every text: doc_id, groups.

    ``groups`` has the ids of both tokenizers as ``a1,a2|b1;a3|b2,b3``. It is empty for null and empty
    texts, and for those that the tokens do not spell, such as texts with the character U+2581.
    """
    files = docs.sparkSession.sparkContext.broadcast(_load(byte_bpe_file, piece_file))
    made: list[Aligner] = []

    def spell(aligner: Aligner, text: str | None) -> str:
        found = aligner.align(aligner.parts(text)).spelled
        return "" if None in found else b"".join(found)[:-1].decode()

    def convert(texts: list[str | None]) -> list[list[str]]:
        if not made:
            made.append(Aligner(*files.value))
        return [[spell(made[0], text) for text in texts]]

    return map_texts(docs, convert, "groups string")


INDEXES = ["text_pieces", "text_ends", "piece_links", "piece_ends"]


def count_links(docs: DataFrame, byte_bpe_file: str, piece_file: str, slice_size: int = 4_000_000) -> DataFrame:
    """How the tokens of every text correspond, judged by all texts.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best, count_sum and groups_sha256, the digest
    of what ``align_texts`` gives. The count of a link is the number of rows that hold it. ``count_sum``
    adds it up over a text's links, and ``n_best`` has those of which no other link of the same A token
    has a higher count. Texts without groups have zeros and no digest. Repeated rows count each.

    A slice has ``slice_size`` characters, or one longer text, which bounds what a task holds at a time.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast(_load(byte_bpe_file, piece_file))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner, at = aligner or Aligner(*files.value), 0
            for texts in slices([text or "" for text in batch.column(1).to_pylist()], slice_size):
                found = aligner.measure(texts)
                columns = {
                    "doc_ids": batch.column(0).slice(at, len(texts)),
                    **{name: pa.array(found["sizes"][:, i]) for i, name in enumerate(("n_a", "n_b", "n_groups"))},
                    **{name: pa.array(found[name]) for name in ("digests", "pairs", "holders")},
                }
                row = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()]
                row += [pa.array([found[name].astype(np.int32).tobytes()], pa.binary()) for name in INDEXES]
                yield pa.RecordBatch.from_arrays(row, [*columns, *INDEXES])
                at += len(texts)

    numbers = "n_a array<long>, n_b array<long>, n_groups array<long>"
    schema = f"doc_ids array<{kind}>, {numbers}, digests array<string>, pairs array<long>, holders array<long>"
    made = docs.select("doc_id", "text").mapInArrow(measure, ", ".join([schema, *(f"{name} binary" for name in INDEXES)]))
    measured = stored(made.withColumn("slice", F.monotonically_increasing_id()), "aligned-slices", rows_at_once=4)

    held = measured.select("slice", F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "held"))
    held = held.select("slice", "at", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("holders"))
    totals = held.groupBy("pair").agg(F.sum("holders").alias("total"))
    totals = totals.withColumn("a", F.shiftright("pair", 32))
    highest = totals.groupBy("a").agg(F.max("total").alias("highest"))
    counts = totals.join(highest, "a").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = held.join(counts, "pair").groupBy("slice").agg(
        F.sort_array(F.collect_list(F.struct("at", "total", "best"))).alias("found")
    )
    answers = answers.select("slice", F.col("found.total").alias("totals"), F.col("found.best").alias("best"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts, text_ends, links, piece_ends = (
                    np.frombuffer(batch.column(name)[row].as_buffer(), np.int32) for name in INDEXES
                )
                totals, best = (batch.column(name)[row].values for name in ("totals", "best"))
                if totals is None:
                    values = np.empty((0, 3), np.int64)
                else:
                    totals, best = totals.to_numpy(), best.to_numpy(zero_copy_only=False)
                    values = np.stack([np.ones(len(totals), np.int64), best, totals], 1)[links]
                sums = _sums(_sums(values, piece_ends)[texts], text_ends)
                columns = [batch.column(name)[row].values for name in ("doc_ids", "n_a", "n_b", "n_groups")]
                columns += [*map(pa.array, sums.T.copy()), batch.column("digests")[row].values]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kinds = [kind, *["long"] * 6, "string"]
    kept = measured.drop("pairs", "holders").join(answers, "slice", "left")
    return kept.mapInArrow(add_up, ", ".join(f"{name} {k}" for name, k in zip(names, kinds)))
