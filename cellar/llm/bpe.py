"""Byte-level BPE: texts to token ids and back.

The vocabulary file is the JSON of a byte-level BPE tokenizer. A text is split into words, and the
bytes of each word are merged. Short words of like length are merged side by side in one array:
every row holds the parts of a word and, beside them, the merge rank of each adjacent pair. A round
finds the lowest rank of each row by scanning, deletes that boundary, and looks up only the two
neighbouring ranks again. A row leaves the array when none of its pairs can merge.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

# The word pattern of byte-level BPE vocabularies; white space is spelled out as Unicode has it.
WORD = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)

NO_RANK = 1 << 30


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes follow in order from U+0100.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(shown))
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary, merges and added tokens of one tokenizer file.

    ``short_word`` is the longest word, in bytes, that is merged by scanning. ``cached_words``
    bounds the memory for words whose ids are remembered; neither changes a result.
    """

    def __init__(self, definition: dict, short_word: int = 64, cached_words: int = 300_000):
        byte_of = _printable_bytes()
        vocab = definition["model"]["vocab"]
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for i, token in self.bytes_of.items():
            if len(token) == 1:
                self.byte_ids[token[0]] = i
        pairs = [m.split(" ") if isinstance(m, str) else m for m in definition["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.rank_order = np.argsort(keys)
        self.pair_keys = keys[self.rank_order]
        self.added = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = "(" + "|".join(map(regex.escape, longest_first)) + ")"
        self.short_word = short_word
        self.cached_words = cached_words
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the strings of added tokens become their own ids."""
        return self.encode_batch([text])[0]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Words are looked up once for the whole batch."""
        pieces = [self._pieces(text) for text in texts]
        if len(self.known) > self.cached_words:
            self.known.clear()
        self._learn(set().union(*pieces).difference(self.known))
        ids_of = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, p)), np.int32) for p in pieces]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def _pieces(self, text: str) -> list[str]:
        """Cut a text into pieces that encode alone: a word always begins at a single space."""
        if self.added and any(token in text for token in self.added):
            parts = regex.split(self.added_pattern, text)
            return [x for p in parts for x in ([p] if p in self.added else self._pieces(p))]
        if "  " in text:
            return WORD.findall(text)
        first, *rest = text.split(" ")
        return [first, *(" " + piece for piece in rest)]

    def _learn(self, pieces: set[str]) -> None:
        """Make the ids of every piece known."""
        words_of, known = {}, self.known
        for piece in pieces:
            if piece in self.added:
                known[piece] = np.int32(self.added[piece]).tobytes()
            elif piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                words_of[piece] = (piece,)
            else:
                words_of[piece] = WORD.findall(piece)
        words = list(set().union(*words_of.values()).difference(known))
        known.update(zip(words, self._merge([w.encode("utf-8", "replace") for w in words])))
        for piece, parts in words_of.items():
            if piece not in known:
                known[piece] = b"".join(map(known.__getitem__, parts))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, or NO_RANK. The id -1 pads short rows."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (right >= 0), self.rank_order[at], NO_RANK)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Ids, as int32 bytes, of words: merge the pair of lowest rank, leftmost first, to the end."""
        out = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        for same in np.split(order, np.flatnonzero(np.diff(lengths[order] // 4)) + 1):
            if not len(same):
                continue
            width = int(lengths[same[-1]])
            if width > self.short_word:
                for i in same:
                    out[i] = np.array(self._merge_long(words[i]), np.int32).tobytes()
                continue
            text = b"".join(words[i].ljust(width, b"\0") for i in same)
            parts = self.byte_ids[np.frombuffer(text, np.uint8)].reshape(-1, width)
            parts[np.arange(width) >= lengths[same, None]] = -1
            for rows, ids in self._merge_rows(parts):
                ends = (ids >= 0).sum(1) * 4
                for row, line, end in zip(same[rows], ids.astype(np.int32), ends):
                    out[row] = line.tobytes()[:end]
        return out

    def _merge_rows(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge all rows side by side; yields (row numbers, ids) as rows are finished."""
        rows = np.arange(len(parts))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while ranks.shape[1]:
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(rows)), at]
            if (done := lowest == NO_RANK).any():
                yield rows[done], parts[done]
                rows, parts, ranks = rows[~done], parts[~done], ranks[~done]
                at, lowest = at[~done], lowest[~done]
                if not len(rows):
                    return
            line = np.arange(len(rows))
            parts[line, at] = self.merged[lowest]
            kept = np.ones(parts.shape, bool)
            kept[line, at + 1] = False
            parts = parts[kept].reshape(len(rows), -1)
            ranks = ranks[kept[:, 1:]].reshape(len(rows), -1)
            has = at > 0
            i, k = line[has], at[has]
            ranks[i, k - 1] = self._ranks(parts[i, k - 1], parts[i, k])
            has = at < ranks.shape[1]
            i, k = line[has], at[has]
            ranks[i, k] = self._ranks(parts[i, k], parts[i, k + 1])
        yield rows, parts

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges from a heap, since rescanning a very long word takes quadratic time."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and (right := after[left]) >= 0:
                pair = np.array(parts[left]), np.array(parts[right])
                if (rank := int(self._ranks(*pair))) < NO_RANK:
                    heapq.heappush(heap, (rank, left, parts[left], parts[right]))

        for left in range(len(parts) - 1):
            offer(left)
        while heap:
            rank, left, *pair = heapq.heappop(heap)
            right = after[left]
            if right < 0 or [parts[left], parts[right]] != pair:
                continue
            parts[left], parts[right], after[left] = int(self.merged[rank]), -1, after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part >= 0]


def load_codec(tokenizer_file: str) -> BytePairCodec:
    with open(tokenizer_file, encoding="utf-8") as file:
        return BytePairCodec(json.load(file))


def slices(texts: list[str], size: int = 1_500_000) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``size`` characters, or one text where it is longer."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield texts[start:i]
            start, total = i, 0
        total += len(text)
    if texts[start:]:
        yield texts[start:]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text: doc_id, token_ids. Null and empty texts get an empty array.

    Rows are independent, so repeated rows give repeated results. The vocabulary, whose size the
    file fixes, is broadcast once.
    """
    codec = docs.sparkSession.sparkContext.broadcast(load_codec(tokenizer_file))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices([text or "" for text in batch.column(1).to_pylist()]):
                ids = codec.value.encode_batch(texts)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                doc_ids = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([doc_ids, lists], ["doc_id", "token_ids"])
                at += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(convert, f"doc_id {kind}, token_ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Texts of token ids: the columns of ``encoded`` and ``text``, which replaces any such column.

    A null array gives an empty text. An id outside the vocabulary is an error.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(load_codec(tokenizer_file))

    @F.pandas_udf("string")
    def text(ids):
        return ids.map(lambda x: codec.value.decode([] if x is None else x.tolist()))

    return encoded.withColumn("text", text("token_ids"))
