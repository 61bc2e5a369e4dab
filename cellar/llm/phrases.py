"""Find phrases whose words occur together more often than their parts suggest.

Every run of words is counted by weighted acyclic automata. A task turns some megabytes of text into
one: its arcs are words, and the weight of a state is how often the words on the way to it occur in a row.
The arcs of one length are made from the sorted runs of that length, which continue the states of the
length before. Each automaton is cut at the same phrases, so that a range of phrases can be united in one
task: shared states are merged and their weights added up.

A phrase is compared with the two parts on either side of a cut. Relating phrases to their parts, and
parts to their weights, is a composition of two relations, for which Spark joins them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cellar.workspace import stored

UNKNOWN_LANGUAGE = "und"

# Lower case for A to Z, a space for a tab, and a line feed for all characters that end a piece.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


@dataclass
class PhraseCounts:
    """A weighted automaton: arc i of a level leads from state ``parents[i]`` of the level above to state i.

    ``words`` is sorted and numbered from 1. Arcs are sorted by parent and word, so states are in the
    order of their phrases, compared word by word.
    """

    words: list[bytes]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # parents, word numbers, weights

    def below(self, phrase: list[bytes]) -> list[int]:
        """How many states of each level have a phrase below the equally long start of ``phrase``."""
        found, at, equal = [], 0, True
        for depth, (parents, words, _) in enumerate(self.levels):
            low, high = np.searchsorted(parents, [at, at + 1])
            equal = equal and depth < len(phrase)
            word = bisect_left(self.words, phrase[depth]) + 1 if equal else 0
            at = low + int(np.searchsorted(words[low:high], word))
            equal = equal and at < high and words[at] == word and self.words[word - 1] == phrase[depth]
            found.append(at)
        return found

    def part(self, start: list[int], end: list[int]) -> PhraseCounts | None:
        """The states from ``start`` to ``end`` of each level, and those on the way to them without weight."""
        levels, needed = [], 0
        for depth in reversed(range(len(self.levels))):
            parents, words, weights = self.levels[depth]
            first, last = start[depth], max(end[depth], needed)
            needed = int(parents[last - 1]) + 1 if last > first else 0
            weights = weights[first:last].copy()
            weights[max(end[depth] - first, 0) :] = 0
            levels.append((parents[first:last] - (start[depth - 1] if depth else 0), words[first:last], weights))
        levels.reverse()
        if not len(levels[0][0]):
            return None
        used = np.unique(np.concatenate([words for _, words, _ in levels]))
        renamed = [(parents, np.searchsorted(used, words) + 1, weights) for parents, words, weights in levels]
        return PhraseCounts([self.words[i - 1] for i in used], renamed)

    def packed(self) -> dict[str, bytes | list[int]]:
        """The automaton as bytes; parents as steps, since most follow each other."""
        numbers = [np.concatenate([np.diff(parents, prepend=0) for parents, _, _ in self.levels])]
        numbers += [np.concatenate([level[i] for level in self.levels]) for i in (1, 2)]
        arcs = np.concatenate(numbers[:2]).astype(np.int32).tobytes() + numbers[2].astype(np.int64).tobytes()
        return {
            "words": b" ".join(self.words),
            "sizes": [len(parents) for parents, _, _ in self.levels],
            "arcs": pa.compress(arcs, "zstd", asbytes=True),
        }

    @staticmethod
    def unpacked(words: bytes, sizes: list[int], arcs: bytes) -> PhraseCounts:
        n, cuts = sum(sizes), np.cumsum(sizes)[:-1]
        arcs = pa.decompress(arcs, n * 16, "zstd", asbytes=True)
        steps, numbers = np.frombuffer(arcs, np.int32, 2 * n).astype(np.int64).reshape(2, n)
        weights = np.frombuffer(arcs, np.int64, n, n * 8)
        parents = [np.cumsum(part) for part in np.split(steps, cuts)]
        return PhraseCounts(words.split(b" "), list(zip(parents, np.split(numbers, cuts), np.split(weights, cuts))))

    def frequent(self, least: int) -> Iterator[tuple[str, int, int]]:
        """(phrase, number of words, weight) of every state with a weight of ``least`` or more."""
        for depth, (_, _, weights) in enumerate(self.levels):
            at = chosen = np.flatnonzero(weights >= least)
            spelled = []
            for parents, words, _ in reversed(self.levels[: depth + 1]):
                spelled.append(words[at])
                at = parents[at]
            for numbers, weight in zip(zip(*reversed(spelled)), weights[chosen]):
                yield b" ".join([self.words[i - 1] for i in numbers]).decode("utf-8", "replace"), depth + 1, int(weight)


def count_phrases(texts: list[bytes], longest: int) -> PhraseCounts | None:
    """Automaton of all runs of up to ``longest`` words within the pieces of the texts, or None without words."""
    plain = b" \n ".join([text.translate(PLAIN).replace(b"\n", b" \n ") for text in texts]).split(b" ")
    words = sorted(set(plain).difference([b"", b"\n"]))
    if not words:
        return None
    number = {word: i for i, word in enumerate(words, 1)} | {b"\n": 0, b"": -1}
    ids = np.fromiter(map(number.__getitem__, plain), np.int64, len(plain))
    del plain
    ids = np.append(ids[ids >= 0], np.zeros(longest, np.int64))
    levels, at, state = [], np.flatnonzero(ids), np.int64(0)
    for depth in range(longest):
        runs = state * (len(words) + 1) + ids[at + depth]
        arcs, state, weights = np.unique(runs, return_inverse=True, return_counts=True)
        levels.append((*np.divmod(arcs, len(words) + 1), weights))
        goes_on = ids[at + depth + 1] > 0 if depth + 1 < longest else np.zeros(len(at), bool)
        at, state = at[goes_on], state[goes_on]
    return PhraseCounts(words, levels)


def unite(parts: list[PhraseCounts]) -> PhraseCounts:
    """One automaton with the states of all parts; the weights of equal phrases are added up."""
    words = sorted(set().union(*(part.words for part in parts)))
    number = {word: i for i, word in enumerate(words, 1)}
    renamed = [np.array([0, *map(number.__getitem__, part.words)]) for part in parts]
    states, levels = [np.zeros(1, np.int64)] * len(parts), []
    for depth in range(len(parts[0].levels)):
        level = [part.levels[depth] for part in parts]
        runs = [s[parents] * (len(words) + 1) + r[w] for s, r, (parents, w, _) in zip(states, renamed, level)]
        arcs, state = np.unique(np.concatenate(runs), return_inverse=True)
        weights = np.zeros(len(arcs), np.int64)
        np.add.at(weights, state, np.concatenate([w for _, _, w in level]))
        levels.append((*np.divmod(arcs, len(words) + 1), weights))
        states = np.split(state, np.cumsum([len(run) for run in runs])[:-1])
    return PhraseCounts(words, levels)


def _range_bounds(texts: DataFrame, ranges: int, spots: int = 20_000) -> list[tuple[str, list[bytes]]]:
    """Sorted (lang, phrase) at which ranges of phrases begin, from short snippets of about ``spots`` texts.

    They only even out the work of the tasks.
    """
    n = texts.count()
    spot = F.pmod(F.xxhash64("text"), F.greatest(F.length("text"), F.lit(1))) + 1
    snippet = F.col("text").substr(spot.cast("int"), F.lit(60)).cast("binary").alias("snippet")
    found = []
    for row in texts.sample(min(1.0, spots / max(n, 1)), seed=1).select("lang", snippet).collect():
        words = bytes(row.snippet).translate(PLAIN).split(b" ", 1)[-1].split(b"\n")[0].split()
        if words:
            found.append((row.lang, words[:5]))
    found.sort(key=lambda x: (x[0].encode(), x[1]))
    return [found[len(found) * i // ranges] for i in range(1, ranges)] if len(found) >= ranges else []


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5, shard_size: int = 10_000_000) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more: lang, phrase, size, n.

    Counts are exact and by language; a null one is ``und``. ``size`` is the number of words. Rows of
    size 0 add up to the number of all words of a language. A task holds automata of ``shard_size``
    characters, and later those of one range of phrases.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text").where("text != ''")
    bounds = _range_bounds(texts, ranges)

    def deal(lang: str, shard: list[bytes]) -> Iterator[pa.RecordBatch]:
        counts = count_phrases(shard, longest)
        if counts is None:
            return
        none, everything = [0] * longest, [len(parents) for parents, _, _ in counts.levels]
        first = sum(name.encode() < lang.encode() for name, _ in bounds)
        cuts = [none, *(counts.below(phrase) for name, phrase in bounds if name == lang), everything]
        for i, (start, end) in enumerate(zip(cuts, cuts[1:]), first):
            if start != end and (part := counts.part(start, end)):
                yield pa.RecordBatch.from_pylist([{"range": i, "lang": lang, **part.packed()}], dealt)

    dealt = pa.schema(
        [
            ("range", pa.int32()),
            ("lang", pa.string()),
            ("words", pa.binary()),
            ("sizes", pa.list_(pa.int32())),
            ("arcs", pa.binary()),
        ]
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        room = shard_size
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting.setdefault(lang, []).append(text)
                room -= len(text)
                if room < 0:
                    for name, shard in waiting.items():
                        yield from deal(name, shard)
                    waiting, room = {}, shard_size
        for name, shard in waiting.items():
            yield from deal(name, shard)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[PhraseCounts]] = {}
        arcs: dict[str, int] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                _, lang, *packed = (column[i].as_py() for column in batch.columns)
                parts.setdefault(lang, []).append(PhraseCounts.unpacked(*packed))
                arcs[lang] = arcs.get(lang, 0) + sum(packed[1])
                if arcs[lang] > 2_000_000:
                    parts[lang], arcs[lang] = [unite(parts[lang])], 0
        for lang, several in parts.items():
            united = unite(several)
            rows = [("", 0, int(united.levels[0][2].sum())), *united.frequent(least)]
            columns = [pa.array(values) for values in zip(*rows)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), *columns], ["lang", "phrase", "size", "n"])

    shards = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        build, "range int, lang string, words binary, sizes array<int>, arcs binary"
    )
    return shards.repartitionById(ranges, F.col("range")).mapInArrow(add_up, "lang string, phrase string, size long, n long")


def _words(first: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, n), " ")


def _exact(*factors: str) -> Column:
    """Product of counts of up to 15 digits, as a decimal, which no such product exceeds."""
    product = F.col(factors[0]).cast("decimal(15,0)")
    for factor in factors[1:]:
        product = product * F.col(factor).cast("decimal(15,0)")
    return product


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    Texts are put in lower case (A to Z) and cut into pieces at punctuation and line ends. ``a`` counts a
    phrase of two words or more, ``l`` and ``r`` its two parts and ``n`` all words of the language. The score
    1000 a n / (l r), rounded down, is that of the cut at which it is lowest, the first of equal ones. A
    phrase that only ever occurs within a longer one is left out. Equal scores are ranked by ``a``, then
    by phrase. Null texts are empty, repeated rows count each, and an empty table has no phrases.
    """
    counts = stored(phrase_counts(docs, least, longest), "phrase-counts")
    all_words = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.where("size > 0").select("lang", "phrase", "size", F.col("n").alias("a"))
    phrases = known.where("size > 1")

    longer = phrases.where("size > 2").select(
        "lang",
        F.explode(F.array(_words(1, F.col("size").cast("int") - 1), _words(2, F.col("size").cast("int") - 1))).alias("phrase"),
        F.col("a").alias("longer_a"),
    )
    within = longer.groupBy("lang", "phrase").agg(F.max("longer_a").alias("longer_a"))
    alone = phrases.join(within, ["lang", "phrase"], "left").where("longer_a is null or longer_a < a")

    cut = F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("cut")
    cuts = alone.select("lang", "phrase", "size", "a", cut)
    cuts = cuts.withColumn("first", _words(1, F.col("cut"))).withColumn("rest", _words(F.col("cut") + 1, F.col("size").cast("int")))
    left = known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    parts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(all_words, "lang")
    thousandfold = (_exact("a", "n") * F.lit(1000)).cast("decimal(38,0)")
    scored = parts.withColumn("score", F.call_function("div", thousandfold, _exact("l", "r")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score")
