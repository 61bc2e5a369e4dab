"""Keep one occurrence of every line, where lines that differ in little count as the same.

Lines are compared as sequences of words in lower case, whatever white space and punctuation part them.
Equal lines are grouped first. Distinct lines are similar if few enough words have to be changed, added or
left out to turn one into the other. Similar lines form connected groups, of which the first occurrence stays.

Each change breaks two pairs of neighbouring words at most. If all lines sort their word pairs in the
same order, similar lines therefore share one among the first few, one more than changes can break.
Lines are joined on these, so no similar lines are missed. Long words come first in that order, as
they are rare; the order affects the cost, not the result.

Large groups of variants of one line are connected first, by comparing each line with the smallest
that shares one of its first three pairs. Then only lines that are not yet connected are compared with
each other. Pairs are compared by short codes of their words first, and those that may be similar by
wide codes, for which the lines are read from the texts again. Where many lines share a word pair but are
not similar, the cost grows with the square of their number. All work is done by built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cellar.llm.components import connected_components
from cellar.workspace import stored


def _long(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


TOP = 1 << 63


def line_words(line: Column) -> Column:
    """Words of a line in lower case; punctuation and white space part them.

    A line of punctuation only counts as parted by white space, so that rules and bullets differ.
    """
    lower = F.lower(line)
    words = F.array_remove(F.split(lower, r"[\p{Punct}\p{IsPunctuation}\p{IsWhite_Space}]+"), "")
    return F.when(F.size(words) > 0, words).otherwise(F.array_remove(F.split(lower, r"\s+"), ""))


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _split(numbers: Sequence[Column], width: int, wider: int) -> list[Column]:
    """Spread lanes of ``width`` bits over more numbers with lanes of ``wider`` bits.

    With lanes of w bits, lane j of number i belongs to bit w * j + i of a hash.
    """
    mask = _long(sum((1 << width) - 1 << at for at in range(0, 64, wider)))
    return [F.shiftrightunsigned(x, at).bitwiseAND(mask) for at in range(0, wider, width) for x in numbers]


def _add_up(values: Column, numbers: Callable[[Column], list[Column]], start: list[Column]) -> Column:
    """Sums of the ``numbers`` of each value, as fields c0, c1 and so on.

    All are kept with their top bit inverted, so that a full top lane is no overflow of a signed number.
    """

    def named(columns: Sequence[Column]) -> Column:
        return F.struct(*(x.alias(f"c{i}") for i, x in enumerate(columns)))

    def add(total: Column, value: Column) -> Column:
        return named([total[f"c{i}"] + x for i, x in enumerate(numbers(value))])

    return F.aggregate(values, named([x.bitwiseXOR(_long(TOP)) for x in start]), add)


def _fields(total: Column, n: int) -> list[Column]:
    return [total[f"c{i}"].bitwiseXOR(_long(TOP)) for i in range(n)]


def fingerprint(hashes: Column) -> Column:
    """The bits that are set in over half of an array of 64-bit hashes.

    Fifteen hashes are counted in lanes of four bits, 255 in lanes of eight and all in lanes of 32, so
    that adding a hash takes four additions. The widest lanes start at a value from which more than
    half of the hashes reach the lane's top bit.
    """
    zero = _long(0)

    def places(first: Column, n: int, step: int) -> Column:
        return F.sequence(first, F.greatest(first, F.least(first + (n - 1), F.size(hashes) - 1)), F.lit(step))

    def fifteen(first: Column) -> Column:
        return _add_up(places(first, 15, 1), lambda at: _split([F.get(hashes, at)], 1, 4), [zero] * 4)

    def many(first: Column) -> Column:
        parts = F.transform(places(first, 255, 15), fifteen)
        return _add_up(parts, lambda part: _split(_fields(part, 4), 4, 8), [zero] * 8)

    parts = F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - 1, F.lit(0)), F.lit(255)), many)
    short_of_half = (F.lit((1 << 31) - 1) - F.shiftright(F.size(hashes), 1)).cast("long")
    start = short_of_half.bitwiseOR(F.shiftleft(short_of_half, 32))
    total = _add_up(parts, lambda part: _split(_fields(part, 8), 8, 32), [start] * 32)

    def top_bits(total: Column) -> Column:
        bits = zero
        for i, count in enumerate(_fields(total, 32)):
            over_half = F.shiftrightunsigned(count, 31).bitwiseAND(_long(1 << 32 | 1))
            bits = bits.bitwiseOR(F.shiftleft(over_half, i))
        return bits

    return F.transform(F.array(total), top_bits)[0]


def _changes(size: Column, similarity: float) -> Column:
    """Most changed words that leave lines similar, the longer of which has ``size`` words."""
    return F.floor((1 - similarity) * size + 1e-9).cast("int")


def _word_pairs(words: Column) -> Column:
    """Numbers for the distinct pairs of neighbouring words, those of long words first."""

    def number(a: Column, b: Column) -> Column:
        length = F.shiftrightunsigned(a, 58) + F.shiftrightunsigned(b, 58)
        return F.shiftleft(126 - length, 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(a, b), 8))

    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.sort_array(F.array_distinct(F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), number)))


ODD = ["odd0", "odd1", "odd2", "odd3"]


def _odd_words(words: Column, quarter: int) -> Column:
    """Which of 64 groups of words, in one quarter of all words, occur an odd number of times."""

    def flip(bits: Column, word: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", _long(1), word.bitwiseAND(_long(63)).cast("int")))

    here = F.filter(words, lambda word: word.bitwiseAND(_long(3 << 6)) == _long(quarter << 6))
    return F.aggregate(here, _long(0), flip)


def _text_key(doc_id: Column, text: Column) -> Column:
    """Tells texts apart, also those that share an id or have none."""
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text"))


def distinct_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every distinct line that has a word: line, first (doc, at), codes, pairs, odd0 to odd3.

    ``line`` is a hash of the words, ``doc`` the key of a text and ``at`` the number of the line in it. ``codes``
    has one of 127 characters for each word; lines are no more similar than these. ``pairs`` has the first word pairs, of
    which similar lines share one. A changed word flips two bits of ``odd0`` to ``odd3`` at most.
    """
    doc = _text_key(F.col("doc_id"), F.col("text")).alias("doc")
    lines = docs.select(doc, F.posexplode(F.split("text", "\n")).alias("at", "raw"))
    words = lines.where(_has_word(F.col("raw"))).select("doc", "at", line_words(F.col("raw")).alias("words"))

    def number(word: Column) -> Column:
        length = F.least(F.octet_length(word), F.lit(63)).cast("long")
        return F.shiftleft(length, 58).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 6))

    hashed = words.select("doc", "at", F.transform("words", number).alias("hashes"))
    code = F.transform("hashes", lambda h: F.char(F.pmod(h, F.lit(127)) + 1))
    broken = F.floor(2 * (1 - similarity) * F.size("hashes") + 1e-9).cast("int")
    fields = {
        "codes": F.array_join(code, ""),
        "pairs": F.slice(_word_pairs(F.col("hashes")), 1, broken + 1),
        **{odd: _odd_words(F.col("hashes"), quarter) for quarter, odd in enumerate(ODD)},
    }
    place = F.struct("doc", "at", *(x.alias(name) for name, x in fields.items()))
    first = hashed.select(F.xxhash64("hashes").alias("line"), place.alias("first"))
    first = first.groupBy("line").agg(F.min("first").alias("first"))
    return first.select("line", F.struct("first.doc", "first.at").alias("first"), *(f"first.{x}" for x in fields))


def _may_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether word counts and odd words, the fields of ``a`` and ``b``, allow lines to be similar."""
    changes = _changes(F.greatest(f"{a}.size", f"{b}.size"), similarity)
    more = F.abs(F.col(f"{a}.size") - F.col(f"{b}.size"))
    flipped = sum(F.bit_count(F.col(f"{a}.{odd}").bitwiseXOR(F.col(f"{b}.{odd}"))) for odd in ODD)
    return (more <= changes) & (flipped + more <= 2 * changes)


def _changes_at_most(a: str, b: str, longer: str, similarity: float) -> str:
    """SQL for whether two texts, a character for each word, are within the changes allowed."""
    changes = f"cast({1 - similarity!r} * {longer} + 1e-9 as int)"
    return f"levenshtein({a}, {b}, {changes}) >= 0"  # -1 stands for more changes


# Characters below the first surrogate, which stand for words.
CHARACTERS = 0xD700


def _characters(words: str, shift: int) -> Column:
    """A text with one of 55,000 characters for each word, taken from its hash from bit ``shift`` on."""

    def code(word: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(word), shift)
        return F.lpad(F.hex(F.pmod(bits, F.lit(CHARACTERS)) + 1), 4, "0")

    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-16BE")


def _similar(pairs: DataFrame, lines: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of lines whose word edit similarity is high enough.

    Short codes show which pairs may be similar. Their lines are cut from the texts again and compared by
    two independent wide codes for each word. Both must agree, so different words all but never pass as one.
    """
    coded = lines.select("line", "codes", "first")
    a, b = (coded.select(F.col("line").alias(x), F.col("codes").alias(f"{x}_codes")) for x in "ab")
    longer = "greatest(length(a_codes), length(b_codes))"
    near = pairs.join(a, "a").join(b, "b").where(_changes_at_most("a_codes", "b_codes", longer, similarity))
    near = stored(near.select("a", "b"), "near-lines")

    wanted = near.select(F.col("a").alias("line")).union(near.select("b")).distinct()
    places = coded.join(wanted, "line").groupBy("first.doc").agg(F.collect_list(F.struct("line", "first.at")).alias("cut"))
    keyed = docs.select(_text_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    same = (F.col("key.text") == F.col("doc.text")) & F.col("key.doc_id").eqNullSafe(F.col("doc.doc_id"))
    cut = keyed.join(places, same).select(F.split("text", "\n").alias("lines"), F.explode("cut").alias("cut"))
    words = cut.select("cut.line", line_words(F.get("lines", F.col("cut.at"))).alias("words"))
    wide = words.select("line", _characters("words", 0).alias("low"), _characters("words", 32).alias("high"))
    wide = stored(wide.groupBy("line").agg(F.first("low").alias("low"), F.first("high").alias("high")), "wide-codes")

    a, b = (wide.select(F.col("line").alias(x), F.struct("low", "high").alias(f"{x}_wide")) for x in "ab")
    longer = "greatest(length(a_wide.low), length(b_wide.low))"
    both = near.join(a, "a").join(b, "b")
    for half in ("low", "high"):
        both = both.where(_changes_at_most(f"a_wide.{half}", f"b_wide.{half}", longer, similarity))
    return both.select("a", "b")


# The lists of all word pairs take several times the room of the texts, so they are joined in this many parts.
PARTS = 4


def similar_lines(lines: DataFrame, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links a, b that connect the similar ones among the distinct lines of texts (see ``distinct_lines``)."""
    if not 2 / 3 < similarity <= 1:
        raise ValueError("similarity must be over 2/3 and at most 1")
    fields = ["line", F.length("codes").alias("size"), *ODD]
    listed = lines.select(F.struct(*fields).alias("a"), F.explode(F.slice("pairs", 1, 3)).alias("key"))
    smallest = F.first("a").over(Window.partitionBy("key").orderBy("a.line"))
    tops = listed.select("a", smallest.alias("b")).where("a.line != b.line")
    pairs = tops.where(_may_be_similar("a", "b", similarity)).select(F.col("a.line").alias("a"), F.col("b.line").alias("b"))
    joined = stored(_similar(stored(pairs.distinct(), "line-pairs"), lines, docs, similarity), "similar-lines")
    groups = stored(connected_components(joined).withColumnRenamed("node", "line"), "line-groups")
    apart = (F.col("a.component") < F.col("b.component")) & _may_be_similar("a", "b", similarity)
    met = None
    for part in range(PARTS):
        keys = F.filter("pairs", lambda key: F.pmod(key, F.lit(PARTS)) == part).alias("keys")
        grouped = lines.select(keys, *fields).join(groups, "line", "left")
        component = F.coalesce("component", "line").alias("component")
        some = grouped.select(F.explode("keys").alias("key"), component, "line", "size", *ODD)
        both = some.alias("a").join(some.alias("b"), (F.col("a.key") == F.col("b.key")) & apart)
        both = stored(both.select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct(), "line-pairs")
        met = both if met is None else met.union(both)
    return joined.union(_similar(met.distinct(), lines, docs, similarity))


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Texts with one occurrence of each group of similar lines, and n_lines and n_removed.

    The occurrence in the smallest doc_id stays, and there the first. Lines without a word stay where
    they are and are not counted in ``n_lines``. Null texts stay null. Rows with equal id and text count as
    one document and get equal results; other rows with the same id, or none, are documents of their own. The columns of ``docs`` named in ``carry`` are returned
    too; the results replace any of the same name.
    """
    lines = stored(distinct_lines(docs, similarity), "distinct-lines")
    groups = connected_components(similar_lines(lines, docs, similarity)).withColumnRenamed("node", "line")
    rooted = lines.select("line", "first").join(groups, "line", "left")
    kept = rooted.groupBy(F.coalesce("component", "line").alias("root")).agg(F.min("first").alias("first"))
    places = kept.groupBy("first.doc").agg(F.collect_list("first.at").alias("kept"))
    carried = [c for c in carry if c not in ("text", "n_lines", "n_removed")]
    key = _text_key(F.col("doc_id"), F.col("text")).alias("key")
    texts = docs.select(key, F.split("text", "\n").alias("lines"), F.struct(*carried).alias("row"))
    same = (F.col("key.text") == F.col("doc.text")) & F.col("key.doc_id").eqNullSafe(F.col("doc.doc_id"))
    joined = texts.join(places, same, "left")
    none = F.array().cast("array<int>")
    places_kept = joined.select("row", "lines", F.coalesce("kept", none).alias("kept"))
    left = F.filter("lines", lambda x, i: ~_has_word(x) | F.array_contains("kept", i))
    counted = places_kept.select(
        "row",
        F.size(F.filter("lines", _has_word)).alias("n_lines"),
        F.size("lines").alias("n_all"),
        left.alias("left"),
    )
    return counted.select(
        *(F.col("row")[c].alias(c) for c in carried),
        F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        (F.col("n_all") - F.size("left")).cast("long").alias("n_removed"),
        F.array_join("left", "\n").alias("text"),
    )
