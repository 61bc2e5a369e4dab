"""Phrase mining, source mixing and tokenizer alignment against brute force, on texts made up here."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellar import workspace
from cellar.llm import alignment, mixing, phrases

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
COLUMNS = "doc_id long, source string, lang string, text string, size string, total string, n string"
FEW = ["red", "apple", "pie", "Apple", "é😀", "x\x00y", "it's", "of", "the"]


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(FEW) + rng.choice([" "] * 9 + ["  ", "\t", ", ", ".\n", "\r\n", " \n "]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, repeated rows and ids, empty, very long and odd texts, clashing names."""
    texts = [invented(i, 60) for i in range(30)] + [invented(100, 4_000), None, "", " \n\t", "!!", "x" * 3_000, "a▁b", " a ", "<|endoftext|> <s>"]
    rows = [(i, f"s{i % 4}", ("aa", "bb")[i % 3 > 0], t) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, None, None, texts[5]), (None, None, None, None), (3, "empty", "aa", "")]
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def brute_collocations(rows, least: int, top: int) -> Counter:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = row["lang"] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row["text"] or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    want = Counter()
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {(p[i:j], a) for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in common.items():
            if (p, a) not in parts:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            want[lang, rank, phrase.decode(), -a, left, right, total[lang], -score] += 1
    return want


def test_collocations_equal_brute_force(docs, none):
    for least, top in ((3, 50), (20, 2000)):
        found = Counter(map(tuple, phrases.collocations(docs, least, top=top).collect()))
        assert found == brute_collocations(docs.collect(), least, top) and found
    assert phrases.collocations(none).isEmpty()


def test_ranges_of_phrases_hold_every_count_once():
    texts = [invented(i, 300).encode() for i in range(8)]
    whole = phrases.count_phrases(texts, 5)
    bounds = [[b"apple"], [b"apple", b"of", b"nothing"], [b"of", b"the", b"pie", b"red", b"of"], [b"zz"]]
    cuts = [[0] * 5, *map(whole.below, bounds), [len(parents) for parents, _, _ in whole.levels]]
    parts = [part for start, end in zip(cuts, cuts[1:]) if (part := whole.part(start, end))]
    spelled = [x for part in parts for x in phrases.PhraseCounts.unpacked(*part.packed().values()).frequent(1)]
    assert len(parts) > 2 and sorted(spelled) == sorted(whole.frequent(1))
    shards = phrases.unite([phrases.count_phrases([text], 5) for text in texts])
    assert sorted(shards.frequent(1)) == sorted(whole.frequent(1))


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 999_999_999_989, 899_999_999_999_983, 999_999_999_999, 1_000_000_000_039
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    product = (phrases._exact("a", "n") * F.lit(1000)).cast("decimal(38,0)")
    assert row.select(F.call_function("div", product, phrases._exact("l", "r"))).first()[0] == 1000 * a * n // (left * right)


def test_targets_equal_repeated_sharing(spark, docs, none):
    rng = random.Random(4)
    for sizes in ([10, 10, 10], [1, 100, 1000, 5], [0, 7], [0], [rng.randrange(5_000) for _ in range(20)]):
        rows = [(f"s{i:02}", n) for i, n in enumerate(sizes)]
        weights = [1 + i % 3 for i in range(len(sizes))]
        want, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
        while open_:
            level = left / sum(weights[i] for i in open_)
            full = {i for i in open_ if 3 * sizes[i] <= level * weights[i]}
            for i in full or open_:
                want[i] = min(3 * sizes[i], level * weights[i])
            left -= sum(want[i] for i in full)
            open_ = open_ - full if full else set()
        df = mixing.repeating_weights(spark.createDataFrame(rows, "source string, source_size long"), [1, 2, 3])
        found = {r["source"]: r["target"] for r in mixing.share_targets(df, 3).collect()}
        assert [found[s] for s, _ in rows] == pytest.approx(want)
    assert mixing.plan_mix(none, [1, 2, 3]).isEmpty()


def test_a_mix_repeats_documents_at_the_rate_of_their_source(spark, docs):
    texts = [(i, ("big", "small", None)[i % 10 if i % 10 < 2 else 2], "word " * (1 + i % 7)) for i in range(6_000)]
    df = spark.createDataFrame(texts, "doc_id long, source string, text string")
    plan = mixing.plan_mix(df, [1, 2, 3])
    taken = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    for row in taken.collect():
        assert row["taken"] == pytest.approx(row["target"], rel=0.06)
    assert Counter(map(tuple, plan.collect())) == Counter(map(tuple, mixing.plan_mix(df.repartition(7), [1, 2, 3]).collect()))
    assert mixing.take_mix(plan).count() == plan.agg(F.sum("copies")).first()[0]
    odd = mixing.plan_mix(docs, [1, 2, 3]).collect()
    assert Counter(r["doc_id"] for r in odd) == Counter(r["doc_id"] for r in docs.collect())
    assert all(r["size"] == len((r["text"] or "").encode().split()) and 0 <= r["copies"] <= 3 for r in odd)


def brute_groups(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups of tokens that cover the same bytes, from the offset of every byte."""
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False)
    a_ends = np.cumsum([len(token) for token in ids.tokens])
    b_ids = b.encode(text)
    spelled = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(spelled) != (" " + text).encode():
        return []
    b_ends = np.cumsum([len(x) for x in spelled])
    found, start = [], 0
    for end in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
        inside = [(ends > start) & (ends <= end) for ends in (a_ends, b_ends)]
        found.append((np.array(ids.ids)[inside[0]].tolist(), np.array(b_ids)[inside[1]].tolist(), a_ends[inside[0]], b_ends[inside[1]], start))
        start = end
    return found


def test_aligned_tokens_equal_brute_force(docs, none):
    a, b = Tokenizer.from_file(BYTE_BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    texts, holders = [], Counter()
    for row in docs.collect():
        groups, links = brute_groups(row["text"], a, b), []
        for a_ids, b_ids, a_ends, b_ends, start in groups:
            a_starts, b_starts = [start, *a_ends[:-1]], [start, *b_ends[:-1]]
            links += [
                (x, y)
                for x, x_start, x_end in zip(a_ids, a_starts, a_ends)
                for y, y_start, y_end in zip(b_ids, b_starts, b_ends)
                if x_start < y_end and y_start < x_end
            ]
        holders.update(set(links))
        spelled = ";".join(f"{','.join(map(str, g[0]))}|{','.join(map(str, g[1]))}" for g in groups)
        texts.append((row["doc_id"], sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links, spelled))
    highest = Counter()
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    want = Counter(
        (*row, len(links), sum(holders[k] == highest[k[0]] for k in links), sum(holders[k] for k in links))
        for *row, links, _ in texts
    )
    for size in (500, 4_000_000):
        found = alignment.count_links(docs, BYTE_BPE, PIECES, slice_size=size)
        assert Counter(tuple(r)[:-1] for r in found.collect()) == want
    spelled = Counter(map(tuple, alignment.align_texts(docs, BYTE_BPE, PIECES).collect()))
    assert spelled == Counter((row[0], row[-1]) for row in texts)
    assert alignment.count_links(none, BYTE_BPE, PIECES).isEmpty()


def test_few_aligned_slices_are_held_at_once(docs, monkeypatch):
    """A slice takes megabytes, so a task must not write or read all of its slices together."""
    kept = []

    def stored(*args, **options):
        kept.append(workspace.stored(*args, **options))
        return kept[-1]

    monkeypatch.setattr(alignment, "stored", stored)
    alignment.count_links(docs.coalesce(1), BYTE_BPE, PIECES, slice_size=500)
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in kept[0].inputFiles()]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(groups) > 20 and max(groups) <= 4
