"""Chat formatting: conversations as one training text each, with a loss mask over its tokens.

A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside roles and texts, every ``<|`` gets
a backslash between the two characters, and where backslashes stand there already, one more. So no
text can pose as a control string, and dropping one backslash restores it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END), re.S)

FORMATTED = (
    "formatted string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<array<int>>"
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> str:
    """One text for all (role, text) turns."""
    return "".join(f"{START}{escape(r)}{MIDDLE}{escape(t)}{END}" for r, t in turns)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_texts(formatted: str, loss_spans: list[list[int]]) -> list[str]:
    """The texts that a model is trained to write, read back from the character spans of the mask."""
    return [unescape(formatted[start:end]) for start, end in loss_spans]


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([START, MIDDLE, END])
    return tokenizer


def mask_tokens(formatted: str, offsets: np.ndarray, role: str) -> tuple[np.ndarray, list[list[int]]]:
    """Which tokens lie in a text of ``role``, and the character spans that these tokens cover.

    ``offsets`` holds the first and last-plus-one character of each token. The turns' text spans are
    in order, so the turn of a token is found by binary search. Control strings are single tokens,
    hence no token reaches over the edge of a text.
    """
    spans = [m.span(2) for m in _TURN.finditer(formatted) if unescape(m[1]) == role and m[2]]
    if not spans or not len(offsets):
        return np.zeros(len(offsets), bool), []
    starts, ends = np.array(spans).T
    turn = np.searchsorted(starts, offsets[:, 0], "right") - 1
    masked = (turn >= 0) & (offsets[:, 1] <= ends[turn])
    first = np.flatnonzero(masked & np.append(True, (turn[1:] != turn[:-1]) | ~masked[:-1]))
    last = np.flatnonzero(masked & np.append((turn[1:] != turn[:-1]) | ~masked[1:], True))
    return masked, np.column_stack([offsets[first, 0], offsets[last, 1]]).tolist()


def format_chats(turns: DataFrame, tokenizer_file: str, loss_role: str = "assistant") -> DataFrame:
    """Format whole conversations: conv_id, formatted, token_ids, loss_mask, loss_spans.

    ``turns`` has a row a turn: conv_id, turn, role, text. Turns are ordered by number; where numbers
    tie or are null, by role and text. A null role or text is empty, and rows with a null conv_id
    form one conversation. ``loss_mask`` marks the tokens of the texts of ``loss_role``;
    ``loss_spans`` has their character ranges in ``formatted``, one for each such text that is not
    empty. The control strings get the token ids after the vocabulary. One task holds a
    conversation at a time, and conversations are the unit that is spread.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = turns.sparkSession.sparkContext.broadcast(file.read())
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns")
    )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            texts = [render([(t["role"], t["text"]) for t in chat]) for chat in batch.column(1).to_pylist()]
            rows = []
            for formatted in texts:
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                offsets = np.array(encoded.offsets, int).reshape(-1, 2)
                rows.append((encoded.ids, *mask_tokens(formatted, offsets, loss_role)))
            ids, masks, spans = zip(*rows) if rows else ((), (), ())
            columns = [
                batch.column(0),
                pa.array(texts, pa.string()),
                pa.array(ids, pa.list_(pa.int32())),
                pa.array(masks, pa.list_(pa.bool_())),
                pa.array(spans, pa.list_(pa.list_(pa.int32()))),
            ]
            names = ["conv_id", "formatted", "token_ids", "loss_mask", "loss_spans"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(convert, f"conv_id {kind}, {FORMATTED}")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, to compare them with their source.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars, all read
    back from the formatted text and the loss spans.
    """

    @F.pandas_udf("n_turns long, turns string, loss string")
    def read(formatted, spans):
        import pandas as pd

        turns = formatted.map(read_turns)
        return pd.DataFrame(
            {
                "n_turns": turns.map(len),
                "turns": turns.map(lambda x: "".join(f"{role}\n{text}\n" for role, text in x)),
                "loss": ["".join(loss_texts(t, [list(x) for x in s])) for t, s in zip(formatted, spans)],
            }
        )

    found = formatted.select("conv_id", "formatted", read("formatted", "loss_spans").alias("read"))
    return found.select(
        "conv_id",
        "read.n_turns",
        F.sha2("read.turns", 256).alias("turns_sha256"),
        F.length("read.loss").cast("long").alias("loss_chars"),
        F.sha2("read.loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
