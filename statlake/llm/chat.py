"""Chat formatting at token level: conversations to token ids with a loss mask, and back.

A turn reads ``<|turn|>role<|text|>text<|end|>``. The three marks are reserved
ids above the tokenizer's own, so no text can produce one. Segments are encoded
one by one and the marks are set between them. In the rendered text the marks
are strings; where a turn's own text holds such a string, or a control string of
another common template, a backslash goes behind its first character, behind
any that stand there already. Taking one away again restores the text.

Rows of a conversation follow ``turn``, ties by role, then text; repeated rows
are turns of their own. Null roles and texts count as empty; rows without a
``conv_id`` form one conversation. A conversation is one training example, so
its turns meet in one row; those rows are spread over all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm import bpe

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
# Strings that steer widespread chat templates.
CONTROLS = (*MARKS, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
ANY_CONTROL = "|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROLS)
PLAIN = re.compile(ANY_CONTROL)
ESCAPED = re.compile(ANY_CONTROL.replace(r"\\*", r"\\+"))


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return PLAIN.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda found: found[0][1:], text)


class ChatFormat:
    """The template over one byte-level BPE file."""

    def __init__(self, path: str):
        self.bpe = bpe.load(path)
        first = len(self.bpe.bytes)
        self.turn, self.text, self.end = self.marks = tuple(range(first, first + len(MARKS)))

    def assemble(self, turns: list[tuple[str, str]], learned: frozenset[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a conversation, and a mask that is 1 on the texts of ``learned`` roles."""
        encoded = self.bpe.encode([escape(x) for turn in turns for x in turn])
        segments, counted = [], []
        for role, _ in turns:
            segments += [[self.turn], next(encoded), [self.text], next(encoded), [self.end]]
            counted += [False, False, False, role in learned, False]
        ends = np.cumsum([len(s) for s in segments])
        begins = ends - [len(s) for s in segments]
        change = np.zeros(int(ends[-1]) + 1 if segments else 1, dtype=np.int32)
        np.add.at(change, begins[counted], 1)
        np.subtract.at(change, ends[counted], 1)
        ids = np.concatenate(segments).astype(np.int32) if segments else np.zeros(0, np.int32)
        return ids, np.cumsum(change[:-1], dtype=np.int32)

    def render(self, ids: np.ndarray) -> str:
        """The formatted conversation as text."""
        return "".join(x if isinstance(x, str) else self.bpe.decode(x) for x in self.pieces(ids))

    def pieces(self, ids: np.ndarray) -> Iterator[str | np.ndarray]:
        """Marks as strings, with the ids between them."""
        at = 0
        for mark in np.flatnonzero(ids >= self.turn):
            yield from (ids[at:mark], MARKS[ids[mark] - self.turn])
            at = mark + 1
        yield ids[at:]

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[list[tuple[str, str]], list[str]]:
        """Turns and texts under the mask, as the ids and the mask alone tell them."""
        marks = np.flatnonzero(ids >= self.turn).reshape(-1, len(MARKS))
        text = lambda begin, end: unescape(self.bpe.decode(ids[begin:end]))
        turns = [(text(turn + 1, middle), text(middle + 1, end)) for turn, middle, end in marks]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
        return turns, [text(begin, end) for begin, end in edges.reshape(-1, 2)]


@lru_cache(maxsize=4)
def load(path: str) -> ChatFormat:
    return ChatFormat(path)


def format_conversations(rows: DataFrame, tokenizer: str, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``conv_id``, ``ids`` and ``loss_mask`` per conversation of (conv_id, turn, role, text) rows."""

    @F.pandas_udf("ids array<int>, loss_mask array<int>")
    def assembled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chat, roles = load(tokenizer), frozenset(learned)
        for conversations in batches:
            made = [chat.assemble([(t["role"], t["text"]) for t in turns], roles) for turns in conversations]
            yield pd.DataFrame({"ids": [ids for ids, _ in made], "loss_mask": [mask for _, mask in made]})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", assembled("turns").alias("made")).select("conv_id", "made.*")


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id``, ``turns`` (role, text), ``learned`` texts and ``formatted`` text of formatted conversations."""

    @F.pandas_udf("turns array<struct<role:string,text:string>>, learned array<string>, formatted string")
    def parsed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        chat = load(tokenizer)
        for ids, masks in batches:
            found = [(*chat.read(i, m), chat.render(i)) for i, m in zip(ids, masks, strict=True)]
            yield pd.DataFrame({"turns": [[{"role": r, "text": t} for r, t in turns] for turns, _, _ in found],
                                "learned": [texts for _, texts, _ in found], "formatted": [text for _, _, text in found]})

    return formatted.select("conv_id", parsed("ids", "loss_mask").alias("read")).select("conv_id", "read.*")


def conversation_digests(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation: digests of its turns and of the text under the loss mask, read back from the formatted ids."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_back(format_conversations(rows, tokenizer), tokenizer).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
