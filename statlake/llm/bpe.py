"""Byte-level BPE: encode texts to token ids and back.

Each word is first cut greedily into the longest tokens that match. The cut is
what merging would give exactly when every pair of neighbouring tokens would
also stay apart if merged alone, so all pairs of a batch are tested at once in
NumPy, and only words with a failing pair are merged step by step.

Null texts count as empty and give no tokens; equal texts give equal ids. Texts
of any length are encoded whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
# A token never reaches from a non-space character into white space, so texts may be cut there.
PIECES = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# Latin words with closing punctuation: most pieces, whose words need no further rules.
LATIN = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,;:!?]*)")
KNOWN_PIECES = 500_000
GROUP_CHARS = 1_000_000
NEVER = np.iinfo(np.int64).max


def grouped(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts, null as empty, in groups of about a million characters: what is handled at once stays bounded."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(text or "")
        if size > GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


class ByteBpe:
    """Encoder and decoder for a ``tokenizers`` file with a byte-level BPE model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.words = self.library.pre_tokenizer
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.size = max(vocab.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([vocab[m[side]] for m in merges], dtype=np.int64) for side in (0, 1))
        made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        if len(np.unique(made)) != len(made):
            raise ValueError(f"{path}: a token is made by more than one merge")
        self.left, self.right, self.rank = (np.full(self.size, -1, dtype=np.int64) for _ in range(3))
        self.left[made], self.right[made], self.rank[made] = left, right, np.arange(len(made))
        order = np.argsort(pairs := left * self.size + right)
        self.pairs, self.pair_rank = np.append(pairs[order], NEVER), np.append(order, NEVER)
        self.specials = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        self.vocab = self._reachable(vocab, made)
        self.longest: dict[str, int] = {}
        for token in self.vocab:
            self.longest[token[:2]] = max(self.longest.get(token[:2], 0), len(token))
        self.letters: dict[int, str] = {}  # how the file writes each byte
        self.bytes = self._token_bytes(vocab)
        self.known: dict[str, bytes] = {}  # ids as packed int32, which take a fraction of a list's memory

    def _reachable(self, vocab: dict[str, int], made: np.ndarray) -> dict[str, int]:
        """The tokens that merging their own characters gives; a cut into others is never right."""
        stays = np.ones(self.size, dtype=bool)
        stays[made] = self.stay_apart(self.left[made], self.right[made], self.rank[made])
        for token in made:
            stays[token] &= stays[self.left[token]] and stays[self.right[token]]
        return {text: token for text, token in vocab.items() if stays[token]}

    def _token_bytes(self, vocab: dict[str, int]) -> list[bytes]:
        """Bytes of each id. Byte-level files write printable bytes as themselves, others from U+0100 on."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(printable))
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.letters = {b: c for c, b in byte.items()}
        table = [b""] * max([self.size, *(i + 1 for i in self.specials.values())])
        for text, token in vocab.items():
            table[token] = bytes(byte[c] for c in text)
        for text, token in self.specials.items():
            table[token] = text.encode()
        return table

    def stay_apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether tokens ``left`` and ``right``, merged from one run of bytes, never join.

        Merging is followed backwards: ``x`` and ``y`` are the tokens that face each
        other across the border, and ``x_ends``, ``y_ends`` the merges that take them
        in. They join if they have a merge that comes before both; of two equal
        merges, the one further left comes first. ``until`` leaves out merges from
        that rank on.
        """
        x, y = left.copy(), right.copy()
        x_ends, y_ends = (np.broadcast_to(until, x.shape).astype(np.int64) for _ in range(2))
        apart, live = np.ones(len(x), dtype=bool), np.arange(len(x))
        while len(live):
            a, b = x[live], y[live]
            key = a * self.size + b
            found = np.searchsorted(self.pairs, key)
            merge = np.where(self.pairs[found] == key, self.pair_rank[found], NEVER)
            joins = (merge < x_ends[live]) & (merge <= y_ends[live]) & (merge < NEVER)
            if not isinstance(until, int):
                joins &= merge < until[live]
            apart[live[joins]] = False
            a_rank, b_rank = self.rank[a], self.rank[b]
            more = ~joins & (np.maximum(a_rank, b_rank) >= 0)
            undo_left = more & (a_rank > b_rank)
            undo_right = more & ~undo_left
            x[live[undo_left]], x_ends[live[undo_left]] = self.right[a[undo_left]], a_rank[undo_left]
            y[live[undo_right]], y_ends[live[undo_right]] = self.left[b[undo_right]], b_rank[undo_right]
            live = live[more]
        return apart

    def longest_match(self, word: str) -> list[int]:
        ids, at, vocab = [], 0, self.vocab
        while at < len(word):
            for end in range(min(len(word), at + self.longest.get(word[at:at + 2], 1)), at, -1):
                if (token := vocab.get(word[at:end])) is not None:
                    break
            else:
                raise ValueError(f"no token for {word[at]!r}")
            ids.append(token)
            at = end
        return ids

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Token ids of distinct words, written in the file's alphabet of bytes."""
        proposed = [self.longest_match(w) for w in words]
        sizes = np.array([len(p) for p in proposed], dtype=np.int64)
        flat = np.fromiter(chain.from_iterable(proposed), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = inner[~self.stay_apart(flat[inner], flat[inner + 1])]
        for w in np.unique(owner[wrong]):
            proposed[w] = [t.id for t in self.library.model.tokenize(words[w])]
        return dict(zip(words, proposed, strict=True))

    def words_in(self, piece: str) -> list[str]:
        """The words that merging never leaves, in the file's alphabet of bytes."""
        if found := LATIN.fullmatch(piece):
            return [w.encode().decode("latin-1").translate(self.letters) for w in found.groups() if w]
        return [w for w, _ in self.words.pre_tokenize_str(piece)]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that aren't known yet; what is known stays bounded."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        cut = {p: self.words_in(p) for p in pieces if p not in self.known}
        ids = self.encode_words(list(set(chain.from_iterable(cut.values()))))
        for piece, words in cut.items():
            self.known[piece] = array("i", chain.from_iterable(ids[w] for w in words)).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each whole text; strings of special tokens become those tokens."""
        for group in grouped(texts):
            cut = [[part if part in self.specials else PIECES.findall(part) for part in self.parts(t)] for t in group]
            self.learn({piece for parts in cut for part in parts if isinstance(part, list) for piece in part})
            for parts in cut:
                packed = [array("i", [self.specials[part]]).tobytes() if isinstance(part, str)
                          else b"".join(map(self.known.__getitem__, part)) for part in parts]
                yield np.frombuffer(b"".join(packed), dtype=np.int32)

    def parts(self, text: str) -> list[str]:
        """The text cut before and after strings of special tokens."""
        return self.special.split(text) if any(s in text for s in self.specials) else [text]

    def decode(self, ids) -> str:
        """The text of the ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """One encoder per Python worker and file."""
    return ByteBpe(path)


def encode(text: Column, tokenizer: str) -> Column:
    """``array<int>`` of token ids of ``text``; ``tokenizer`` is the file's path on every executor."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(tokenizer)
        for texts in batches:
            yield pd.Series(list(bpe.encode(texts)), dtype=object)

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text that ``ids`` stand for, special tokens included."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(tokenizer)
        for rows in batches:
            yield pd.Series([None if r is None else bpe.decode(r) for r in rows], dtype=object)

    return text(ids)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of each document's whole text."""
    return docs.select("doc_id", encode(F.col("text"), tokenizer).alias("ids"))
