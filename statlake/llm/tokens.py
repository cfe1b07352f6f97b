"""Exact token counts for whole documents, very long ones included.

Words of ordinary documents are counted once and remembered. A huge document is
encoded in chunks that overlap. Two neighbouring chunks are joined where both
put a token at the same character right after white space: this kind of
tokenizer drops white space, and no token or rule reaches across it, so from
there on both chunks must read as the whole text does. Where an overlap holds
no such place it is widened, at last over the whole chunk.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statlake.llm.bpe import grouped

GAPS = " \t\n\r"
WORDS = re.compile(f"[^{GAPS}]+")
KNOWN_WORDS = 500_000


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """One tokenizer per Python worker and file, whose texts are neither cut nor padded."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    parts = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("a b", "a", "b")]
    if parts[0] != parts[1] + parts[2]:
        raise ValueError(f"{path}: white space is part of its tokens")
    return tokenizer


def token_starts(tokenizer: Tokenizer, text: str, start: int, end: int) -> np.ndarray:
    """Where the tokens of ``text[start:end]`` begin in ``text``."""
    offsets = tokenizer.encode(text[start:end], add_special_tokens=False).offsets
    return np.array([begin for begin, _ in offsets], dtype=np.int64) + start


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a text that is encoded ``chunk`` characters at a time."""
    total, start, end = 0, 0, min(chunk, len(text))
    starts = token_starts(tokenizer, text, start, end)
    while end < len(text):
        width, border = overlap, None
        while border is None and end - width > start:
            ahead = min(len(text), end + chunk)
            following = token_starts(tokenizer, text, end - width, ahead)
            shared = np.intersect1d(starts, following[following < end])
            border = next((p for p in shared[::-1] if p > end - width and text[p - 1] in GAPS), None)
            width *= 2
        if border is None:  # nothing in the whole chunk to join at: take a chunk twice as long
            end = min(len(text), 2 * end - start)
            starts = token_starts(tokenizer, text, start, end)
        else:
            total += int((starts < border).sum())
            start, end, starts = int(border), ahead, following[following >= border]
    return total + len(starts)


def token_count(text: Column, tokenizer: str, chunk: int = 65_536, overlap: int = 1_024) -> Column:
    """Number of tokens of ``text`` under a word-level BPE ``tokenizers`` file, without added special tokens.

    Texts over ``chunk`` characters are encoded in chunks with ``overlap`` characters in common.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library, known = load(tokenizer), {}
        for texts in batches:
            counts: list[int] = []
            for group in grouped(texts):
                words = [WORDS.findall(t) if len(t) <= chunk else None for t in group]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = list({w for found in words if found for w in found} - known.keys())
                known.update(zip(new, map(len, library.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                counts += [count_in_chunks(library, t, chunk, overlap) if found is None
                           else sum(map(known.__getitem__, found)) for t, found in zip(group, words, strict=True)]
            yield pd.Series(counts, dtype="int64")

    return count(text)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2_048) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(text, tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
