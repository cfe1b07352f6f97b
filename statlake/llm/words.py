"""Words of whole texts as Arrow arrays, found byte by byte with NumPy.

Every byte of a UTF-8 character outside ASCII is over 0x7F, so which ASCII
characters belong to words decides where they begin and end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def folding(word_characters: str) -> np.ndarray:
    """What each byte becomes in a word: 0 if it belongs to none, and A-Z in lower case.

    All characters outside ASCII belong to words, of ASCII those of ``word_characters`` (lower case).
    """
    folds = np.zeros(256, dtype=np.uint8)
    folds[128:] = np.arange(128, 256)
    for character in word_characters:
        folds[ord(character)] = folds[ord(character.upper())] = ord(character)
    return folds


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start of each text, and one end, in the bytes of all of them; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8)[starts[0]:starts[-1]] if content and len(texts) else np.empty(0, np.uint8)
    return starts - starts[0], data


def find_words(starts: np.ndarray, data: np.ndarray, folds: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Folded words of all texts in order, and where each begins and ends in ``data``."""
    folded = folds[data]
    inside = folded != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    border = starts[(starts > 0) & (starts < len(data))]  # words of two texts don't run into one
    begins[border], ends[border - 1] = inside[border], inside[border - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    offsets = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(folded[inside])])
    return words, first, last
