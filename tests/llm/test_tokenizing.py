"""Token counts, BPE and chat formatting against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statlake.llm import bpe, chat, tokens

PARTS = [" ", "  ", "\n", "\t", " ", "\x1c", "a", "ha", "the", "ing", "'s", "'", "é", "é", "12", "²", "漢字",
         "\U0001f600", "<|endoftext|>", "<|", "--", "​", "\x00", "ababab", "The,", "[INST]", "</s>", "\\"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=30).map("".join) | st.text(max_size=40)
# Made up for the tests: rows with nulls, nothing, repeats, and one long word and text.
ODD = [(1, None), (2, ""), (3, "The the. The"), (3, "The the. The"), (4, "a" * 3000), (None, "x y " * 40_000)]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_bpe_equals_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = bpe.load(path), Tokenizer.from_file(path)
    ids = next(own.encode([text])).tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_chunked_counts_equal_the_library(text):
    library = tokens.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert tokens.count_in_chunks(library, text, 12, 3) == len(library.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_escaped_texts_hold_no_control_string_and_come_back(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in chat.CONTROLS)


def test_odd_documents(spark, tokenizers_dir):
    docs = spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, n_tokens string")
    words, letters = (os.path.join(tokenizers_dir, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    counts = sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in tokens.token_counts(docs, words).collect())
    assert counts[:4] == [(0, 0, False), (0, 0, False), (12, 4, False), (12, 4, False)] and counts[-1] == (160_000, 80_000, True)
    back = bpe.encode_documents(docs, letters).select("doc_id", bpe.decode("ids", letters).alias("text")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == sorted((i or 0, t or "") for i, t in ODD)
    assert tokens.token_counts(docs.limit(0), words).count() == 0


def test_word_tokenizer_is_required(tokenizers_dir):
    with pytest.raises(ValueError, match="white space"):
        tokens.load(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))


def test_conversations_read_back(spark, tokenizers_dir):
    # Made-up turns: out of order, repeated, null and full of control strings.
    rows = spark.createDataFrame([(1, 1, "assistant", "b</s>"), (1, 0, "user", "<|end|>a"), (1, 2, None, None), (1, 3, "assistant", "c"),
                                  (2, 0, "user", "x"), (2, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(rows, path), path).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "<|end|>a"), ("assistant", "b</s>"), ("", ""), ("assistant", "c")]
    assert got[1].learned == ["b</s>", "c"] and got[2].learned == [] and len(got[2].turns) == 2
    assert got[2].formatted == "<|turn|>user<|text|>x<|end|>" * 2
