"""Decontamination, source divergence and spelling variants against plain versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from statlake.llm import decontamination, divergence, spelling
from statlake.llm.fmindex import FMIndex

DOCS = "doc_id long, text string, lang string, source string, document string, found string, term string, n long, words string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source) with other columns named like those that the operators make."""
    return spark.createDataFrame([(*r, "own", "own", "own", 1, "own") for r in rows], DOCS)


def lowered(text):
    return (text or "").encode().lower().decode()


def test_index_finds_every_place_of_a_phrase():
    rng = np.random.default_rng(1)
    for trial in range(60):
        symbols = np.append(rng.integers(0, rng.integers(2, 6), rng.integers(1, 60)), 0)
        if trial % 5 == 0:  # long repeats
            symbols = np.concatenate([np.ones(30, int), [0], np.ones(30, int), [0], symbols])
        index = FMIndex(symbols, 6)
        phrases = rng.integers(1, 6, (20, 3))
        phrases[:5, 0] = 0
        for phrase, first, end in zip(phrases, *index.find(phrases)):
            phrase = phrase[phrase > 0]
            want = [i for i in range(len(symbols)) if symbols[i:i + len(phrase)].tolist() == phrase.tolist()]
            assert sorted(index.locate(np.arange(first, max(first, end)))) == want


def plain_hits(text, items):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    hit, found = set(), set()
    for name, item in items:
        item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(item))
        for k in range(max(1, len(item) - 9)) if item else []:
            window = item[k:k + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add("" if name is None else str(name))
    return len(words), sorted(hit), sorted(found)


def test_shards_hold_all_texts_once(monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 10)
    texts = pa.array(["abc", None, "d" * 40, "", "e" * 9, "f", "g"])
    parts = [texts[s].to_pylist() for s in decontamination.shards(texts)]
    assert sum(parts, []) == texts.to_pylist() and len(parts) > 2


def test_terms_are_counted_alike_in_any_shards(monkeypatch):
    rows = {"lang": ["a", "b", "a", "a"], "source": ["x", "x", "y", "x"], "text": ["One two", "one", "two TWO", "one one"]}
    batches = pa.table(rows).to_batches(max_chunksize=1)
    found = []
    for size in (1, 10, 10 ** 6):
        monkeypatch.setattr(divergence, "SHARD_BYTES", size)
        totals = Counter()
        for part in divergence.count_terms(iter(batches)):
            for row in part.to_pylist():
                totals[row["lang"], row["source"], row["term"]] += 1000 * row["n"] + row["docs"]
        found.append(totals)
    assert found[0] == found[1] == found[2] and found[0]["a", "x", "one"] == 3002


def test_near_words_are_found_at_any_depth_of_the_trie(monkeypatch):
    rng = random.Random(5)
    words = list({"".join(rng.choice("abmÿé") for _ in range(rng.randint(1, 6))) for _ in range(300)})
    for leaf_words in (1, 16, 1000):
        monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
        known = spelling.Words(words)
        found = {(words[a], words[b]) for i, j in spelling.near_pairs(known, known) for a, b in zip(i, j)}
        assert found == {(a, b) for a in words for b in words if near(a, b)}


@pytest.mark.parametrize("phrase_chars", [10 ** 6, 150])
def test_benchmark_passages_are_found_as_by_a_plain_search(spark, monkeypatch, phrase_chars):
    monkeypatch.setattr(decontamination, "PHRASE_CHARS", phrase_chars)
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choice(["É1", "b", "C", "ñd", "e"]) for _ in range(n))
    items = [(i, make(rng.choice([12, 14, 25]))) for i in range(12)] + [(None, "only three words"), (3, "again: three"), (20, None), (21, " - ")]
    texts = [make(30) for _ in range(20)] + [None, "", "...", "Only THREE words", "b, again\tthree!", "only three"]
    texts += [f"{make(4)}. {item[1]} {item[1]}\n{make(3)}" for item in items[:8]] + [items[0][1]] * 3
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = decontamination.decontaminate(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.document.doc_id]
        n_words, hit, names = plain_hits(text, items)
        assert row.n_words == n_words and row["items"] == names and row.document.found == "own"
        assert [i for s in row.spans for i in range(s.first_word, s.end_word)] == hit
        left = None if text is None else "".join(c for i, c in enumerate(text) if not any(s.begin <= i < s.end for s in row.spans))
        assert row.text == left and (not hit or plain_hits(left, [])[0] <= n_words - len(hit))


def test_decontamination_without_documents_or_items(spark):
    docs, none = documents(spark, [(1, "a b", None, None)]), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans, r.text) for r in decontamination.decontaminate(docs, none).collect()] == [(2, [], "a b")]
    assert decontamination.decontaminate(documents(spark, []), none).count() == 0


def plain_divergence(rows, min_docs, top):
    counts, in_docs, sources, found = defaultdict(Counter), defaultdict(Counter), defaultdict(set), set()
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms, lang, source = [lowered(t) for t in terms], lang or "", source or ""
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        sources[lang].add(source)
    for lang in sources:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(n):
            return {t: 1 + 10 ** 9 * (n[t] + 5) // (sum(n[k] for k in kept) + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources[lang]), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources[lang]}
        for s, own in by_source.items():
            pairs = sorted((-sum(abs(own[t] - other[t]) for t in kept), o) for o, other in by_source.items() if o != s)
            terms = sorted((whole[t] - own[t], t.encode()) for t in kept if counts[lang, s][t] and own[t] > whole[t])[:top]
            found |= {(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(pairs)}
            found |= {(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(terms)}
    return found


@pytest.mark.parametrize("cells", [10 ** 6, 7])
def test_divergence_equals_a_plain_count(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS_IN_BLOCK", cells)
    rng = random.Random(3)
    vocabulary = ["a", "Bé", "exactly8", "ninebytes", "sixteenletterss1", "É" * 9, "long" * 9, "long" * 9 + "s", "漢字" * 200, "x" * 5000]
    rows = [(i, " 1".join(rng.choices(vocabulary, range(10, 0, -1), k=rng.randint(0, 12))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "b", "", None, "c"])) for i in range(150)]
    rows += [(200, None, "en", "empty"), (201, "alone", "xx", "a"), (202, "", "xx", "b")] + rows[:5]
    found = [tuple(r) for r in divergence.divergence(documents(spark, rows), min_docs=4, top_terms=3).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, 4, 3)
    assert divergence.divergence(documents(spark, [])).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("node_words", [50_000, 40])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, monkeypatch, node_words):
    monkeypatch.setattr(spelling, "NODE_WORDS", node_words)
    rng = random.Random(4)
    words = list({"".join(rng.choice("abmÿé") for _ in range(rng.randint(1, 6))) for _ in range(250)}) + ["a" * 3000, "a" * 3001]
    texts = ["-".join([word] * (2 ** rng.randint(0, 9))) for word in words] + [None, "", "Aa AA 12 É漢字b"]
    counts = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    kept = {w: n for w, n in counts.items() if len(w) >= 2 and n >= 2}
    neighbours = {w: [v for v in kept if v != w and near(v, w)] for w in kept}
    best = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in neighbours.items() if vs}
    forms = {w: v for w, v in best.items() if kept[v] >= 3 * kept[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs, 2, 2, 3).collect()}
    assert found == {w: (forms.get(w), root(w), n, len(neighbours[w]), kept.get(forms.get(w))) for w, n in kept.items()}
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
