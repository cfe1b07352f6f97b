"""Mixing, dedup, language, fingerprints, fixity and neighbours against plain versions on small rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from statlake.llm import components, fixity, language, lines, mixing, neighbours, simhash, winnowing

DOCS = "doc_id long, text string, source string, cell string"


def test_mix_stays_within_a_block_of_its_target(spark):
    rows = [(i, "x" * 10, None if i % 7 == 0 else "ab"[i % 3 == 0], "own") for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), {"a": 5, "b": 3, None: 2}, shares=10, block_chars=50)
    found = mixed.select("document.*", "frame", "slot").collect()
    assert sorted(r.doc_id for r in found) == list(range(2000)) and {r.cell for r in found} == {"own"}
    slots = dict(((r.frame, r.slot), r.source) for r in found)
    first = [slots[k] for k in sorted(slots) if k[0] < 10]
    for n in range(1, len(first) + 1):
        for source, share in (("a", 0.5), ("b", 0.3), (None, 0.2)):
            assert abs(first[:n].count(source) - share * n) < 1
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def slots_of(spark, counts, weights):
    """Source of each slot, where each source has so many blocks of one document."""
    rows = [(i, "x" * 10, source, None) for source, n in counts.items() for i in range(n)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), weights, block_chars=10)
    return [r.source for r in mixed.orderBy("frame", "slot").select("source").collect()]


def test_mix_keeps_weights_until_a_source_runs_out_within_a_frame(spark):
    found = slots_of(spark, {"a": 20, "b": 180}, {"a": 1, "b": 1})
    assert all(abs(found[:n].count("a") - n / 2) < 1 for n in range(41)) and found[40:] == ["b"] * 160


def test_mix_keeps_small_weights_exactly(spark):
    found = slots_of(spark, {"a": 5, "b": 1500}, {"a": 0.002, "b": 0.998})
    assert all(abs(found[:n].count("a") - 0.002 * n) < 1 for n in range(len(found) - 5))


def test_mix_of_many_sources_stays_within_a_block():
    rng = np.random.default_rng(0)
    for _ in range(20):
        weights, blocks = rng.random(30) ** 4 + 1e-6, rng.integers(1, 60, 30)
        source, number = mixing.slots_by_deadline(weights, blocks)
        _, _, first, due = mixing.flow_times(weights, blocks)
        slot = np.empty(len(source), dtype=int)
        slot[(np.cumsum(blocks) - blocks)[source] + number] = np.arange(len(source))
        assert (first <= slot).all() and (slot < due).all()


def plain_dedup(rows):
    """Texts after removal, and how many pieces went, by a scan of all windows in order."""
    seen, result = set(), {}
    for doc, text in sorted(rows):
        pieces = re.sub(r"([.!?] |\n)", "\\1\0", text).split("\0")
        written = [(i, piece.strip()) for i, piece in enumerate(pieces) if piece.strip()]
        gone = set()
        for k in range(max(len(written) - 2, 1)) if written else []:
            window = written[k:k + 3]
            if tuple(piece for _, piece in window) in seen:
                gone |= set(range(window[0][0], window[-1][0] + 1))
            seen.add(tuple(piece for _, piece in window))
        left = "".join(piece for i, piece in enumerate(pieces) if i not in gone)
        result[doc] = (left.rstrip() if gone else text, len(gone))
    return result


def removed(docs):
    return {r.doc_id: (r.text, r.n_removed) for r in lines.dedup_lines(docs).select("document.doc_id", "text", "n_removed").collect()}


def test_line_dedup_equals_a_plain_scan(spark):
    rng = random.Random(3)
    pieces = ["a\n", "b. ", " c\n", "\n", "d! ", "e.g. ", "f\t"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))) for i in range(80)]
    rows += [(i, text) for i, text in [(90, "x" * 100_000), (91, "x" * 100_000), (92, "short"), (93, "short"), (94, "short. and more")]]
    docs = spark.createDataFrame([(*r, None, "own") for r in rows] + [(99, None, None, None)], DOCS)
    assert removed(docs) == plain_dedup(rows) | {99: (None, 0)}
    assert removed(docs.limit(0)) == {}


def test_line_dedup_treats_equal_rows_alike(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (1, "other. text. here. a"), (1, "new\na\nb\nc"), (2, "a\nb\nc\nd")]
    got = lines.dedup_lines(spark.createDataFrame([(*r, None, None) for r in rows], DOCS)).collect()
    texts = sorted((r.document.doc_id, r.text) for r in got)
    assert len(got) == 5 and texts[-1] == (2, "d") and texts.count((1, "other. text. here. a")) == 1
    # Of the texts with one id, either both equal ones keep the passage or the longer one does.
    assert texts.count((1, "a\nb\nc")) + texts.count((1, "new")) == 3 or texts.count((1, "")) + texts.count((1, "new\na\nb\nc")) == 3


def test_line_dedup_finds_passages_within_lines(spark):
    sentence = lambda name: " ".join(f"{name}{i}" for i in range(20)) + "."
    passage = " ".join(map(sentence, "abcd"))
    rows = [(1, passage), (2, f"title\n{sentence('x')} {passage} {sentence('y')}\nend"), (3, sentence("z")), (4, sentence("z"))]
    assert removed(spark.createDataFrame([(*r, None, None) for r in rows], DOCS)) == {
        1: (passage, 0), 2: (f"title\n{sentence('x')} {sentence('y')}\nend", 4), 3: (sentence("z"), 0), 4: ("", 1)}


def test_tree_links_what_all_pairs_link():
    rng = np.random.default_rng(1)
    for _ in range(20):
        codes = rng.integers(0, 2**63, 10, dtype=np.uint64)[rng.integers(0, 10, 300)]
        for _ in range(4):
            codes ^= np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)
        codes = np.unique(codes)
        codes = codes[np.argsort(simhash.gray_rank(codes))]
        tree = simhash.GrayTree(np.zeros(len(codes), dtype=int), codes)
        found = simhash.join_groups(np.arange(len(codes)), *tree.near(np.arange(len(codes)), 3))
        pairs = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3)
        assert (found == simhash.join_groups(np.arange(len(codes)), *pairs)).all()


def test_near_copy_groups(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base.upper().replace("W", "w")), (4, base + " more"), (7, None), (6, ""), (8, "alone here"), (5, base)]
    got = simhash.group_near_copies(spark.createDataFrame([(*r, None, None) for r in rows], DOCS)).collect()
    assert {r.doc_id: r.component_id for r in got} == {5: 3, 3: 3, 4: 3, 7: 6, 6: 6, 8: 8} and len(got) == 7
    assert {r.doc_id for r in got if r.stays} == {3, 6, 8}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (80, 80)], "a long, b long")
    assert {(r.node, r.root) for r in components.components(edges).collect()} == {(i, 0) for i in range(1, 51)} | {(90, 80)}


def test_language_model_learns_and_rejects():
    rng = random.Random(0)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    texts = [" ".join(word(letters) for _ in range(60)) for letters in ("abcde", "vwxyz") * 60]
    model = language.train(texts, ["one", "two"] * 60)
    labels, scores = model.predict(model.logits(["abc deb", "zyx wvz", None, "12 !?", ""], {}, []))
    assert labels.tolist() == ["one", "two", "und", "und", "und"] and (scores[2:] == 0).all() and 0 < model.threshold <= 0.5


def test_texts_in_an_unlearned_language_are_rejected():
    # Made-up words: three languages that share some letters, of which two are learned.
    rng = random.Random(0)
    text = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    model = language.train([text(letters, 60) for letters in ("abcdefg", "tuvwxyz") * 100], ["one", "two"] * 100)
    rejected = lambda texts: model.rejected(model.logits(texts, {}, [])).mean()
    for n in (10, 60, 300):
        assert rejected([text("efghijk", n) for _ in range(100)]) > 0.95
        assert rejected([text("abcdefg", n) for _ in range(100)]) < 0.03


def test_languages_are_learned_from_long_texts_only(spark):
    rng = random.Random(0)
    long = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(4_000))
    rows = [(i, long(("abcde", "vwxyz")[i % 2]), ("one", "two")[i % 2]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.train_on(docs).labels == ["one", "two"]
    found = docs.select("lang", language.identify(F.col("text"), language.train_on(docs)).alias("found")).collect()
    assert all(r.found.lang_pred == r.lang and not r.found.rejected for r in found)


def test_documents_stay_where_no_language_can_be_learned(spark):
    rows = [(1, "some words", None), (2, "12 !?", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_winnowing_guarantee_and_ties(spark):
    rng = random.Random(1)
    text = [f"w{rng.randrange(40)}" for _ in range(200)]
    other = [f"v{i}" for i in range(50)] + text[90:102] + [f"u{i}" for i in range(50)]
    rows = [(1, " ".join(text), " ".join(text), " ".join(other)), (2, None, "", "a"), (3, "a b", "a b", "a c"), (4, "x " * 30, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    got = {r.doc_id: r for r in winnowing.compare_versions(docs).collect()}
    assert got[1].near_edited == 1 and got[1].fingerprint == got[1].edited_fingerprint and got[1].near_next > 0
    assert (got[2].near_edited, got[2].near_next, got[2].fingerprint) == (1, 0, "") and (got[3].near_edited, got[3].near_next) == (1, 0)
    places = winnowing.with_marks(docs, "text", "marks").filter("doc_id = 4").select(winnowing.positions("marks")).first()[0]
    assert places[0] == 7  # of eight equal hashes the last


def test_audit_finds_every_damaged_record(spark):
    # Made-up archives, damaged on purpose.
    ours = [(a, o * 400_000, f"record {a} {o}") for a in ("x", None) for o in range(60)]
    theirs = [(a, o, r + "!" if o == 8_000_000 else r) for a, o, r in ours if (a, o) != ("x", 400_000)] + [("y", 5, "new")]
    schema = "archive string, offset long, record string"
    got = fixity.audit(spark.createDataFrame(ours, schema), spark.createDataFrame(theirs, schema)).collect()
    assert {(r.archive, r.offset, r.problem) for r in got} == {
        ("x", 400_000, "missing"), ("x", 8_000_000, "changed"), (None, 8_000_000, "changed"), ("y", 5, "added")}
    assert fixity.audit(*[spark.createDataFrame([], schema)] * 2).count() == 0


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    given = rng.standard_normal((400, 16))
    given[7] = given[3]
    rows = [(i, v.tolist()) for i, v in enumerate(given)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = neighbours.nearest(vectors, F.col("id") % 10 == 3).collect()
    unit = given / np.linalg.norm(given, axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    best = {(q, i) for q in range(3, 400, 10) for i in np.argsort(-near[q], kind="stable")[:5]}
    assert len(found) == 200 and len(best & {(r.query_id, r.id) for r in found}) >= 180
    assert next(r.id for r in found if r.query_id == 3 and r["rank"] == 1) == 7
    assert neighbours.nearest(vectors.filter("id < 3"), F.col("id") == 0).count() == 2
    assert neighbours.nearest(vectors.limit(0), F.col("id") == 0).count() == 0


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    rows = [(i, [1.0, i / 1000, 0.0, 0.0]) for i in range(12)] + [(1, [1.0, 0.001, 0.0, 0.0])] * 8
    found = neighbours.nearest(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") == 0)
    assert [r.id for r in found.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_blocks_of_queries_change_no_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 8)))], "id long, vector array<double>")
    found = lambda: sorted(map(tuple, neighbours.nearest(vectors, F.col("id") % 3 == 0).collect()))
    whole = found()
    monkeypatch.setattr(neighbours, "QUERIES_IN_BLOCK", 7)
    monkeypatch.setattr(neighbours, "ROWS_IN_BLOCK", 5)
    assert len(whole) == 500 and found() == whole


def test_training_sample_is_bounded_and_takes_all_of_rare_labels(spark):
    # Made-up documents: one frequent language, a rare one, and rows that can't be used.
    rows = [(i, f"word {i}", "often") for i in range(3000)] + [(None, f"word {i}", "rare") for i in range(20)]
    docs = spark.createDataFrame([*rows, (1, None, "never"), (2, "12", "never"), (3, "word", None)], "doc_id long, text string, lang string")
    sample = language.training_sample(docs, 50, 1000).toPandas()
    assert sample.groupby("lang").size().to_dict() == {"often": 50, "rare": 20}
    assert sample["text"].is_unique and sample["text"][sample["lang"] == "often"].str[5:].astype(int).std() > 500


def test_later_stages_keep_columns_and_rows(spark, tokenizers_dir):
    passage = "\n".join(f"line {i} of a passage that two documents hold" for i in range(6))
    other = " ".join(f"w{i}" for i in range(300))
    rows = [(1, passage, "a", 5), (2, f"{other}\n{passage}", "b", 9), (3, f"{other} end", None, 1), (3, f"{other} end", None, 1), (4, None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    deduped = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    texts = {r.doc_id: (r.text, r.n_chars) for r in deduped.collect()}
    assert deduped.columns == docs.columns and deduped.count() == 5
    assert texts[1] == (passage, len(passage)) and texts[2] == (other, len(other)) and texts[4] == (None, None)
    single = corpus_pipeline.keep_one_of_near_copies(spark, deduped, "")
    assert single.columns == docs.columns and sorted(r.doc_id for r in single.collect()) == [1, 2, 4]
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    encoded = {r.doc_id: r for r in corpus_pipeline.encode_texts(spark, docs, "").collect()}
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    assert encoded[2].ids == library.encode(rows[1][1], add_special_tokens=False).ids and encoded[4].n_tokens == 0
