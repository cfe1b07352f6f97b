"""Language identification with averaged, hashed subword embeddings.

A word stands for the character runs of one to four letters in it, word ends
marked. Each run is hashed to one of ``BUCKETS`` embeddings; a text's are averaged
and go through a linear softmax. Both are trained together by stochastic
gradient descent in NumPy, on a bounded sample of labelled documents, whole and in short
passages. Documents put aside from that sample then set the temperature of the
probabilities and when a prediction is rejected: if its probability is too low,
or if the text's character runs are too rare in the predicted language for a text
of its length. The latter finds languages that the model hasn't learned, as a
softmax is often sure of them too.

Texts that are null or hold no letter have language ``und``, score 0, and are
rejected. Equal texts get equal results. Training rows without a text with
letters or without a label are left out; of long texts, pieces from all over are
taken. Where no row is left to learn from, texts with letters have language
``und`` and score 0 as well, but aren't rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.llm.bpe import grouped
from statlake.session import stored

UNKNOWN = "und"
BUCKETS = 1 << 15
RUNS = (1, 2, 3, 4)
WORD = re.compile(r"[^\W\d_]+")
KNOWN_WORDS = 200_000
PIECES_OF_LONG_TEXT = 20
# Values that a document's lot in the draw for the training sample can take.
LOTS = 1 << 24
# Texts of fewer than 4 ** 3 character runs, of up to 4 ** 4 and so on are held to limits of their own,
# each set by at least so many passages.
LENGTH_CLASSES = range(3, 7)
PASSAGES_FOR_LIMIT = 50
# No text is unusual whose character runs are on average less than e times as rare as in other texts of the language.
LEAST_UNUSUAL = 1.0


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every character run in ``words``, and how many each word has."""
    text = "".join(f" {w} " for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    hashes, owners, rolled = [], [], np.zeros(len(codes), dtype=np.uint64)
    for run in range(1, max(RUNS) + 1):
        rolled = rolled[:len(codes) - run + 1] * np.uint64(0x100000001B3) + codes[run - 1:]
        inside = owner[:len(rolled)] == owner[run - 1:]
        if run == 1:
            inside &= codes != ord(" ")
        mixed = (rolled[inside] + np.uint64(run)) * np.uint64(0x9E3779B97F4A7C15)
        hashes.append((mixed >> np.uint64(49)).astype(np.int64))
        owners.append(owner[:len(rolled)][inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(hashes)[order], np.bincount(np.concatenate(owners), minlength=len(words))


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def length_class(runs: np.ndarray) -> np.ndarray:
    return np.digitize(runs, [4 ** n for n in LENGTH_CLASSES])


def log_shares(texts: list[tuple[np.ndarray, int]], labels: int) -> np.ndarray:
    """Logarithm of each bucket's share in each label's texts, less its mean over them: 0 for an average text."""
    counts = np.full((labels, BUCKETS), 0.1)
    for buckets, label in texts:
        counts[label] += np.bincount(buckets, minlength=BUCKETS)
    shares = counts / counts.sum(axis=1, keepdims=True)
    return (np.log(shares) - (shares * np.log(shares)).sum(axis=1, keepdims=True)).T


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # what each bucket adds to each label: embeddings times output layer
    usual: np.ndarray  # how common each bucket is in each label's texts
    temperature: float = 1.0
    threshold: float = 0.0
    limits: np.ndarray = field(default_factory=lambda: np.full(len(LENGTH_CLASSES) + 1, -np.inf))

    def logits(self, texts: list[str | None], known: dict[str, int], table: list[np.ndarray]) -> np.ndarray:
        """Averaged over all subwords of each text; NaN where a text has no letter.

        Each label's logit, then how usual the text is for each label, then the number of subwords.
        ``known`` and ``table`` keep the sums of words met before: sums in that order, then count.
        """
        found = [words_of(t) for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
            table.clear()
        if new := list({w for words in found for w in words} - known.keys()):
            buckets, counts = subwords(new)
            both = np.concatenate([self.weights[buckets], self.usual[buckets]], axis=1)
            sums = np.add.reduceat(both, np.cumsum(counts) - counts, axis=0)
            lettered = np.array([any(c.isalpha() for c in w) for w in new])[:, None]
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            table.append(np.concatenate([sums, counts[:, None]], axis=1) * lettered)
            table[:] = [np.concatenate(table)]
        result = np.full((len(texts), 2 * len(self.labels) + 1), np.nan)
        for i, words in enumerate(found):
            if words:
                total = table[0][np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))].sum(axis=0)
                if total[-1]:
                    result[i] = [*(total[:-1] / total[-1]), total[-1]]
        return result

    def predict(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label and probability for each row of logits."""
        lettered = ~np.isnan(logits).any(axis=1)
        chances = softmax(np.where(lettered[:, None], logits[:, :len(self.labels)], 0) / self.temperature)
        labels = np.array(self.labels, dtype=object)[chances.argmax(axis=1)]
        return np.where(lettered, labels, UNKNOWN), np.where(lettered, chances.max(axis=1), 0.0)

    def rejected(self, logits: np.ndarray) -> np.ndarray:
        """Whether each row's prediction is too unsure, or its text too unusual for the predicted language."""
        labels, scores = self.predict(logits)
        n = len(self.labels)
        usual = logits[np.arange(len(logits)), n + logits[:, :n].argmax(axis=1)]
        return (labels == UNKNOWN) | (scores < self.threshold) | (usual < self.limits[length_class(logits[:, -1])])


def passages(text: str, rng: np.random.Generator) -> list[list[str]]:
    """The words of a text, and of passages of it from two words on, as short texts are harder."""
    words = words_of(text)
    sizes = [s for s in (2, 5, 12, 40) if s < len(words)]
    return [words, *(words[(at := int(rng.integers(len(words) - s))):at + s] for s in sizes)] if words else []


def train(texts: list[str], labels: list[str], size: int = 10, epochs: int = 3, rate: float = 0.5,
          kept_share: float = 0.9999, usual_share: float = 0.99, seed: int = 0) -> LanguageModel:
    """Fit a model; every fifth text sets temperature, threshold and limits instead.

    The threshold is the score that ``kept_share`` of those texts and their
    passages reach, one half at most: of documents like the labelled ones, few go.
    A limit lies twice as far below the median of the passages of its length as
    ``usual_share`` of them reach; where these are too few, the next shorter length's holds.
    """
    rng, names = np.random.default_rng(seed), sorted(set(labels))
    embeddings = rng.uniform(-1 / size, 1 / size, (BUCKETS, size))
    output = np.zeros((size, len(names)))
    examples = [[(subwords(p)[0], names.index(label)) for p in passages(text, rng)] for text, label in zip(texts, labels, strict=True)]
    fit = [x for i, group in enumerate(examples) if i % 5 for x in group]
    aside = [x for group in examples[::5] for x in group]
    for step in range(epochs * len(fit)):
        if step % len(fit) == 0:
            order = rng.permutation(len(fit))
        buckets, label = fit[order[step % len(fit)]]
        mean = embeddings[buckets].mean(axis=0)
        error = softmax(mean @ output)
        error[label] -= 1
        pace = rate * (1 - step / (epochs * len(fit)))
        change = pace * (output @ error)
        output -= pace * np.outer(mean, error)
        np.subtract.at(embeddings, buckets, change / len(buckets) * min(len(buckets), 50))
    whole = [group[0] for i, group in enumerate(examples) if i % 5 and group]
    model = LanguageModel(names, embeddings @ output, log_shares(whole, len(names)))
    if aside:
        logits = np.stack([model.weights[b].mean(axis=0) for b, _ in aside])
        truth = np.array([label for _, label in aside])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
        scores = softmax(logits / model.temperature).max(axis=1)
        model.threshold = float(min(0.5, np.quantile(scores, 1 - kept_share)))
        more = [(subwords(p)[0], names.index(label)) for text, label in zip(texts[::5], labels[::5], strict=True)
                for _ in range(4) for p in passages(text, rng)[1:]]
        usual = np.array([model.usual[b, label].mean() for b, label in aside + more])
        lengths = length_class(np.array([len(b) for b, _ in aside + more]))
        for n in range(len(model.limits)):
            if len(own := usual[lengths == n]) >= PASSAGES_FOR_LIMIT:
                model.limits[n] = min(-LEAST_UNUSUAL, 2 * np.quantile(own, 1 - usual_share) - np.median(own))
            elif n:
                model.limits[n] = model.limits[n - 1]
    return model


def bounded(text: Column, longest: int) -> Column:
    """Texts up to ``longest`` characters as they are; of longer ones, pieces spread evenly from start to end."""
    piece = longest // PIECES_OF_LONG_TEXT
    step = (F.char_length(text) - piece) / (PIECES_OF_LONG_TEXT - 1)
    pieces = [F.substring(text, F.floor(step * i).cast("int") + 1, F.lit(piece)) for i in range(PIECES_OF_LONG_TEXT)]
    return F.when(F.char_length(text) <= longest, text).otherwise(F.concat_ws(" ", *pieces))


def training_sample(docs: DataFrame, documents_per_label: int, longest_text: int) -> DataFrame:
    """(lang, text, place): so many documents of each label, drawn by hash; all of a label that has fewer.

    Labels are counted first. Only documents whose hash lies below a cut made for
    their label's count are then ranked, so that the texts which meet in a task are as many
    whatever the size of the corpus.
    """
    usable = (docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("doc_id", "lang", "text", F.xxhash64("doc_id", "text").alias("lot")))
    counts = stored(usable.groupBy(F.col("lang").alias("label")).count(), "label-counts")
    # Twice the number wanted and some more, so that chance leaves enough.
    drawn = (F.pmod("lot", F.lit(LOTS)) * F.col("count") < (2 * documents_per_label + 100) * LOTS)
    order = Window.partitionBy("lang").orderBy("lot", "doc_id", "text")
    return (usable.join(counts, F.col("lang") == F.col("label")).filter(drawn)
            .select("doc_id", "lang", "lot", bounded(F.col("text"), longest_text).alias("text"))
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= documents_per_label)
            .select("lang", "text", "place"))


def train_on(docs: DataFrame, documents_per_label: int = 300, longest_text: int = 20_000) -> LanguageModel:
    """A model from a sample of ``docs`` (doc_id, text, lang); only the sample reaches the driver.

    It holds up to ``documents_per_label`` documents of each language, and up to
    about ``longest_text`` characters of each, taken from all over the text.
    """
    sample = training_sample(docs, documents_per_label, longest_text).toPandas().sort_values(["place", "lang"])
    return train(sample["text"].tolist(), sample["lang"].tolist())


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` from 0 to 1 and whether the prediction is ``rejected``."""

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, table = {}, []
        for texts in batches:
            logits = [model.logits(group, known, table) for group in grouped(texts)]
            measured = np.concatenate([np.zeros((0, 2 * len(model.labels) + 1)), *logits])
            labels, scores = model.predict(measured)
            yield pd.DataFrame({"lang_pred": labels, "score": scores, "rejected": model.rejected(measured)})

    unlearned = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                         (~F.coalesce(text.rlike(r"\p{L}"), F.lit(False))).alias("rejected"))
    return identified(text) if model.labels else unlearned


def held_out() -> Column:
    """Whether a document is kept from training to measure accuracy: a fixed quarter, by checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, by a model that has seen none of those held out."""
    model = train_on(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
