"""A class-based bigram language model over whole corpora.

A text's probability is that of its classes, each given the one before, times that of each word within its class. Exchange
clustering puts words into classes. It starts with the most frequent words and with groups of words that end alike. Then every word
that occurs often enough moves to the class that suits it best: Spark counts the classes on either side of it in all
texts, and each sweep compares them with how classes follow each other. Only words that are rare or unseen keep
the class of their ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.llm.class_clusters import exchange_classes
from callgrade.llm.frames import documents, stored
from callgrade.llm.language import fold
from callgrade.llm.text import hash_words, mix, signed, slices

#: Words and groups of endings that the clustering starts with, and classes.
WORDS, ENDINGS, CLASSES = 512, 512, 64
#: A word gets a class of its own choice from this many occurrences on; a choice by fewer would be chance.
LEAST = 5
#: Times that all those words choose their class; more gain less than 0.005 a token on held-out texts.
SWEEPS = 1
#: Most words whose counts and classes every worker holds, 17 bytes each. A corpus with more words that occur LEAST times
#: has so much text that those beyond this are rare in it: fewer than four words in a million each.
FREQUENT = 1 << 18
#: Neighbours that are counted together before they are passed on.
WINDOW = 1 << 20
_END = 0  # the unit of the token that ends each text
_UNITS = 1 + WORDS + ENDINGS


def _ending(words) -> np.ndarray:
    return (mix(words.ending.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs``: word (its hash), ending, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                words = hash_words(batch.column("text").slice(a, b - a), lower=True)
                found, first, n = np.unique(words.hash, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(signed(found)), pa.array(_ending(words)[first]), pa.array(n)], ["word", "ending", "n"])

    return docs.select("text").mapInArrow(count, "word long, ending long, n long").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> DataFrame:
    """The words above a count that at most FREQUENT words reach, found from a histogram of some hundred steps."""
    step = F.floor(8 * F.log2("n"))
    held, least = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["step"]
    return counts.where(step >= least if least is not None else F.lit(False))


@dataclass
class ClassModel:
    """Words held by every worker (sorted by hash) with counts and classes, the classes of endings, and log10 probabilities."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray  # class of each word, or -1 for that of its ending
    by_ending: np.ndarray
    follows: np.ndarray  # of each class after each other
    mass: np.ndarray  # log10 of what a count is divided by, for each class
    texts: int
    tokens: int  # words and ends
    distinct: int

    def find(self, words) -> tuple[np.ndarray, np.ndarray]:
        """The place of every word among those held, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(words.hash), np.int64), np.zeros(len(words.hash), bool)
        at = np.minimum(np.searchsorted(self.words, words.hash), len(self.words) - 1)
        return at, self.words[at] == words.hash

    def classes(self, words, at: np.ndarray, held: np.ndarray) -> np.ndarray:
        own = self.own[at] if len(self.own) else np.full(len(at), -1)
        return np.where(held & (own >= 0), own, self.by_ending[_ending(words)])


def _with_ends(units: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units or classes of all texts in a row, an end before the first and after each, and the places of the ends after."""
    ends = np.cumsum(counts + 1)
    out = np.full(len(units) + len(counts) + 1, _END)
    inside = np.ones(len(out), bool)
    inside[0] = inside[ends] = False
    out[inside] = units
    return out, ends


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of values, given where each ends."""
    return np.diff(np.r_[0, np.cumsum(values)][np.r_[0, ends]])


def _count_pairs(docs: DataFrame, model: ClassModel, number: int, label) -> np.ndarray:
    """How often each of ``number`` labels follows each other; ``label(model, words)`` labels the words of some texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(number * number, np.int64)
        for batch in batches:
            for a, b in slices(batch.column("text")):
                words = hash_words(batch.column("text").slice(a, b - a), lower=True)
                labels, _ = _with_ends(label(shared.value, words), words.counts)
                pairs += np.bincount(labels[:-1] * number + labels[1:], minlength=len(pairs))
        key = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(pairs[key])], ["pair", "n"])

    # A row for each pair of labels at most, however many texts there are.
    found = docs.select("text").mapInArrow(pair, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    shared.destroy()
    pairs = np.zeros(number * number)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"]
    return pairs.reshape(number, number)


def _neighbours(docs: DataFrame, shared) -> DataFrame:
    """For each clustered word (by its place) how often each class follows it, and, numbered from CLASSES on, precedes it."""
    sides = 2 * CLASSES

    def packed(keys: list[np.ndarray]) -> pa.RecordBatch:
        key, n = np.unique(np.concatenate(keys), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(key // sides), pa.array(key % sides), pa.array(n)], ["word", "side", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, waiting = [], 0
        for batch in batches:
            for a, b in slices(batch.column("text")):
                words = hash_words(batch.column("text").slice(a, b - a), lower=True)
                at, held = shared.value.find(words)
                classes, ends = _with_ends(shared.value.classes(words, at, held), words.counts)
                place = np.delete(np.arange(1, len(classes)), ends - 1)
                at, place = at[held] * sides, place[held]
                keys += [at + classes[place + 1], at + CLASSES + classes[place - 1]]
                waiting += 2 * len(at)
                if waiting >= WINDOW:
                    yield packed(keys)
                    keys, waiting = [], 0
        if keys:
            yield packed(keys)

    return docs.select("text").mapInArrow(count, "word long, side long, n long").groupBy("word", "side").agg(F.sum("n").alias("n"))


def _choose(neighbours: DataFrame, shared) -> DataFrame:
    """The class in which each word is most probable, given its neighbours: word, class."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        gain = np.concatenate([model.follows.T, model.follows])  # of each class, by the class after and the one before
        for batch in batches:
            for a in range(0, len(batch), 1 << 13):
                part = batch.slice(a, 1 << 13)
                sides = part.column("sides")
                found = sides.flatten()
                row = np.repeat(np.arange(len(part)), np.diff(sides.offsets.to_numpy()))
                counts = np.zeros((len(part), 2 * CLASSES))
                counts[row, found.field("side").to_numpy()] = found.field("n").to_numpy()
                score = counts @ gain - counts[:, :CLASSES].sum(axis=1, keepdims=True) * model.mass
                score[:, _END] = -np.inf
                yield pa.RecordBatch.from_arrays([part.column("word"), pa.array(score.argmax(axis=1))], ["word", "class"])

    # At most 2 * CLASSES entries for each word.
    return neighbours.groupBy("word").agg(F.collect_list(F.struct("side", "n")).alias("sides")).mapInArrow(choose, "word long, class long")


def fit(docs: DataFrame, counts: DataFrame) -> ClassModel:
    """Cluster the words of ``docs`` (text), given their ``counts``, and estimate the model."""
    top = frequent_words(counts.where(F.col("n") >= LEAST)).toPandas().sort_values("word", key=lambda w: w.to_numpy(np.int64).view(np.uint64), ignore_index=True)
    n_docs = docs.count()
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toPandas()
    often, ending = top["n"].to_numpy(np.int64), top["ending"].to_numpy(np.int64)
    first = np.lexsort((top["word"].to_numpy(np.int64), -often))[:WORDS]
    unit = np.full(len(top), -1)
    unit[first] = 1 + np.arange(len(first))
    model = ClassModel(top["word"].to_numpy(np.int64).view(np.uint64), often, unit, 1 + WORDS + np.arange(ENDINGS), np.zeros((1, 1)),
                       np.zeros(1), n_docs, (totals[0] or 0) + n_docs, totals[1] + (n_docs > 0))
    label = lambda model, words: model.classes(words, *model.find(words))
    units = _count_pairs(docs, model, _UNITS, label)  # of the first words and endings, as their own classes
    classes = exchange_classes(units, CLASSES)
    model.own, model.by_ending = np.where(unit >= 0, classes[unit], -1).astype(np.int8), classes[1 + WORDS :]
    member = np.eye(CLASSES)[classes]
    pairs = member.T @ units @ member

    def estimate() -> None:
        prior = (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES)
        model.follows = np.log10((pairs + 10 * prior) / (pairs.sum(axis=1, keepdims=True) + 10))
        occurs, distinct, own = np.zeros(ENDINGS), np.zeros(ENDINGS), model.own >= 0
        occurs[endings["ending"]], distinct[endings["ending"]] = endings["n"], endings["distinct"]
        occurs -= np.bincount(ending[own], often[own], ENDINGS)
        distinct -= np.bincount(ending[own], minlength=ENDINGS)
        mass = np.bincount(model.by_ending, occurs + 0.5 * distinct, CLASSES) + np.bincount(model.own[own], often[own] + 0.5, CLASSES)
        model.mass = np.log10(mass + 0.5)

    estimate()
    for _ in range(SWEEPS):
        shared = docs.sparkSession.sparkContext.broadcast(model)
        chosen = _choose(_neighbours(docs, shared), shared).toPandas()  # of the words held, at most
        model.own = model.own.copy()
        model.own[chosen["word"].to_numpy(np.int64)] = chosen["class"]
        shared.destroy()
        pairs = _count_pairs(docs, model, CLASSES, label)
        estimate()
    return model


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Scores are log10 probabilities of the words and the end. An unseen word counts as half an occurrence, in ``base_score``
    among all words and in ``score`` within its class. Null and empty texts are their end alone. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        base_mass = np.log10(model.tokens + 0.5 * (model.distinct + 1))
        end = np.log10(model.texts + 0.5)
        for batch in batches:
            for a, b in slices(batch.column("text")):
                words = hash_words(batch.column("text").slice(a, b - a), lower=True)
                at, known = model.find(words)
                classes, ends = _with_ends(model.classes(words, at, known), words.counts)
                moves = _sums(model.follows[classes[:-1], classes[1:]], ends)
                after_word = np.cumsum(words.counts)
                occurs = model.counts[at] if len(model.counts) else np.zeros(len(at))
                held = _sums(np.where(known, np.log10(occurs + 0.5), 0), after_word)
                inner = classes[1:][np.delete(np.arange(len(classes) - 1), ends - 1)]
                mass = _sums(model.mass[inner], after_word)
                rare = ~known
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)][np.r_[0, after_word]], pa.int32()), pa.array(signed(words.hash[rare])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(words.counts + 1), pa.array(_sums(~rare, after_word) + (model.tokens > 0)),
                     pa.array(held + end - (words.counts + 1) * base_mass), pa.array(held + moves - mass), lists],
                    ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])

    scored = docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("found"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log"))
    more = F.coalesce("log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen the held-out fifth."""
    docs = documents(spark, data_dir)
    train = docs.where(fold() != 1)
    counts = stored(count_words(train), "word-counts")
    return score_texts(docs, fit(train, counts), counts).withColumn("held_out", fold() == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
