"""Language identification by word, with spans for texts that mix languages.

The script of a word (by ranges of code points) narrows down its candidates. Character n-grams score each candidate,
and a Viterbi pass with a penalty for switching labels the words, so that a few odd words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.llm.frames import documents
from callgrade.llm.text import slices
from callgrade.llm.tokens import forget_words

UNKNOWN = "und"
#: The model is fitted on about this many texts of each language at most, drawn by a hash of doc_id.
TEXTS_PER_LANGUAGE = 4000
#: Cells for hashed n-grams; each letter counts with the one, two, three and four letters up to it.
CELLS, ORDERS = 1 << 16, (1, 2, 3, 4)
#: Bytes of text whose words are labelled together; the longest text sets the number of steps.
CHUNK = 1 << 19
#: What a change of language costs, in units of log probability.
SWITCH = 12.0
#: A language is a candidate for a script that makes up at least this share of its letters.
LEAST_SHARE = 0.01

#: First code points of the scripts' ranges; what lies between the named ones counts as one more script each.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0700: "other", 0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "gurmukhi", 0x0A80: "gujarati", 0x0B00: "oriya",
    0x0B80: "tamil", 0x0C00: "telugu", 0x0C80: "kannada", 0x0D00: "malayalam", 0x0D80: "sinhala", 0x0E00: "thai",
    0x0E80: "lao", 0x0F00: "tibetan", 0x1000: "burmese", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic",
    0x13A0: "other", 0x1780: "khmer", 0x1800: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana",
    0x3100: "other", 0x3400: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other",
    0x20000: "han", 0x32000: "other",
}
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))
_RANGES = np.array(list(SCRIPTS))
_SCRIPT_OF_RANGE = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS.values()])


@lru_cache(1)
def _lower_letters() -> np.ndarray:
    """For every code point the lower-case letter, or 0 if it is no letter."""
    out = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


@dataclass
class Letters:
    """The letters of some texts: their n-gram cells, and the words (runs of letters) as first letter, text and script."""

    cells: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray
    text: np.ndarray
    script: np.ndarray


def letters(texts: list[str | None]) -> Letters:
    joined = np.frombuffer("\n".join([t or "" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    low = _lower_letters()[joined]
    inside = low > 0
    before = np.r_[False, inside[:-1]]
    at = np.flatnonzero(inside)
    cells, gram, alive = [], np.zeros(len(at), np.uint64), np.ones(len(at), bool)
    for back in range(max(ORDERS)):
        # Letters of the previous word don't count: beyond a word's first letter there is only its border, 0.
        letter = np.where(alive, low[np.maximum(at - back, 0)], 0).astype(np.uint64)
        alive &= (letter > 0) & (at >= back)
        gram = (gram + letter + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(29)
        if back + 1 in ORDERS:
            cells.append((gram >> np.uint64(40)) % np.uint64(CELLS))
    starts = np.flatnonzero(inside & ~before)
    begins = np.searchsorted(at, starts)
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    script = _SCRIPT_OF_RANGE[np.searchsorted(_RANGES, joined[starts], "right") - 1]
    return Letters(np.stack(cells).astype(np.int64), begins, np.diff(np.r_[begins, len(at)]), np.searchsorted(ends, starts, "right"), script)


@dataclass
class LanguageModel:
    """``scores``: log probability of each n-gram cell by language; ``allowed``: which languages use a script."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray

    def word_scores(self, found: Letters) -> np.ndarray:
        by_letter = self.scores[found.cells[0]]
        for cells in found.cells[1:]:
            by_letter += self.scores[cells]
        words = np.add.reduceat(by_letter, found.begins, axis=0) / len(ORDERS)
        return np.where(self.allowed[found.script], words, words - 1000)

    def label(self, found: Letters) -> np.ndarray:
        """The language of every word: the best path through each text, all texts at once."""
        score = self.word_scores(found)
        counts = np.bincount(found.text)
        firsts = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        begin, length = firsts[order], counts[order]
        active = np.searchsorted(-length, -np.arange(length[0]), "left")  # texts with more words than each place
        came = np.zeros(len(score), np.int16)
        stayed = np.ones(score.shape, bool)
        path = np.zeros((len(order), score.shape[1]))
        for place, n in enumerate(active):
            now = path[:n]
            best = now.argmax(axis=1)
            switch = now[np.arange(n), best][:, None] - SWITCH
            at = begin[:n] + place
            came[at], stayed[at] = best, now >= switch
            path[:n] = np.maximum(now, switch) + score[at]
        label = np.zeros(len(score), np.int16)
        last = path.argmax(axis=1)
        for place in range(length[0] - 1, -1, -1):
            n = active[place]
            at = begin[:n] + place
            label[at] = last[:n]
            if place:
                last[:n] = np.where(stayed[at, last[:n]], last[:n], came[at])
        return label


    def main_language(self, found: Letters, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's language, and for each of ``n`` texts the number of the one with most letters and its share of them."""
        if not len(found.begins) or not self.languages:
            return np.zeros(0, np.int16), np.full(n, len(self.languages)), np.zeros(n)
        language = self.label(found)
        of = len(self.languages)
        letters_of = np.bincount(found.text * of + language, found.sizes, n * of).reshape(n, of)
        total = letters_of.sum(axis=1)
        return language, np.where(total > 0, letters_of.argmax(axis=1), of), letters_of.max(axis=1) / np.maximum(total, 1)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a text or lang teach nothing."""
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((CELLS, 0)), np.zeros((len(SCRIPT_NAMES), 0), bool))
    shares = docs.sparkSession.createDataFrame(
        [(lang, i, min(1.0, TEXTS_PER_LANGUAGE / sizes[lang])) for i, lang in enumerate(languages)], "lang string, number int, share double")
    draw = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = docs.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("number", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            for a, b in slices(batch.column("text"), CHUNK):
                found = letters(batch.column("text").slice(a, b - a).to_pylist())
                number = batch.column("number").to_numpy()[a:b][found.text]
                by_letter = np.repeat(number, found.sizes).astype(np.int64) * (CELLS + len(SCRIPT_NAMES))
                keys = np.concatenate([*(by_letter + cells for cells in found.cells), by_letter + CELLS + np.repeat(found.script, found.sizes)])
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    totals = sample.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) * (CELLS + len(SCRIPT_NAMES)))
    counts[totals["key"]] = totals["n"]
    counts = counts.reshape(len(languages), -1)
    grams, scripts = counts[:, :CELLS] + 0.5, counts[:, CELLS:]
    allowed = scripts >= LEAST_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    allowed[:, ~allowed.any(axis=0)] = True
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).T.copy(), allowed.T)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every text of ``docs`` (doc_id, text): doc_id, lang_pred, score, spans.

    ``spans`` are the runs of words in one language, as (lang, words), where a word is a run of letters. ``lang_pred`` has most
    letters, the first in the alphabet on a tie, and ``score`` is its share of them. Texts that are null or have no letter get
    "und", a score of 0 and no span, and so do all where nothing could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for a, b in slices(batch.column("text"), CHUNK):
                found = letters(batch.column("text").slice(a, b - a).to_pylist())
                language, pred, score = model.main_language(found, b - a)
                spans = [[] for _ in range(b - a)]
                if len(language):
                    new = np.flatnonzero(np.r_[True, (np.diff(language) != 0) | (np.diff(found.text) != 0)])
                    for text, lang, n in zip(found.text[new], names[language[new]], np.diff(np.r_[new, len(language)])):
                        spans[text].append({"lang": lang, "words": n})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(names[pred], pa.string()), pa.array(score),
                     pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())])))],
                    ["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, words: int>>")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` of which one language has at least ``least`` of the letters, with all their columns.

    Texts that are null or have no letter go. A model that knows no language can't tell texts apart, so all others stay then.
    Nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            text = batch.column("text")
            for a, b in slices(text, CHUNK):
                found = letters(text.slice(a, b - a).to_pylist())
                if shared.value.languages:
                    keep = shared.value.main_language(found, b - a)[2] >= least
                else:
                    keep = np.bincount(found.text, minlength=b - a) > 0
                yield batch.slice(a, b - a).filter(pa.array(keep))

    return docs.mapInArrow(sift, docs.schema)


def fold(doc_id: str = "doc_id") -> Column:
    """One of five parts of the corpus, by the CRC-32 of the written doc_id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen the held-out fifth."""
    docs = documents(spark, data_dir)
    found = identify_languages(docs, fit_languages(docs.where(fold() != 0)))
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")
