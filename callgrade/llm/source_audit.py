"""How the sources of each language differ in the words they use.

Word shares are compared as whole parts of a billion, so every result is exact. The distance of two sources sums over all words of
the language, though most words occur in few sources. It comes from a product of sparse rows (Gustavson 1978): each source
takes its words one by one, looks up the other sources with that word in an index by word, and adds to a dense row with
one place per source. A pair of sources is thus never written out once per common word. Words that a source lacks have
its baseline share; they are counted in bulk, and the row only corrects that count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrade.llm.frames import documents, stored

#: A word counts when at least this many documents of its language have it.
MIN_DOCUMENTS = 30
#: Occurrences that every word is given in addition, so that no share is 0.
SMOOTHING = 5
SCALE = 1_000_000_000
#: Words listed for each source.
TOP_TERMS = 50
#: Entries of the index by word in one task, on average, and sums a task may return.
BLOCK, SUMS = 1 << 20, 1 << 22
#: Text counted before the counts are passed on, and taken from a long text at a time, in bytes.
FLUSH, PIECE = 1 << 23, 1 << 20

#: ASCII letters and everything beyond ASCII, in UTF-8.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_BREAK = re.compile(rb"[^a-z\x80-\xff]")
_COUNTS = "lang string, source string, term string, count long, documents long"


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about PIECE bytes that split no term."""
    at = 0
    while at < len(text):
        end = _BREAK.search(text, at + PIECE) if len(text) - at > PIECE else None
        to = end.start() if end else len(text)
        yield text[at:to]
        at = to


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string()) for name in ("lang", "source", "term")] + [(name, pa.int64()) for name in ("count", "documents")])

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, held) in groups.items():
            n = len(counts)
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.record_batch([pa.repeat(lang, n), pa.repeat(source, n), terms, pa.array(list(counts.values()), pa.int64()),
                                   pa.array([held[t] for t in counts], pa.int64())], schema=schema)

    groups, seen = {}, 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3))):
            text = text.as_py().encode().lower()  # of bytes, this lowers A-Z only
            counts, held = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            own = set()
            for piece in _pieces(text):
                terms = _TERM.findall(piece)
                counts.update(terms)
                own.update(terms)
            held.update(own)
            seen += len(text)
            if seen >= FLUSH:
                yield from flush()
                groups, seen = {}, 0
    yield from flush()


def _share(count: str, total: str) -> Column:
    """A word's smoothed share in parts of a billion, rounded down, plus one; null for a language without words."""
    return F.expr(f"1 + (cast({count} + {SMOOTHING} as decimal(20, 0)) * cast({SCALE} as decimal(10, 0))) "
                  f"div nullif(cast({total} + {SMOOTHING} * n_terms as decimal(20, 0)), 0)")


def _row_sums(key: tuple, postings: pa.Table, members: pa.Table) -> pa.Table:
    """Each pair's part of the distance that comes from the words of one block.

    With p for a word's share in a source and z for the share of a word it lacks, a word of source s moves the pair (s, t)
    from \\|z_s - z_t\\| to \\|p_s - z_t\\|, and one that both have to \\|p_s - p_t\\|. Rows s are those of one stripe.
    """
    _, block, stripe = (k.as_py() for k in key)
    order = np.argsort(members["member"].to_numpy())
    base = members["base"].to_numpy()[order]
    n, stripes = len(base), members["stripes"][0].as_py() if len(members) else 1
    low, high, values = [], [], []
    if len(postings):
        term = postings["term"].combine_chunks().dictionary_encode()
        term = (term.combine_chunks() if isinstance(term, pa.ChunkedArray) else term).indices.to_numpy()
        who, share = postings["member"].to_numpy(), postings["share"].to_numpy()
        by_term = np.lexsort((who, term))
        term, who, share = term[by_term], who[by_term], share[by_term]
        term_end = np.searchsorted(term, term, "right")
        by_row = np.argsort(who, kind="stable")
        row_at = np.searchsorted(who[by_row], np.arange(n + 1))
    for s in range(stripe, n, stripes):
        others = np.flatnonzero(np.arange(n) != s)
        row = np.zeros(n, np.int64)
        if block == 0:
            row[s + 1 :] = members["n_terms"][0].as_py() * np.abs(base[s + 1 :] - base[s])
        if len(postings) and row_at[s] < row_at[s + 1]:
            own = by_row[row_at[s] : row_at[s + 1]]
            ordered = np.sort(share[own])
            sums = np.r_[0, np.cumsum(ordered)]
            below = np.searchsorted(ordered, base)
            row += base * (2 * below - len(own)) - 2 * sums[below] + sums[-1] - len(own) * np.abs(base - base[s])
            ahead = term_end[own] - own - 1  # sources after s with the same word; those before have met s already
            cuts = np.r_[np.searchsorted(np.cumsum(ahead), np.arange(0, ahead.sum() + 1, BLOCK)), len(own)]
            for a, b in zip(cuts, cuts[1:]):
                many = ahead[a:b]
                mine = np.repeat(own[a:b], many)
                peer = mine + 1 + np.arange(len(mine)) - np.repeat(np.cumsum(many) - many, many)
                t = who[peer]
                np.add.at(row, t, np.abs(share[mine] - share[peer]) - np.abs(share[mine] - base[t]) - np.abs(base[s] - share[peer]) + np.abs(base[s] - base[t]))
        low.append(np.minimum(others, s))
        high.append(np.maximum(others, s))
        values.append(row[others])
    joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (low, high, values)]
    return pa.table({"lang": pa.repeat(key[0], len(joined[0])), "low": joined[0], "high": joined[1], "value": joined[2]})


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the word shares of all sources of each language; a row for each finding: lang, source, part, item, value, rank.

    Part ``pair`` has the distance of each other source, part ``term`` the ``top`` words that the source uses more than its language
    does. Null lang, source and text count as empty; the sources of documents without words are compared too. Texts are read
    whole, repeated rows all count, and other columns play no part. Ties are ranked by item. An empty table gives an empty one.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(docs.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("n"))
    kept = kept.where(F.col("n") >= min_documents).drop("n")
    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total"))
    postings = stored(counts.drop("documents").join(kept, ["lang", "term"]), "kept-terms")

    totals = postings.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    member = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    stripes = F.ceil(F.pow(F.count("*").over(Window.partitionBy("lang")), F.lit(2)) / SUMS).cast("int")
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "n_terms", "lang_total"]).select(
        "*", member.alias("member"), stripes.alias("stripes"), F.coalesce(_share("0", "total"), F.lit(0)).alias("base"))
    groups = stored(groups, "sources")

    shares = postings.join(groups, ["lang", "source"]).withColumn("share", _share("count", "total"))
    more = shares.withColumn("value", F.col("share") - _share("lang_count", "lang_total")).where("value > 0")
    terms = _ranked(more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")).where(F.col("rank") <= top)

    blocks = postings.count() // BLOCK + 1
    stripe = F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)).alias("stripe")
    index = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), stripe, "term", "member", "share")
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    members = groups.select(*(F.col(c).alias(c) for c in groups.columns), block.alias("at")).select(
        "lang", F.col("at").cast("long").alias("block"), stripe, "member", "base", "n_terms", "stripes")
    keys = ["lang", "block", "stripe"]
    sums = index.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(_row_sums, "lang string, low long, high long, value long")
    sums = sums.groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))
    both = sums.select("lang", "value", F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("high").alias("b")),
                                                          F.struct(F.col("high").alias("a"), F.col("low").alias("b")))).alias("p"))
    names = groups.select("lang", F.col("member").cast("long").alias("member"), "source")
    pairs = (both.select("lang", "value", "p.a", "p.b")
             .join(names.select("lang", F.col("member").alias("a"), "source"), ["lang", "a"])
             .join(names.select("lang", F.col("member").alias("b"), F.col("source").alias("item")), ["lang", "b"]))
    return _ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")).unionByName(terms)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents: how far the sources of each language lie apart, and the words that set each apart."""
    return audit_sources(documents(spark, data_dir))
