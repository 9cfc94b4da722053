"""Repeated lines, source comparison and fill-in-middle against brute force, on small made-up texts with odd rows among them."""

import collections
import hashlib
import random
import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars string, keep string, form string"
SPACE = " \t\n\x0b\x0c\r"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _texts():
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzé漢", k=draw.randint(2, 6))) for _ in range(60)]
    shared = [" ".join(draw.choices(vocabulary, k=12)) for _ in range(6)]
    exact, short = "ä" * 40, "ä" * 39
    texts = [None, "", "\n", "\n\n", " \t", "a", "tail\n", "<P>x", "a<S>b", "<M", "P>", "<P", "S>😀", "퟿", shared[0] + "\r\n" + shared[0]]
    for i in range(60):
        lines = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 9))) for _ in range(draw.randint(1, 6))]
        lines += [f"\t{draw.choice(shared)} ", draw.choice(shared).upper(), exact if i % 9 == 0 else short]
        draw.shuffle(lines)
        texts.append("\n".join(lines))
    texts += texts[20:23]  # whole copies
    return texts + ["\n".join(draw.choices([*shared, "brief", exact], k=3000))]


@pytest.fixture(scope="module")
def rows():
    return [(i * 7 % 101, t, [None, "en", "de", "", "fr"][i % 5], ["x", None, "y", "é", "Z"][i // 5 % 5], "own", "own", "own")
            for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _kept_lines(texts, min_length=40, min_documents=5):
    key = lambda line: _lower(line.strip(SPACE))
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= min_length and len(holders[key(line)]) >= min_documents and i != max(holders[key(line)])
    return {i: [line for line in text.split("\n") if not gone(i, line)] for i, text in texts.items()}


@pytest.mark.parametrize("cell", [20_000, 3])
def test_repeated_lines(docs, rows, empty, monkeypatch, cell):
    from callgrade.llm import line_dedup

    monkeypatch.setattr(line_dedup, "CELL_DOCUMENTS", cell)
    texts = {r[0]: r[1] or "" for r in rows}
    kept = _kept_lines(texts)
    want = {i: (text.count("\n") + 1, text.count("\n") + 1 - len(kept[i]), "\n".join(kept[i])) for i, text in texts.items()}
    found = line_dedup.remove_repeated_lines(docs)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in found.collect()} == want
    assert sum(n for _, n, _ in want.values()) > 1000 and found.columns == [*docs.columns, "n_lines", "n_dropped", "kept_text"]
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_repeated_lines_of_rows_that_share_or_lack_a_doc_id(spark):
    from callgrade.llm.line_dedup import remove_repeated_lines

    line = "one line that is long enough to count as repeated"
    ids = [None, None, 1, 1, 2, 3, 4]
    texts = [f"{i}\n{line}" if i else line for i in range(7)]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    assert sorted(r.kept_text for r in remove_repeated_lines(docs).collect()) == ["", "1", "2", "3", "4", "5", f"6\n{line}"]
    assert all(r.n_dropped == 0 for r in remove_repeated_lines(docs.where("doc_id > 1 or doc_id is null")).collect())


def test_lines_are_sorted_without_a_second_shuffle(spark):
    """The window over sorted lines must use the ranges as they are."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    lines = spark.range(100).select("id", (F.col("id") % 7).alias("key")).repartitionByRange("key")
    plan = lines.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("id")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning" in plan


def _middle(i, text):
    digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("chunk", [1 << 20, 50])
def test_fill_in_middle(spark, docs, rows, empty, monkeypatch, chunk):
    from callgrade.llm import fill_in_middle as fim

    monkeypatch.setattr(fim, "CHUNK", chunk)
    many = spark.createDataFrame([(1000 + i, "é<漢>"[: i % 6], None, None, None, None, None) for i in range(300)], SCHEMA)
    texts = {**{r[0]: r[1] or "" for r in rows}, **{1000 + i: "é<漢>"[: i % 6] for i in range(300)}}
    moved = fim.fill_in_middle(docs.unionByName(many))
    found = {r.doc_id: (r.form, r.prefix_chars, r.middle_chars, r.text) for r in moved.collect()}
    assert found == {i: _middle(i, text) for i, text in texts.items()}
    assert {form for form, *_ in found.values()} == {"plain", "psm", "spm"}
    back = fim.restore(moved).collect()
    assert {r.doc_id: r.text for r in back} == texts and all(r.n_chars == len(texts[r.doc_id]) for r in back)
    assert {r.keep for r in back} == {"own", None}
    assert fim.restore(fim.fill_in_middle(empty)).count() == 0
    assert fim.fill_in_middle(docs.selectExpr("cast(null as long) doc_id", "text")).count() == len(rows)


def _audit(rows, min_documents, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    held, counts = collections.defaultdict(collections.Counter), collections.defaultdict(lambda: collections.defaultdict(collections.Counter))
    for _, text, lang, source, *_ in rows:
        terms = [_lower(t) for t in term.findall(text or "")]
        held[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    out = set()
    for lang, sources in counts.items():
        kept = sorted(t for t, n in held[lang].items() if n >= min_documents)
        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        whole = shares(sum(sources.values(), collections.Counter()))
        own = {s: shares(count) for s, count in sources.items()}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - own[s][t], t.encode()) for t in kept if sources[s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("block, sums, piece, min_documents", [(1 << 20, 1 << 22, 1 << 20, 3), (40, 4, 30, 3), (1 << 20, 1 << 22, 1 << 20, 500)])
def test_source_audit(docs, rows, empty, monkeypatch, block, sums, piece, min_documents):
    from callgrade.llm import source_audit

    for name, value in (("BLOCK", block), ("SUMS", sums), ("PIECE", piece), ("FLUSH", piece * 8)):
        monkeypatch.setattr(source_audit, name, value)
    found = source_audit.audit_sources(docs, min_documents, top=4).collect()
    want = _audit(rows, min_documents, 4)
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert source_audit.audit_sources(empty).count() == 0
