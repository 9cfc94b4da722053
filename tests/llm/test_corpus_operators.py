"""The corpus operators against brute force, on small made-up texts with odd rows among them."""

import collections
import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def _texts():
    """Random words with copies, near copies, shared passages, and empty, null, short and odd texts."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 7))) for _ in range(400)]
    passage = draw.choices(vocabulary, k=40)
    base = draw.choices(vocabulary, k=120)
    texts = [" ".join(base), " \n".join(base), " ".join(base).upper(), None, "", "   ", "one", "One", "a b c", "é ß 漢字 😀", "-- !! 42"]
    for i in range(30):
        words = draw.choices(vocabulary, k=draw.randint(1, 90))
        near = list(base)
        near[draw.randrange(120)] = "changed"
        texts += [" ".join(words), " ".join(words[:40] + passage + words[40:]), " ".join(near)]
    return texts + [" ".join(draw.choices(vocabulary, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "xx", ["a", None, "b"][i % 3], "own") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(spark, docs, texts, empty):
    from callgrade.llm.exact_dedup import drop_copies, mark_copies

    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    marked = mark_copies(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in marked} == want
    twice = docs.unionByName(docs)
    assert drop_copies(twice).count() == len(groups) and drop_copies(twice).columns == docs.columns
    assert mark_copies(empty).count() == 0


def test_repeated_passages(docs, texts, empty):
    from callgrade.llm.repeats import remove_repeats

    first, want = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i])
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                gone.update(range(at, at + 13))
        want[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()} == want
    assert remove_repeats(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    from callgrade.llm.near_dedup import near_duplicates

    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert near_duplicates(empty).count() == 0


def test_pipeline_drops_near_duplicates_from_80_percent(spark):
    from callgrade.llm.near_dedup import band_count, drop_near_duplicates
    from corpus_pipeline import without_near_duplicates

    words = [f"word{i}" for i in range(100)]
    changed = ["other" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 shingles in common
    further = ["new" if i in (20, 50, 80) else w for i, w in enumerate(words)]  # 81 of 111
    pair = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([words, changed, further])], "doc_id long, text string")
    assert sorted(r.doc_id for r in without_near_duplicates(spark, pair, "").collect()) == [0, 2]
    assert drop_near_duplicates(pair).count() == 3
    assert all((1 - (p / 100) ** 8) ** band_count(p) < 1.1e-5 for p in (80, 85, 90))


def test_packing_places_every_token_once(docs, texts, empty):
    from callgrade.llm.packing import pack
    from callgrade.llm.tokens import tokenizer_file

    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack(docs, tokenizer_file()).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for parts in [*sequences.values(), *pieces.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    assert set(pieces) == set(texts) and max(sum(n for _, n in s) for s in sequences.values()) <= 1024
    assert pack(empty, tokenizer_file()).count() == 0


def test_tokens_equal_whole_text_encoding(texts):
    from array import array

    from tokenizers import Tokenizer

    from callgrade.llm.tokens import DocumentTokenizer, tokenizer_file

    plain, ours = Tokenizer.from_file(tokenizer_file()), DocumentTokenizer(tokenizer_file())
    for text in [*texts.values(), "a  b", " \n x", "x ", "don't stop.\nNow!", "a b 　c", "<|endoftext|>", "a  <|endoftext|> \n b<|endoftext|>", "can't, 'll 3rd"]:
        assert array("I", ours.encode(text)).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0], text[:40]


def test_token_files_round_trip(docs, texts, tmp_path):
    from array import array

    from callgrade.llm.token_files import TokenFile, write_token_files
    from callgrade.llm.tokens import DocumentTokenizer, tokenizer_file

    manifest = write_token_files(docs, str(tmp_path), tokenizer_file(), length=64).orderBy("part").collect()
    encoder = DocumentTokenizer(tokenizer_file())
    read = [(i, ids.tolist()) for r in manifest for i, ids in TokenFile(r.file).documents()]
    assert read == [(i, array("I", encoder.encode(texts[i])).tolist()) for i in sorted(texts)]
    ids, mask = TokenFile(manifest[0].file).sequence(0)
    assert len(ids) == len(mask) == 64


def test_mixing_meets_targets(docs, texts, empty):
    from callgrade.llm.mixing import mix_sources, repeated_documents

    rows = mix_sources(docs).collect()
    size = {i: len(WORD.findall(t)) for i, t in texts.items()}
    assert all(r["size"] == size[r.doc_id] and r.times <= 2 for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r["size"] * r.times
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= max(size.values()) / 2 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(r.doc_id for r in repeated_documents(docs).collect()) == sorted(r.doc_id for r in rows for _ in range(r.times))
    assert mix_sources(empty).count() == 0


def test_shards_keep_copies_together(docs, texts, empty):
    from callgrade.llm.sharding import assign_shards

    slots, of_text = collections.defaultdict(list), collections.defaultdict(set)
    for r in assign_shards(docs, 4).collect():
        slots[r.shard].append(r.slot)
        of_text[texts[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert assign_shards(empty).count() == 0


def test_fingerprints_follow_similarity(docs, texts, empty):
    from callgrade.llm.fingerprints import compare_with_edits

    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert set(found) == set(texts)
    by_text = collections.defaultdict(set)
    for i, r in found.items():
        by_text[texts[i]].add(r.fingerprint)
    assert all(len(f) == 1 for f in by_text.values())
    assert found[0].near_next == 1.0  # the same words between other spaces
    assert compare_with_edits(empty).count() == 0


def test_fingerprints_tell_long_texts_apart(spark):
    from callgrade.llm.fingerprints import compare_with_edits

    first, second = (" ".join(f"{c}{i}" for i in range(20_000)) for c in "ab")
    rows = [(-2, first), (-1, second)]
    for i in range(10):
        words = " ".join(f"{i}x{j}" for j in range(500))
        rows += [(2 * i, words), (2 * i + 1, f"{words} {words} {words}")]
    found = {r.doc_id: r.near_next for r in compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[-2] < 0.05  # no word in common
    assert abs(sum(found[2 * i] for i in range(10)) / 10 - 1 / 3) < 0.08  # the same words, three times as often


def test_language_spans(spark, empty):
    from callgrade.llm.language import fit_languages, identify_languages

    greek, latin = "και το είναι στην από για ", "and the is in from for "
    model = fit_languages(spark.createDataFrame([(i, t * 9, lang) for i, (t, lang) in enumerate([(greek, "el"), (latin, "en")] * 5)], "doc_id long, text string, lang string"))
    rows = spark.createDataFrame([(1, latin * 4 + greek * 9), (2, None), (3, "12 --"), (4, latin)], "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(rows, model).collect()}
    assert [(s.lang, s.words) for s in found[1].spans] == [("en", 24), ("el", 54)]
    assert (found[1].lang_pred, found[2].lang_pred, found[3].lang_pred, found[4].lang_pred) == ("el", "und", "und", "en")
    assert identify_languages(rows, fit_languages(empty)).where("lang_pred = 'und'").count() == 4


def test_texts_stay_where_no_language_is_known(spark):
    from corpus_pipeline import known_language

    rows = [(1, "some words", None), (2, None, None), (3, "12 --", None), (4, "", None), (5, "λέξεις", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 5]


def test_class_model_beats_word_frequencies(spark, data_root, empty):
    from callgrade.llm.frames import documents
    from callgrade.llm.language_model import count_words, document_scores, fit, score_texts

    held = document_scores(spark, f"{data_root}/sf0.001").where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert held["sum(score)"] > held["sum(base_score)"]
    docs = documents(spark, f"{data_root}/sf0.001")
    counts = count_words(empty)
    assert score_texts(docs.limit(3), fit(empty, counts), counts).count() == 3


def test_word_scores_match_their_formula(spark, docs, texts):
    """The plain word score and all counts, for texts the model has and has not learned from."""
    import math

    from callgrade.llm.language_model import count_words, fit, score_texts

    split = lambda text: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text)) + [None]
    train = docs.where("doc_id % 3 > 0")
    counts = count_words(train).cache()
    found = {r.doc_id: r for r in score_texts(docs, fit(train, counts), counts).collect()}
    known = collections.Counter(w for i, text in texts.items() if i % 3 for w in split(text))
    total = sum(known.values())
    for i, text in texts.items():
        words = split(text)
        want = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(known[w] > 0 for w in words), total)
        assert abs(found[i].base_score - want) < 1e-6 * len(words) and found[i].score < 0


def test_words_choose_classes_by_their_neighbours(spark):
    """Made-up sentences of the form determiner, noun, verb; no ending tells nouns from verbs."""
    from callgrade.llm.language_model import count_words, fit
    from callgrade.llm.text import hash_words

    draw = random.Random(1)
    nouns, verbs = ([f"{c}{i}q" for i in range(700)] for c in "nv")
    rows = [(i, " ".join(f"the {draw.choice(nouns)} {draw.choice(verbs)}" for _ in range(200))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit(docs, count_words(docs).cache())
    import pyarrow as pa

    def classes(words):
        found = hash_words(pa.array(words))
        return collections.Counter(model.classes(found, *model.find(found)).tolist())
    assert sum((classes(nouns) & classes(verbs)).values()) < 0.02 * 700
