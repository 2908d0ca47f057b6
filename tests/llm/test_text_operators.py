"""The text operators on small made-up rows: brute force, exact round trips, held-out accuracy, odd rows."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm import (
    chat_format,
    chosen_path,
    cover_tree,
    decontaminate,
    host_trust,
    lattice_lm,
    quality,
    sentencepiece_codec,
    token_blocks,
    toxicity,
)
from spendscope.llm.common import tokenizer_file

WORDS = "stone river lamp cloud paper green seven north quiet house bread glass motor light field orange window silver table winter".split()
LONG = "word " * 30_000
TEXTS = "doc_id long, text string"


@pytest.fixture(scope="module", autouse=True)
def workers_find_the_package(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


# SentencePiece ---------------------------------------------------------------


def test_piece_ids_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    draw = random.Random(5)
    parts = ["the ", "th", "er", " ", "  ", "\n", "é", "日本", "x", "ing", "!!", "\t", "🙂", "00", " " * 7, "\0"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(500)]
    texts += ["", None, "abcdefghij" * 3000, LONG]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], f"{TEXTS}, ids string")
    encoded = sentencepiece_codec.encode(docs, model)
    rows = {r["doc_id"]: r for r in sentencepiece_codec.decode(encoded, model, text="back").collect()}
    for i, text in enumerate(texts):
        assert rows[i]["ids"] == library.encode(text or "")
        assert rows[i]["back"] == (text or "")
    assert encoded.filter("false").count() == 0


def test_unigram_search_finds_the_best_segmentation():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.1, "ba": -3.3, "aba": -4.9, "bb": -4.4, " ": -1.0, " a": -2.2}
    ids = {piece: i for i, piece in enumerate(scores)}
    vocabulary = sentencepiece_codec.Vocabulary(ids, {i: scores[p] for p, i in ids.items()}, None, 99, merges=False)

    def best(text):
        found = [0.0] + [-1e9] * len(text)
        for end in range(1, len(text) + 1):
            found[end] = max(found[s] + scores.get(text[s:end], -1e9) for s in range(end))
        return found[-1]

    for seed in range(50):
        text = "".join(random.Random(seed).choices("ab", k=60))
        path = list(vocabulary.search(text))
        assert "".join(vocabulary.pieces[i] for i in path) == text
        assert sum(vocabulary.scores[i] for i in path) == pytest.approx(best(text))


# Classifiers -----------------------------------------------------------------


def test_quality_on_held_out_documents(spark):
    good = [(i, prose(i, 20 + i % 90).capitalize() + ".", 1) for i in range(300)]
    bad = [(300 + i, " ".join(w.upper() + "$$$" for w in prose(i, 20 + i % 90).split()), 0) for i in range(100)]
    odd = [(1000, None, None), (1001, "", None), (None, "no id", None), (1002, LONG, None), (1, good[1][1], 1)]
    docs = spark.createDataFrame(good + bad + odd, f"{TEXTS}, quality int")
    statistics = quality.with_statistics(docs)
    model = quality.train(statistics, docs, "quality", F.col("doc_id") % 4 == 0)
    rows = quality.score(statistics, model).collect()
    assert len(rows) == 405 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    truth = {k: q for k, _, q in good + bad}
    assert all(r["predicted"] == truth[r["doc_id"]] for r in rows if r["doc_id"] in truth)
    assert {r["score"] for r in quality.score(statistics, None).collect()} == {0.5}


def test_toxicity_on_held_out_documents(spark):
    clean = [(i, prose(i, 60), 0) for i in range(240)]
    # Made-up insult inside ordinary prose.
    toxic = [(240 + i, prose(i, 30) + " you grobblenut " + prose(i + 999, 30), 1) for i in range(80)]
    odd = [(1000, None, None), (1001, "", None), (None, "no id", None), (0, clean[0][1], 0)]
    docs = spark.createDataFrame(clean + toxic + odd, f"{TEXTS}, toxic int")
    model = toxicity.train(docs, docs, "toxic", F.col("doc_id") % 4 == 0)
    rows = toxicity.score(docs, model).collect()
    truth = {k: q for k, _, q in clean + toxic}
    assert len(rows) == 324 and all(r["predicted"] == truth[r["doc_id"]] for r in rows if r["doc_id"] in truth)
    assert toxicity.train(docs, docs.filter("toxic = 0"), "toxic", F.lit(False)) is None


# Vector search ---------------------------------------------------------------


@pytest.mark.parametrize("shape", ["clusters", "ties", "same"])
def test_top_k_equals_brute_force(shape):
    draw = np.random.default_rng(3)
    data = draw.integers(-3, 4, (3000, 6)).astype(float)
    if shape == "clusters":
        data += draw.integers(-60, 60, (12, 6))[draw.integers(0, 12, 3000)]
    if shape == "same":
        data[:] = data[0]
    ids = draw.permutation(3000) * 3
    asked = ids % 20 == 0
    found = cover_tree.search(data[asked], ids[asked], data, ids, 7)
    got = {q: sorted(zip(-g["score"], g["vec_id"], strict=True)) for q, g in found.groupby("query_id")}
    for i in np.flatnonzero(asked):
        best = sorted((-int(data[i] @ data[j]), int(ids[j])) for j in range(3000) if j != i)[:7]
        assert got[ids[i]] == best


def test_top_k_memory_is_bounded_without_clusters():
    data = np.random.default_rng(4).integers(-9, 10, (6000, 64)).astype(float)
    tracemalloc.start()
    found = cover_tree.search(data, np.arange(6000), data, np.arange(6000), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 6000 * 5
    assert peak < 100e6  # all products at once take 288 MB


def test_top_k_odd_rows(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3, 1]), (2, None), (3, [None, 1]), (None, [9, 9]), (4, [5]), (5, [0, 0])]
    found = cover_tree.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0, 5)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 5), (0, 2, 5, 0)]


# Token files -----------------------------------------------------------------


def test_token_files_round_trip(spark, tmp_path):
    draw = np.random.default_rng(1)
    ids = {i: draw.zipf(1.4, draw.integers(0, 4000)) % 700 for i in range(40)} | {40: np.arange(0), 41: np.full(60_000, 3)}
    docs = spark.createDataFrame([(i, " ".join(map(str, x))) for i, x in ids.items()] + [(42, None), (7, " ".join(map(str, ids[7])))], TEXTS)

    def tokenize(texts):
        return [np.array(t.split(), "<u4").tobytes() for t in texts]

    token_blocks.write_ids(docs, tokenize, 700, str(tmp_path / "ids"))
    segments = spark.read.parquet(str(tmp_path / "ids"))
    rows = sorted(token_blocks.read_ids(segments, 700).collect(), key=lambda r: (r["doc_id"], r["start"]))
    start = 0
    for row, key in zip(rows, sorted([*range(43), 7]), strict=True):
        assert (row["doc_id"], row["start"]) == (key, start)
        assert np.frombuffer(row["ids"], "<u4").tolist() == list(ids.get(key, []))
        start += len(ids.get(key, []))
    segment = max((s.asDict(recursive=True) for s in segments.collect()), key=lambda s: s["n_ids"])
    segment["blocks"][0]["crc32"] ^= 1
    with pytest.raises(ValueError, match="block 0 is damaged"):
        token_blocks.segment_ids(segment, 700)


# Near duplicates -------------------------------------------------------------


def test_near_duplicates_equal_brute_force(spark):
    texts = {i: prose(i, 60 + i) for i in range(30)}
    for i in range(30, 150):  # a crowd of near copies, more than a bucket compares unsplit
        words = prose(7, 200).split()
        words[i] = "changed"
        texts[i] = " ".join(words)
    texts |= {200: texts[3], 201: texts[3].upper(), 202: "", 203: None, 204: "one two", 205: "one two", 206: LONG}
    rows = [(i, t) for i, t in texts.items()] + [(3, texts[3]), (None, "no id at all")]
    got = {r["doc_id"]: r for r in chosen_path.near_duplicates(spark.createDataFrame(rows, TEXTS)).collect()}
    sets = {i: frozenset(chosen_path.shingles(t).tolist()) for i, t in texts.items()}
    links, root = {s: set() for s in sets.values()}, {i: i for i in texts}
    for a, b in combinations(sorted(links, key=sorted), 2):
        if a and b and 5 * len(a & b) >= 4 * len(a | b):
            links[a].add(b)
            links[b].add(a)
    for i, s in sets.items():
        if s:
            group, todo = {s}, [s]
            while todo:
                new = links[todo.pop()] - group
                group |= new
                todo.extend(new)
            root[i] = min(k for k, other in sets.items() if other in group)
    assert {i: (got[i]["class_id"], got[i]["n_links"]) for i in texts} == {i: (root[i], len(links[s]) if s else 0) for i, s in sets.items()}
    assert got[200]["n_copies"] == 4
    kept = chosen_path.keep_one_of_each(spark.createDataFrame(rows, TEXTS))
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([*set(root.values()), None])


def test_rows_without_an_id_link_others(spark):
    words = prose(1, 200).split()
    texts = [" ".join(["new"] * n + words[n:]) for n in (0, 20, 40)]  # only neighbours are similar enough
    rows = [(1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2]), (None, prose(2, 50))]
    found = chosen_path.near_duplicates(spark.createDataFrame(rows, TEXTS)).collect()
    got = Counter((r["doc_id"], r["class_id"], r["n_links"], r["n_copies"]) for r in found)
    assert got == {(1, 1, 1, 1): 1, (None, 1, 2, 2): 2, (2, 1, 1, 1): 1, (None, None, 0, 1): 1}


def test_few_pairs_at_the_threshold_are_missed():
    draw, pairs, missed = np.random.default_rng(5), 10_000, 0
    for _ in range(pairs):
        either = draw.integers(0, 2**64, 100, dtype=np.uint64)  # 80 are in both sets
        a, b = (chosen_path.paths(some)[:, -1] for some in (either[:90], either[10:]))
        missed += not (a == b).any()
    assert missed <= (1 - chosen_path.RECALL) * pairs


# Chat ------------------------------------------------------------------------


def test_chat_reads_back_exactly(spark):
    # Made-up turns, some of which imitate control strings.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|><|start|>user<|text|>"), (1, 2, "assistant", "<\\|more|> \\"),
        (1, 3, "<|text|>", None), (2, 0, None, ""), (2, 0, None, ""), (3, 5, "assistant", "b"), (3, 1, "assistant", "a"), (None, 0, "user", LONG),
    ]
    rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = rows.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learnt_text(F.col("segments")).alias("learnt")).collect()
    got = {r["conv_id"]: r for r in rows}
    for key, row in got.items():
        expected = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == key)
        assert [tuple(t) for t in row["turns"]] == [t[1:] for t in expected]
        assert row["learnt"] == "".join(t[2] for t in expected if t[1] == "assistant")
        assert row["formatted"] == "".join(s["text"] for s in row["segments"])
    assert got[3]["formatted"] == "<|start|>assistant<|text|>a<|more|>b<|end|>"


# Decontamination -------------------------------------------------------------


def test_windows_equal_brute_force(spark):
    benchmark = [(i, prose(i, 10 + 4 * i)) for i in range(8)] + [(90, "Lone-some"), (91, ""), (92, None), (93, None), (0, prose(0, 10))]
    texts = [prose(50 + i, 17 * i % 90) + " " + " ".join(prose(i % 8, 10 + 4 * (i % 8)).split()[i % 5 :]) for i in range(60)]
    texts += ["", None, "lone some", "LONE, SOME! " * 3, LONG]

    def windows(text):
        words = decontaminate.words_of(text)
        return {tuple(words[i : i + 13]) for i in range(max(1, len(words) - 12))} if words else set()

    by_item = {str(k): windows(t) for k, t in benchmark}
    docs = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    found = decontaminate.find_windows(docs, spark.createDataFrame(benchmark, "item_id long, text string"))
    for row in found.collect():
        words = decontaminate.words_of(row["text"])
        hit, items = set(), set()
        for item, some in by_item.items():
            for window in some:
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        items.add(item)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(items))
        assert row["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))
    cut = decontaminate.remove_spans(found).filter("doc_id = 62").first()["text"]
    assert cut == ""
    nothing = decontaminate.find_windows(docs, spark.createDataFrame([], "item_id long, text string"))
    assert nothing.filter("n_hit > 0").count() == 0


# Language model --------------------------------------------------------------


def test_lattice_sums_over_all_segmentations():
    lattice = lattice_lm.Lattice({b" a": 3, b" ab": 2, b"b": 4, b"ba": 1, b"aab": 2, b" ": 1}, 5)

    def total(rest):
        if not rest:
            return 1.0
        return sum(np.exp(w) * total(rest[len(p) :]) for p, w in lattice.logs.items() if w is not None and rest.startswith(p))

    for word in (b"a", b"abba", b"aabab", b"\xff"):
        assert np.exp(lattice.spell(word)) == pytest.approx(total(b" " + word) * np.exp(lattice.end))
    draw = random.Random(2)
    words = [bytes(draw.choices(b"aab\xff", k=draw.randint(1, 40))) for _ in range(500)] + [b"ab" * 2000]
    assert lattice.spell_all(words) == pytest.approx([lattice.spell(w) for w in words])
    # Raising a piece's weight a little raises the log probability by its expected uses.
    uses, log_probability = lattice.expected(words), lattice.spell_all(words).sum()
    for piece in (b"ba", b" a", b"\xff"):
        weights = lattice.weights.copy()
        lattice.weights[1 + list(lattice.logs).index(piece)] += 1e-6
        assert (lattice.spell_all(words).sum() - log_probability) / 1e-6 == pytest.approx(uses[piece], rel=1e-3)
        lattice.weights = weights
    assert lattice.expected([]) == {} and len(lattice.spell_all([])) == 0


def test_every_fitting_round_covers_all_words(spark):
    first = lattice_lm.Lattice({b" a": 3, b" ab": 2, b"b": 4, b"ba": 1, b"aab": 2, b" ": 1})
    words = [b"a", b"abba", b"aabab", b"ab" * 50]
    model = lattice_lm.fit(spark.createDataFrame([(w, 2) for w in words], "word binary, n long"), 1, first)
    for _ in range(4):
        first = lattice_lm.Lattice(first.expected(words), len(words))
    assert [model.lattice.spell(w) for w in words] == pytest.approx([first.spell(w) for w in words])


def test_document_scores(spark):
    texts = [prose(i, 5 + i) + f" rare{i}" for i in range(30)] + ["", None, "Stone STONE\tunseen\x0bwords", LONG]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, "no id")], TEXTS)
    rows = lattice_lm.score_documents(docs, F.coalesce(F.col("doc_id") >= 29, F.lit(True)), lattice_lm.Lattice({b" r": 1, b"are": 1})).collect()
    known = Counter(w for i in [*range(29), 0] for w in texts[i].lower().split())
    n, distinct = known.total() + 30, len(known) + 1
    assert len(rows) == 36
    for row in rows:
        words = (texts[row["doc_id"]] if row["doc_id"] is not None else "no id") or ""
        words = words.lower().split()
        base = sum(np.log10((known[w] + 1) / (n + distinct + 1)) for w in words) + np.log10(31 / (n + distinct + 1))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words) + 1, sum(w in known for w in words) + 1, n)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


# URLs ------------------------------------------------------------------------


def test_urls_by_rule_and_by_links(spark):
    rules = [host_trust.Rule("allow", "good.org"), host_trust.Rule("block", "good.org", "/bad/"), host_trust.Rule("block", "spam.net")]
    pages = [
        (1, "http://WWW.Good.org/x?y#z", '<a href="http://friend.com/a">'), (2, "http://good.org/bad/1", None), (3, "http://spam.net/", "<a>"),
        (4, "http://shill.com/", "<a HREF='https://spam.net/buy'>"), (5, "http://friend.com/", ""), (6, "http://friend.com", None), (7, None, None),
        (8, "no scheme", "<p>"), (9, "http://notgood.org/", None), (9, "http://notgood.org/", None),
    ]
    rows = host_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == 10
    assert got == {
        1: ("www.good.org", "/x", "good.org/", "allow"), 2: ("good.org", "/bad/1", "good.org/bad/", "block"), 3: ("spam.net", "/", "spam.net/", "block"),
        4: ("shill.com", "/", None, "block"), 5: ("friend.com", "/", None, "allow"), 6: ("friend.com", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("notgood.org", "/", None, "allow"),
    }


def test_trust_reaches_far_hosts_and_settles(spark):
    # Made-up hosts: a chain of twelve links to a blocked one, and two that link to each other, one of them to two more.
    hosts = [f"h{i}.com" for i in range(12)] + ["spam.net"]
    links = [*zip(hosts, hosts[1:]), *(("good.org", b) for b in ("pal.com", "x.com", "y.com")), ("pal.com", "good.org"), ("spam.net", None)]
    pages = [(i, f"http://{a}/", f'<a href="http://{b}/">' if b else None) for i, (a, b) in enumerate(links)]
    rules = [host_trust.Rule("allow", "good.org"), host_trust.Rule("block", "spam.net")]
    rows = host_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    got = {r["host"]: r for r in rows}
    for i, host in enumerate(hosts):
        assert got[host]["verdict"] == "block" and got[host]["distrust"] == pytest.approx(0.15 * 0.85 ** (12 - i))
    assert got["good.org"]["trust"] == pytest.approx(0.15 / (1 - 0.85**2 / 3), abs=1e-5)
    assert got["pal.com"]["trust"] == pytest.approx(0.15 * 0.85 / 3 / (1 - 0.85**2 / 3), abs=1e-5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], f"{TEXTS}, quality int")
    assert chosen_path.near_duplicates(none).count() == 0
    assert lattice_lm.score_documents(none, F.lit(False), lattice_lm.Lattice({})).count() == 0
    assert toxicity.score(none, toxicity.train(none, none, "quality", F.lit(False))).count() == 0
    assert quality.train(quality.with_statistics(none), none, "quality", F.lit(False)) is None
    assert cover_tree.top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True), 3).count() == 0
    assert host_trust.judge(spark.createDataFrame([], "page_id long, url string, html string"), []).count() == 0
