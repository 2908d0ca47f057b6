"""Removed passages against a comparison of all strings, on small made-up documents."""

import random

import numpy as np
import pytest

from spendscope.llm import repeated_text

SCHEMA = "doc_id long, text string, id string, spans int"
WORDS = "stone river lamp cloud paper green seven north quiet house brèad gläss 日本 motor".split()


def direct(rows, length):
    """Kept bytes, removed bytes and runs of each row, from a table of every string's first document."""
    first: dict[bytes, int] = {}
    texts = [(-(2**63) if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    for i, data in texts:
        for s in range(len(data) - length + 1):
            first[data[s : s + length]] = min(i, first.get(data[s : s + length], i))
    found = []
    for i, data in texts:
        gone = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - length + 1):
            gone[s : s + length] |= first[data[s : s + length]] < i
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found.append((None if i == -(2**63) else i, kept, int(gone.sum()), int((gone[1:] < gone[:-1]).sum())))
    return found


def made_up(seed):
    draw = random.Random(seed)

    def prose(n):
        return " ".join(draw.choices(WORDS, k=n))

    passages = [prose(draw.randint(6, 60)) for _ in range(12)] + ["ab" * 60, "a" * 200, " " * 51]
    rows = []
    for i in range(250):
        text = " ".join(draw.choice([prose(draw.randint(0, 30)), draw.choice(passages)]) for _ in range(draw.randint(0, 5)))
        if rows and draw.random() < 0.2:
            text = list(draw.choice(rows)[1] or "")
            text[len(text) // 2 : len(text) // 2 + 1] = draw.choice(["", "x"])
            text = "".join(text)
        rows.append((draw.choice([i, i + 1000, -i]), text, "kept", 1))
    draw.shuffle(rows)
    ids = {r[0]: r for r in rows}
    return list(ids.values()) + [rows[5], (None, rows[7][1], None, None), (None, None, None, None), (5000, None, "", 1), (5001, "", "", 1), (rows[8][0], passages[3], "", 1)]


@pytest.mark.parametrize("common, slices", [(100_000, 2**21), (3, 512)])
def test_equals_a_comparison_of_all_strings(spark, monkeypatch, common, slices):
    monkeypatch.setattr(repeated_text, "COMMON", common)
    monkeypatch.setattr(repeated_text, "SLICE", slices)
    monkeypatch.setattr(repeated_text, "ASKED_BYTES", 20_000)
    monkeypatch.setattr(repeated_text, "DEALT_BYTES", 10_000)
    rows = made_up(common)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [(r["doc_id"], bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in repeated_text.remove_repeats(docs).collect()]

    def key(row):
        return row[0] is None, row[0] or 0, *row[1:]

    assert sorted(found, key=key) == sorted(direct(rows, 50), key=key)


def test_prefixes_equal_sorted_strings():
    draw = np.random.default_rng(1)
    for length in (8, 20, 50):
        block = draw.integers(0, 3, 90).astype(np.uint8)
        text = np.concatenate([draw.integers(0, 3, 300).astype(np.uint8), block, block[:55], draw.integers(0, 2, 40).astype(np.uint8), block])
        order, starts = repeated_text.common_prefixes(text, length)
        ring = np.concatenate([text, text]).tobytes()
        strings = [ring[i : i + length] for i in order]
        assert strings == sorted(strings)
        assert [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))] == starts.tolist()


def test_no_documents(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        repeated_text.remove_repeats(spark.createDataFrame([], SCHEMA), 20)
