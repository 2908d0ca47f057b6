"""Term shares of sources against a direct count on small made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from spendscope.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n string, rank string"


def direct(rows, min_docs, top):
    """The same ranks by counting every term of every document one by one."""
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", g or "", s or "") for _, t, g, s, *_ in rows):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        found = ["".join(c.lower() if c < "\x80" else c for c in term) for term in found]
        uses[lang, source].update(found)
        docs[lang].update(set(found))
        groups[lang].add(source)
    result = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for source in sources:
            own = shares(uses[lang, source])
            pairs = [(o, sum(abs(own[t] - other[t]) for t in kept)) for o in sources - {source} for other in [shares(uses[lang, o])]]
            terms = [(t, own[t] - whole[t]) for t in kept if uses[lang, source][t] and own[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))
                result |= {(lang, source, part, *item, r) for r, item in enumerate(ranked, 1) if part == "pair" or r <= top}
    return result


@pytest.mark.parametrize("block_terms", [512, 8])
def test_equals_a_direct_count(spark, monkeypatch, block_terms):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block_terms)
    draw = random.Random(2)
    words = [a + b for a in ("An", "be", "çé", "日本", "O", "zu", "Ka") for b in ("", "x", "Lor", "ß", "a", "T")] + ["it's", "x9y", "É", "é", "--"]
    rows = []
    for i in range(400):
        source = draw.choice(["s1", "s1", "s1", "s2", "s3", None])
        picked = draw.choices(words, weights=[1 + ((ord(w[0]) * int((source or "s0")[1])) % 7) for w in words], k=draw.randint(0, 40))
        rows.append((i, " ".join(picked), draw.choice(["en", "fr", None]), source, "kept", None))
    rows += [rows[0], (None, None, "en", "only nulls", None, None), (7, "", "lone", "s1", None, None), (8, "rare", "few", "a", None, None)]
    rows += [(9, "rare", "few", "b", None, None), (10, "An " * 40_000, "en", "s2", None, None)]
    found = source_divergence.divergence(spark.createDataFrame(rows, SCHEMA), min_docs=12, top=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in found.collect()]
    expected = direct(rows, 12, 7)
    assert len(found) == len(expected) and set(found) == expected
    assert ("few", "a", "pair", "b", 0, 1) in expected


def test_no_documents(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).collect() == []
