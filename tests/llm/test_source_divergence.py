"""The divergence audit against a plain recount; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundlens.llm import perfect_hash
from fundlens.llm.source_divergence import share, source_divergence

DOCS = "doc_id long, text string, lang string, source string, part string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_docs=3, top=200):
    docs, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        by_source = {s: shares(c) for s, c in groups.items()}
        for s, p in by_source.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in by_source.items() if o != s]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, s, part, item, v, i + 1) for i, (v, item) in enumerate(found[:most])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 3))) for _ in range(60)] + ["w" * 90, "Straße"]
    found = [(n, " ".join(w.upper() if draw.random() < .2 else w for w in draw.choices(words, k=draw.randint(0, 40))),
              draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", None]), "x") for n in range(120)]
    return [*found, found[0], (None, None, "fr", "a", None), (7, "a-a1a", "fr", "b", None), (8, "", None, None, None)]


@pytest.mark.parametrize("hashed", [0, 40, 1000])
def test_equals_plain_recount(spark, rows, hashed):
    """However many terms are hashed, and with languages without terms."""
    found = source_divergence(spark.createDataFrame(rows, DOCS), top_terms=9, hashed_terms=hashed)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows, top=9)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 7, 5000])
def test_hash_is_perfect_and_minimal(size):
    terms = [b"%d" % n for n in range(size)]
    moves, places = perfect_hash.build(perfect_hash.hash_terms(terms))
    assert sorted(places) == list(range(size))
    by_place = [terms[i] for i in np.argsort(places)]
    index = perfect_hash.TermIndex([(moves, by_place)])
    assert (index.find(terms) == places).all()
    assert (index.find([b"x%d" % n for n in range(9)]) == -1).all()


def test_share_is_exact_for_large_counts():
    count, total = 7 * 10**13 + 1, 9 * 10**14 + 7
    assert share(np.array([count]), np.array([total]), 11)[0] == 1 + 10**9 * (count + 1) // (total + 11)
