"""Quality filtering by weak supervision.

Simple rules look at one trait of a text each (symbols, capitals, repeated
phrases, ...) and vote good (1), bad (-1) or abstain (0).  No rule decides
alone: expectation-maximisation estimates, without any label, how often each
rule casts each vote on good and on bad documents, and a document's quality
is its posterior probability of being good given all its votes.

Only the histogram of vote combinations reaches the driver.  It has at most
3 to the power of the number of rules entries, however many documents there
are.  Traits are measured in Arrow batches, one whole text at a time; the
posterior is a plain column expression.

A null or blank text has zero words and fails the base rules.  Repeated rows
are judged alike and all stay or all go.  Columns of the input are never
overwritten: results are in one struct column of the caller's choice.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAITS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_distinct long, n_top_word long, n_letters long, n_capitals long,"
    " n_exclaims long"
)
SPACES = list(b" \t\n\r\x0b\x0c")
SYMBOLS = list(b"#*$%&|<>")

#: Shortest document, in words, and largest percentage of repeated words
#: that the base rules accept.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(ids: np.ndarray, distinct: int) -> int:
    """Words that lie in a 3-word window found twice or more; ``ids`` number
    the text's words from 0 to below ``distinct``."""
    if len(ids) < 4:
        return 0
    pair = ids[:-1] * distinct + ids[1:]
    if distinct > 2_000_000:  # three numbers this large don't fit in one
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair[:-1] * distinct + ids[2:]
    order = np.argsort(window)
    ranked = window[order]
    equal = ranked[1:] == ranked[:-1]
    if not equal.any():
        return 0
    starts = np.concatenate([order[1:][equal], order[:-1][equal]])
    covered = np.zeros(len(ids), bool)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The traits of one text, in the order of ``TRAITS``.

    Characters are counted from the histogram of the text's UTF-8 bytes:
    letters are A-Z, a-z and everything outside ASCII, capitals A-Z.
    """
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    beyond_ascii = int(found[0xC0:].sum())  # first bytes of longer characters
    capitals = int(found[65:91].sum())
    return (
        len(words),
        int(found[:128].sum() - found[SPACES].sum()) + beyond_ascii,
        int(found[SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated_words(ids, len(numbers)),
        len(lines),
        len(numbers),
        int(np.bincount(ids).max()) if words else 0,
        int(found[97:123].sum()) + capitals + beyond_ascii,
        capitals,
        int(found[ord("!")]),
    )


def traits(text: str) -> Column:
    """The traits of each text as one struct column."""
    names = [part.split()[0] for part in TRAITS.split(",")]

    @F.pandas_udf(TRAITS)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return measured(F.col(text))


def rule_votes(t: str) -> dict[str, Column]:
    """Each rule's vote over the trait struct column named ``t``.

    A rule that looks for a fault abstains where it finds none, since the
    absence of one fault says little; only ``prose`` votes good.
    """
    def ratio(a: str, b: str) -> Column:
        return F.col(f"{t}.{a}") / F.greatest(F.col(f"{t}.{b}"), F.lit(1))

    def fault(found: Column) -> Column:
        return F.when(found, -1).otherwise(0)

    spread = F.log(F.col(f"{t}.n_distinct") + 2) / F.log(F.col(f"{t}.n_words") + 2)
    length = ratio("word_chars", "n_words")
    letters = ratio("n_letters", "word_chars")
    return {
        "symbols": fault(ratio("n_symbols", "n_words") > 0.05),
        "letters": fault(letters < 0.7),
        "top_word": fault(ratio("n_top_word", "n_words") > 0.3),
        "capitals": fault(ratio("n_capitals", "n_letters") > 0.3),
        "exclaims": fault(ratio("n_exclaims", "n_words") > 0.2),
        "phrases": fault(ratio("n_repeat_words", "n_words") > 0.25),
        "lines": fault(ratio("n_dup_lines", "n_lines") > 0.3),
        "spread": fault(spread < 0.75),
        "word_length": fault((length < 2) | (length > 20)),
        "prose": F.when((letters > 0.8) & (spread > 0.8) & (length > 3) & (length < 12), 1).otherwise(0),
    }


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, prior: float = 0.8,
                        accuracy: float = 0.8, weight: float = 20.0) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over the distinct vote combinations.

    ``votes`` has a row per combination and a column per rule, ``counts`` the
    documents of each.  Returns the share of good documents and, per class
    (bad, good), rule and vote (-1, 0, 1), the probability of that vote.
    ``accuracy`` and ``weight`` state the belief, worth that many documents,
    that a rule is more often right than wrong; it tells the two classes
    apart and decides where there are few documents.
    """
    belief = np.array([[accuracy, 0.5, 1 - accuracy], [1 - accuracy, 0.5, accuracy]])
    belief = (belief / belief.sum(1, keepdims=True))[:, None, :].repeat(votes.shape[1], 1)
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    share, table = prior, belief
    total = counts.sum()
    change = 1.0
    while change > 1e-6:
        likelihood = np.einsum("prv,crv->pc", cast, np.log(table)) + np.log([1 - share, share])
        good = 1 / (1 + np.exp(np.clip(likelihood[:, 0] - likelihood[:, 1], -500, 500)))
        of_class = np.stack([1 - good, good]) * counts
        table = np.einsum("cp,prv->crv", of_class, cast) + weight * belief
        table /= table.sum(2, keepdims=True)
        before, share = share, (of_class[1].sum() + weight * prior) / (total + weight)
        change = abs(share - before)
    return share, table


def judge_quality(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the traits, ``base_failed``,
    ``posterior`` (probability of a good document) and ``kept``.

    ``base_failed`` marks texts below ``MIN_WORDS`` words or mostly made of
    repeated phrases; they are never kept.  An empty table stays empty.
    """
    measured = docs.withColumn(into, traits(text))
    rules = rule_votes(into)
    names = list(rules)
    seen = measured.select(*[v.alias(n) for n, v in rules.items()]).groupBy(*names).count().collect()
    votes = np.array([[row[n] for n in names] for row in seen]).reshape(-1, len(names))
    counts = np.array([row["count"] for row in seen], float)
    share, table = estimate_accuracies(votes, counts)
    gain = np.log(table[1] / table[0])
    evidence = reduce(lambda a, b: a + b, [
        F.when(rules[n] == -1, float(g[0])).when(rules[n] == 0, float(g[1])).otherwise(float(g[2]))
        for n, g in zip(names, gain, strict=True)
    ], F.lit(float(np.log(share / (1 - share)))))
    posterior = 1 / (1 + F.exp(-evidence))
    n_words, n_repeat = F.col(f"{into}.n_words"), F.col(f"{into}.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    return measured.withColumn(into, F.struct(
        f"{into}.*", failed.alias("base_failed"), posterior.alias("posterior"),
        (~failed & (posterior >= 0.5)).alias("kept"),
    ))
