"""Ranked search against scoring every document for every query."""

import collections
import math
import random
import re

import pytest

from larder.llm import ranked_search
from larder.llm.ranked_search import search, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(documents, queries, k=10):
    counts = {doc: collections.Counter(terms(text)) for doc, text in documents}
    sizes = {doc: sum(c.values()) for doc, c in counts.items()}
    total, length = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    held = collections.Counter(t for c in counts.values() for t in c)
    answers = set()
    for item, text in queries:
        scores = []
        for doc, c in counts.items():
            score = 0
            for t in set(terms(text)) & c.keys():
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                norm = 10 + 90 * sizes[doc] * total // length
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * norm))
            if score > 0:
                scores.append((-score, doc))
        answers |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return answers


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("The", "of", "ra", "né", "漢", "x9") for b in ("", "Ta", "lo", "s", "kiß", "7", "n", "É")]
    weights = [1 / (i + 1) for i in range(len(words))]
    documents = [" ".join(rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(300)]
    documents += documents[:30] + [None, "", "?! --", "the_of{ra}\x7fné", "ra " * 5000]
    phrase = " ".join(words[3:12])
    queries = [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(40)]
    queries += [phrase, f"{phrase} s", phrase, None, "", "nowhere", "the " * 50]
    return list(enumerate(documents)), list(enumerate(queries))


@pytest.mark.parametrize("pairs, held", [(4_000_000, 1 << 26), (500, 1 << 12)])
def test_search(spark, texts, monkeypatch, pairs, held):
    """Also with queries in several blocks and few documents scored at once."""
    monkeypatch.setattr(ranked_search, "PAIRS", pairs)
    monkeypatch.setattr(ranked_search, "SUMS", held)
    documents, queries = texts
    # Extra columns with names that the operator uses itself.
    rows = spark.createDataFrame([(d, t, 1, "n") for d, t in documents], "doc_id long, text string, score int, n string")
    asked = spark.createDataFrame([(q, t, 1) for q, t in queries], "item_id long, text string, query int")
    found = [tuple(r) for r in search(rows.repartition(3), asked).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(documents, queries)


def test_nothing_to_search_or_ask(spark, texts):
    rows = spark.createDataFrame(texts[0], "doc_id long, text string")
    asked = spark.createDataFrame(texts[1], "item_id long, text string")
    assert search(rows.limit(0), asked).count() == 0
    assert search(rows, asked.limit(0)).count() == 0


def test_shared_sums_add_up_to_the_queries_with_less_work():
    rng = random.Random(6)
    common = [set(rng.sample(range(200), 12)) for _ in range(6)]
    queries = [(q, rng.choice(common) | rng.choice(common) | set(rng.sample(range(200), 3))) for q in range(80)]
    shared = share_sums(queries)
    content = [collections.Counter([t]) for t in shared.terms]
    for parts in shared.sums:
        content.append(sum((content[p] for p in parts), collections.Counter()))
    for (q, parts), (number, wanted) in zip(shared.queries, queries):
        assert q == number and sum((content[p] for p in parts), collections.Counter()) == collections.Counter(wanted)
    additions = sum(len(parts) for parts in shared.sums) + sum(len(parts) for _, parts in shared.queries)
    assert additions < sum(len(wanted) for _, wanted in queries) / 2
