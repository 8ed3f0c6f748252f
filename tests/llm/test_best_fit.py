"""Best-fit packing: the plan against exhaustive search, the pieces against the tokenizer library."""

import collections
import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.best_fit import pack_best_fit, plan_sequences, reduce_by_dominance


def fewest(items, capacity):
    """The least number of sequences, by trying every arrangement."""
    items, best = sorted(items, reverse=True), len(items)

    def place(i, filled):
        nonlocal best
        if i == len(items):
            best = min(best, len(filled))
        elif len(filled) < best:
            for size in set(filled):
                if size + items[i] <= capacity:
                    at = filled.index(size)
                    place(i + 1, [*filled[:at], size + items[i], *filled[at + 1 :]])
            place(i + 1, [*filled, items[i]])

    place(0, [])
    return best


def test_dominance_keeps_the_best_packing():
    rng = random.Random(1)
    for _ in range(600):
        capacity = rng.randint(5, 30)
        items = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        left = dict(collections.Counter(items))
        fixed = sum(times for times, _ in reduce_by_dominance(left, capacity))
        rest = [n for n, number in left.items() for _ in range(number)]
        assert fixed + fewest(rest, capacity) == fewest(items, capacity), (capacity, items)


def test_plan_holds_every_piece_and_wastes_little():
    rng = random.Random(2)
    counts = collections.Counter(min(2048, int(rng.lognormvariate(5.8, 1.1)) + 1) for _ in range(20_000))
    counts = {n: c * 10**6 for n, c in counts.items()}
    plan = plan_sequences(counts, 2048)
    held = collections.Counter()
    for times, content in plan:
        assert times > 0 and sum(n * per for n, per in content) <= 2048
        for n, per in content:
            held[n] += times * per
    assert held == counts
    assert sum(times for times, _ in plan) * 2048 < 1.001 * sum(n * c for n, c in counts.items())
    assert plan_sequences({}, 2048) == []


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents_stay_whole(spark, tokenizer):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["the", "Néro", "of\n", "x1", "<|endoftext|>"], k=rng.randint(0, 90))) for _ in range(60)]
    texts += [None, "", "a" * 3000, "same text", "same text", " " * 2_000_000 + "end"]
    # Extra columns with names that the operator uses itself.
    rows = [(i, t, i, "l") for i, t in enumerate(texts)] + [(None, "no id", 0, "l")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, part int, length string").repartition(3)
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pack_best_fit(documents, tokenizer, length=64).collect():
        by_doc[p.row.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    library = Tokenizer.from_file(tokenizer)
    for doc, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[doc], key=lambda p: p.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // 64)))
        assert np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist() == ids
        assert [p.start for p in pieces] == [0, *itertools.accumulate(p.length for p in pieces[:-1])]
        assert all(p.length == 64 for p in pieces[1:])
    for places in by_sequence.values():
        places.sort()
        ends = [0, *(offset + size for offset, size in places)]
        assert [offset for offset, _ in places] == ends[:-1] and ends[-1] <= 64
    assert pack_best_fit(documents.limit(0), tokenizer).count() == 0
