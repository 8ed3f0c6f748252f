"""The text operators against brute force on small invented rows.

All texts, conversations and credentials here are made up for the tests.
"""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import bpe, chats, packing, quality, repeats, secrets, top_k, url_rules
from larder.llm.components import connected_components
from larder.llm.line_runs import LineRuns, drop_shared_lines
from larder.llm.near_copies import drop_near_copies, near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"
# Extra columns with names that the operators use themselves.
SCHEMA = "doc_id long, text string, row string, ids int, kept string, n_words string"


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _texts():
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("the", "of", "ra", "mi", "do", "Né") for b in ("", "n", "ta", "lo", "kiß", "s")]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    shared = prose(60)
    base = prose(150).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (3, 70, 149)]
    line = "A line that many documents hold, again and again"
    texts = [prose(rng.randint(1, 200)) for _ in range(20)]
    texts += [" ".join(base), *near, texts[3], texts[3], f"{prose(50)}\n{shared}", f"{shared} {prose(40)}"]
    texts += [f"{prose(9)}\n{line}\n{prose(5)}\n  {line.upper()} \n" for _ in range(4)]
    texts += [None, "", " \n\t", "word", "a " * 100, "x" * 30_000, "tab\tand\vfeed\x85 <|endoftext|> end 漢字 İΣ"]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, text, "r", i, "k", "w") for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("com", "/d", "block"), ("com", "/d", "allow")]
    urls = ["http://x.A.net/en/1?q", "http://a.net", "http://b.net/", "https://q.com/deep/er#f", "com/d", "", None,
            "x://" + "a." * 2000 + "net/" + "p/" * 2000, "http://anet/en/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(2, urls[2], "h")],
                                  "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    found = sorted((r.page_id, r.rule, r.verdict) for r in got.collect())
    expected = [(0, "a.net/en/", "allow"), (1, None, "allow"), (2, "net/", "block"), (2, "net/", "block"),
                (3, "com/d", "block"), (4, None, "allow"), (5, None, "allow"), (6, None, "allow"),
                (7, "net/", "block"), (8, None, "allow")]
    assert found == expected
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_rules.judge_urls(pages, none).collect()} == {"allow"}


def test_quality_measures(documents, rows, nothing):
    got = {r.row.doc_id: r for r in quality.judge_quality(documents).collect()}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = got[doc]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_repeat_words, r.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert not (r.base_failed and r.kept)
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, r in got.items() if r.kept}
    assert quality.keep_good(nothing).count() == 0


def test_shared_lines(documents, rows, nothing):
    holders = collections.defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            key = low(line.strip(SPACES))
            if len(key) >= 20:
                holders[key].add(doc)
    dropped = {key: max(docs) for key, docs in holders.items() if len(docs) >= 3}
    result = drop_shared_lines(documents)
    assert result.columns == documents.columns
    got = {r.doc_id: r.text for r in result.collect()}
    for doc, text, *_ in rows:
        kept = [x for x in (text or "").split("\n") if dropped.get(low(x.strip(SPACES)), doc) == doc]
        assert got[doc] == (None if text is None else "\n".join(kept))
    assert drop_shared_lines(nothing).count() == 0


def test_time_for_shared_lines_grows_with_their_number(spark):
    """Copies of a text of 100,000 lines; comparing each line with all others would take hours."""
    text = "\n".join(f"line number {n} of a long shared text" for n in range(100_000))
    copies = spark.createDataFrame([(d, text) for d in range(3)], "doc_id long, text string").repartition(3)
    assert sorted(len(r.text) for r in drop_shared_lines(copies).collect()) == [0, 0, len(text)]


def test_line_runs_are_merged_and_remember_all_batches(spark, scratch):
    line = "one line of more than twenty characters"
    runs = LineRuns(spark, f"{scratch}/runs", fanout=2)
    for doc in range(5):
        runs.add(spark.createDataFrame([(doc, f"{line}\nown {doc}")], "doc_id long, text string"))
    again = LineRuns(spark, f"{scratch}/runs", fanout=2)
    assert sorted(level for level, _ in again._live) == [0, 2]
    batch = spark.createDataFrame([(2, line), (4, line)], "doc_id long, text string")
    assert {r.row.doc_id: r.n_dropped for r in again.clean(batch).collect()} == {2: 1, 4: 0}


def test_secrets(spark, nothing):
    rng = random.Random(3)
    blob = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=120))
    texts = [
        'é Password = "hunter2222" and token: abc', "AKIA" + "Q7" * 8, "deadbeef" * 3 + " deadbeef", f"key {blob} end",
        "version2" * 12, "abcdefghijklmnopqrstuvwxyz0123456789", None, "", "secret=token:abcdefgh",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert got == {
        0: [("assign", 2, 24)], 1: [("access", 0, 20)], 2: [("hex", 0, 24)], 3: [("random", 4, 124)],
        4: [], 5: [], 6: [], 7: [], 8: [],
    }
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean[0] == 'é [secret]" and token: abc' and clean[3] == "key [secret] end"
    assert clean[4] == texts[4] and clean[6] is None and clean[7] == ""
    assert secrets.redact(nothing).count() == 0


def test_secrets_in_long_lists(spark):
    """Made-up keys, assignments and hashes in one text: every match is found and masked at its place."""
    rng = random.Random(8)
    items = [f"{rng.choice(('token=', 'é ', ''))}{rng.randbytes(rng.choice((8, 16, 32))).hex()}" for _ in range(5_000)]
    text = "\n".join(items)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assign = [(m.start(), 0, m.end()) for m in re.finditer(r"token=([0-9a-f]+)", text)]
    hexes = [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]{24,}", text)]
    found = [(s.start, s.number, s.end) for s in secrets.find_secrets(docs).first().secrets]
    assert [s for s in found if s[1] < 3] == sorted(assign + hexes)
    at, clean = 0, ""
    for start, _, end in found:
        if start >= at:
            clean += text[at:start] + "[secret]"
        at = max(at, end)
    assert secrets.redact(docs).first().text == clean + text[at:]


def test_planted_keys_are_caught(spark):
    """Made-up random keys of 20 to 64 characters in prose, against identifiers and paths of the same lengths.

    Measured: 79 of 100 keys of 20 characters are caught, at least 98 of 100 longer ones, and 4 of 100 names flagged.
    """
    rng = random.Random(9)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    names = ["user", "Order", "total", "price", "v2", "index", "Page", "2024", "report", "final", "copy", "img"]

    def name(length):
        text = ""
        while len(text) < length:
            text += rng.choice(names) + rng.choice("_-/")
        return text.strip("_-/") + "7"

    sizes = [n for n in (20, 32, 40, 64) for _ in range(100)]
    texts = [f"see {''.join(rng.choices(symbols, k=n))} here" for n in sizes] + [f"see {name(n)} here" for n in sizes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    hit = {r.doc_id for r in secrets.find_secrets(docs).where(F.size("secrets") > 0).select("row.doc_id").collect()}
    rates = {n: sum(k in hit for k, size in enumerate(sizes) if size == n) for n in (20, 32, 40, 64)}
    assert rates[20] >= 70 and min(rates[n] for n in (32, 40, 64)) >= 95
    assert sum(k >= len(sizes) for k in hit) <= 0.05 * len(sizes)


def test_encoding_and_decoding_match_the_tokenizer_library(documents, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.row.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(documents, path), path).collect()}
    for doc, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc].ids == ids
        assert got[doc].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(nothing, path).count() == 0


def test_long_words_are_encoded_in_windows():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe.word_encoder(path)
    rng = random.Random(1)
    for pieces in ("etaoinshrdlu", ["th", "in", "an", "aa", "er"]):
        text = "".join(rng.choices(pieces, k=5000))
        assert np.frombuffer(b"".join(encoder.encode(text)), np.int32).tolist() == library.encode(
            text, add_special_tokens=False
        ).ids


def test_packing_loses_no_token(documents, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(documents, path, length=64).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.row.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text, *_ in rows:
        ids = b"".join(bytes(p.ids) for p in sorted(by_doc[doc], key=lambda p: p.start))
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(ids, "<u4").tolist() == expected
    for sequence, places in by_sequence.items():
        ends = [0, *(offset + size for offset, size in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1]
        assert ends[-1] == 64 or sequence == max(by_sequence)
    assert packing.pack(nothing, path).count() == 0


def test_white_space_of_any_length_is_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, tokenizer = Tokenizer.from_file(path), packing.ByteLevelTokenizer(path)
    mixed = "".join(random.Random(4).choices(" \n\t\r\x85\u3000", k=1_100_000))
    for text in (" " * 1_100_000 + "end", "start" + "\n" * 1_100_000, f"a {mixed}b", f"a{mixed}<|endoftext|>{mixed}\x1c"):
        assert tokenizer.ids(text, 1).tolist() == [*library.encode(text, add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("tree", [repeats.TREE, 10_000])
def test_repeated_passages(documents, rows, tree):
    words = {doc: WORD.findall(text or "") for doc, text, *_ in rows}
    counts = collections.Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = {r.doc: r for r in repeats.remove_repeats(documents, tree=tree).collect()}
    for doc, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for j in range(35)}
        assert (got[doc].n_words, got[doc].n_removed) == (len(w), len(gone))
        assert got[doc].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_repeated_rows_repeat_each_other(spark, nothing):
    text = " ".join(f"w{k}" for k in range(40))
    twice = spark.createDataFrame([(1, text), (1, text), (None, "short")], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeats.remove_repeats(twice).collect()) == [0, 40, 40]
    assert repeats.remove_repeats(nothing).count() == 0


def test_near_copies(documents, rows, nothing):
    sets = {}
    for doc, text, *_ in rows:
        w = WORD.findall(low(text or ""))
        sets[doc] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    got = {r.doc: (r.n_shingles, r.component, r.kept) for r in near_copies(documents).collect()}
    assert got == {doc: (len(s), group[doc], group[doc] == doc) for doc, s in sets.items()}
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group.values()))
    assert drop_near_copies(nothing).count() == 0


def test_near_copies_within_a_family_of_alike_documents(spark):
    """Edits of one text: linked pairs are just alike enough (0.756), all others nearly so.

    This is the hardest case for hashed keys; still no link may lie between two groups.
    """
    rng = random.Random(3)
    base = [f"word{k}" for k in range(40)]
    texts = []
    for number in range(400):
        words = list(base)
        at = rng.randrange(36)
        for k in {at, at + rng.randrange(4)}:
            words[k] = f"edit{number}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(36)} for t in texts]
    linked = {
        (a, b)
        for b in range(len(sets))
        for a in range(b)
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    }
    family = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    group = {r.doc: r.component for r in near_copies(family).collect()}
    apart = [pair for pair in linked if group[pair[0]] != group[pair[1]]]
    assert linked and not apart


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(chain.union(spark.createDataFrame([(100, 99), (7, 7)], "a long, b long"))).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_top_k(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    vectors += [(7, vectors[7][1]), (300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in top_k.nearest(frame, F.col("vec_id") % 50 == 0, block_rows=64).collect())
    usable = vectors[:301]
    whole = np.floor(256 * np.array([v for _, v in usable], np.float32).astype(float)).astype(int)
    expected = []
    for at, (query, _) in enumerate(usable):
        if query % 50 == 0:
            order = sorted((-int(whole[at] @ whole[o]), usable[o][0]) for o in range(len(usable)) if o != at)[:5]
            expected += [(query, rank + 1, vec, -score) for rank, (score, vec) in enumerate(order)]
    assert got == sorted(expected)
    assert top_k.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_chats_keep_the_longest_log(spark):
    turns = ["hi <|user|>", "hello", "more", None]
    logs = {1: turns[:2], 2: turns, 3: turns, 4: ["hi <|user|>", "other"], 5: turns[:1]}
    rows = [(c, n, "user" if n % 2 == 0 else "assistant", t) for c, log in logs.items() for n, t in enumerate(log)]
    frame = spark.createDataFrame([*rows, rows[0], (None, None, None, "lost")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chats.format_conversations(frame).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in got.items()} == {2: (4, 2), 4: (2, 1), None: (1, 1)}
    assert got[4].rendered == "<|user|>\nhi < |user|><|end|>\n<|assistant|>\nother<|end|>\n"
    assert chats.format_conversations(frame.limit(0)).count() == 0
