"""Every ready-to-run text job over whole tables with odd rows, against plain Python."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import jobs
from larder.llm.near_copies import near_copies
from tests.llm.test_ranked_search import brute_force as ranked

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def tokenizer(name):
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    made.no_truncation()
    made.no_padding()
    return made


def rows(frame, *columns):
    return collections.Counter(tuple(r) for r in frame.select(*columns).collect())


def test_url_verdicts(spark, folder):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    expected = collections.Counter()
    pages = pq.read_table(f"{folder}/pages.parquet", columns=["page_id", "url"])
    for page, url in zip(*(column.to_pylist() for column in pages.columns)):
        host, path = "", ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = low(host)
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        expected[page, host, path, best and best[0] + best[1], best[2] if best else "allow"] += 1
    assert rows(jobs.url_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict") == expected


def test_encode_round_trip(spark, folder, texts):
    words = tokenizer("word_bpe_49k.json")
    expected = collections.Counter()
    for doc, text in texts.items():
        ids = words.encode(text or "", add_special_tokens=False).ids
        expected[doc, len(ids), sha(" ".join(map(str, ids))), sha(words.decode(ids, skip_special_tokens=False))] += 1
    assert rows(jobs.encode_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_quality_verdicts(spark, folder, texts):
    got = {r.doc_id: r for r in jobs.quality_verdicts(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = collections.Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (doc, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed)
        assert tuple(got[doc])[:7] == expected
        assert not (failed and got[doc].kept)


def check_pieces(pieces, texts, end):
    """Every id of every document lies in one piece, and sequences have no gaps."""
    encode = tokenizer("byte_bpe_50k.json")
    of_document, of_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces:
        of_document[r.doc_id].append(r)
        of_sequence[r.sequence_id].append(r)
    assert of_document.keys() == texts.keys()
    for doc, text in texts.items():
        ids, at = [*encode.encode(text or "", add_special_tokens=False).ids, end], 0
        for r in sorted(of_document[doc], key=lambda r: r.start):
            assert r.start == at
            at += r.length
            assert zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes()) == r.ids_crc32
        assert at == len(ids)
    for parts in of_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    return of_document, of_sequence


def test_packed_sequences(spark, folder, texts):
    of_document, of_sequence = check_pieces(jobs.packed_sequences(spark, folder).collect(), texts, 1)
    tokens = sum(parts[0].doc_tokens for parts in of_document.values())
    assert all(r.doc_tokens == sum(p.length for p in parts) for parts in of_document.values() for r in parts)
    assert len(of_sequence) == math.ceil(tokens / 2048)


def test_whole_document_sequences(spark, folder, texts):
    of_document, of_sequence = check_pieces(jobs.whole_document_sequences(spark, folder).collect(), texts, 0)
    tokens = 0
    for parts in of_document.values():
        size = sum(r.length for r in parts)
        tokens += size
        assert len(parts) == math.ceil(size / 2048)
        parts.sort(key=lambda r: r.start)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert all(r.length == 2048 for r in parts[1:])
    assert len(of_sequence) <= 1.02 * tokens / 2048 + 1


def test_repeated_passage_removal(spark, folder, texts):
    words = {doc: WORD.findall(text or "") for doc, text in texts.items()}
    starts = collections.Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = collections.Counter()
    for doc, w in words.items():
        covered = {k + j for k in range(len(w) - 34) if starts[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected[doc, len(w), len(covered), sha(" ".join(x for k, x in enumerate(w) if k not in covered))] += 1
    assert rows(jobs.repeated_passage_removal(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_secret_spans(spark, folder, texts):
    assign = re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    got = {r.doc_id: r for r in jobs.secret_spans(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        text = text or ""
        # Ignoring case also takes the long s and the Kelvin sign for letters; they are none here.
        plain = text.replace("ſ", "?").replace("K", "?")
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(plain) if len(m[1]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        numbers = tuple(sum(kind == k for _, k, _, _ in found) for kind in range(3))
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        r = got[doc]
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (*numbers, sha(",".join(spans)))
        assert set(spans) <= set(r.spans.split(","))


def test_near_copy_groups(spark, folder, texts):
    sets, holders = {}, collections.defaultdict(list)
    for doc, text in texts.items():
        words = WORD.findall(low(text or ""))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    group = {doc: doc for doc in texts}

    def top(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for doc, own in sets.items():
        shared = collections.Counter(other for shingle in own for other in holders[shingle] if other < doc)
        for other, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[other]) - n):
                a, b = sorted((top(doc), top(other)))
                group[b] = a
    expected = collections.Counter((doc, len(own), top(doc), top(doc) == doc) for doc, own in sets.items())
    assert rows(jobs.near_copy_groups(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == expected


def test_nearest_vectors(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet")
    usable = [
        (i, np.floor(256 * np.array(v, float)).astype(int))
        for i, v in zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    expected = collections.Counter()
    for query, vector in usable:
        if query % 50 == 0:
            best = sorted((-int(vector @ other), i) for i, other in usable if i != query)[:5]
            expected.update((query, rank, i, -score) for rank, (score, i) in enumerate(best, 1))
    assert rows(jobs.nearest_vectors(spark, folder), "query_id", "rank", "vec_id", "score") == expected


def test_shared_line_removal(spark, folder, texts):
    holders = collections.defaultdict(set)
    keys = {doc: [low(x.strip(SPACES)) for x in (text or "").split("\n")] for doc, text in texts.items()}
    for doc, of_lines in keys.items():
        for key in of_lines:
            if len(key) >= 20:
                holders[key].add(doc)
    last = {key: max(docs) for key, docs in holders.items() if len(docs) >= 3}
    expected = collections.Counter()
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[doc]) if last.get(key, doc) == doc]
        expected[doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    assert rows(jobs.shared_line_removal(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_formatted_chats(spark, folder):
    logs = collections.defaultdict(set)
    for r in pq.read_table(f"{folder}/conversations.parquet").to_pylist():
        logs[r["conv_id"]].add((r["turn"], r["role"], r["text"]))

    def in_order(turn):
        return tuple((value is not None, value if value is not None else 0) for value in turn)

    ordered = {conv: [(r or "", t or "") for _, r, t in sorted(turns, key=in_order)] for conv, turns in logs.items()}
    same, inner = collections.defaultdict(list), set()
    for conv, turns in ordered.items():
        same[tuple(turns)].append(conv)
        inner |= {tuple(turns[:k]) for k in range(1, len(turns))}
    expected = collections.Counter()
    for turns, convs in same.items():
        if turns not in inner:
            plain = [(r.replace("<|", "< |"), t.replace("<|", "< |")) for r, t in turns]
            rendered = "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in plain)
            expected[min(convs), len(turns), len(convs), rendered] += 1
    assert rows(jobs.formatted_chats(spark, folder), "conv_id", "n_turns", "n_copies", "rendered") == expected


def test_documents_like_benchmark(spark, folder, texts):
    items = [tuple(r.values()) for r in pq.read_table(f"{folder}/benchmark.parquet", columns=["item_id", "text"]).to_pylist()]
    got = rows(jobs.documents_like_benchmark(spark, folder), "item_id", "rank", "doc_id", "score")
    assert set(got) == ranked(texts.items(), items)
    assert max(got.values()) == 1


def test_pipeline_stages_take_effect(spark, folder, texts, scratch, monkeypatch):
    """Each stage works on what the one before kept, and the packed ids are those of the last texts."""
    monkeypatch.setattr(corpus_pipeline, "work_folder", lambda spark, name: scratch)
    packed = corpus_pipeline.run(spark, folder).collect()
    stored = [spark.read.parquet(f"{scratch}/{number}") for number in range(len(corpus_pipeline.STAGES) - 1)]
    assert {tuple(docs.columns) for docs in stored} == {("doc_id", "text", "lang", "source", "n_chars")}
    quality, lines, copies, secrets = ({r.doc_id: r.text for r in docs.collect()} for docs in stored)
    good = {r.doc_id for r in jobs.quality_verdicts(spark, folder).where("kept").collect()}
    assert quality == {doc: texts[doc] for doc in good}
    assert lines.keys() == quality.keys() and lines != quality
    assert copies.items() <= lines.items() and len(copies) < len(lines)
    assert secrets.keys() == copies.keys()
    encode, found = tokenizer("byte_bpe_50k.json"), collections.defaultdict(dict)
    for r in packed:
        found[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    assert found.keys() == secrets.keys()
    for doc, text in secrets.items():
        ids = [i for start in sorted(found[doc]) for i in found[doc][start]]
        assert ids == [*encode.encode(text or "", add_special_tokens=False).ids, 1]


def test_rows_sharing_an_id_tie_their_copies_together(spark):
    texts = ["one two three four five six", "seven eight nine ten eleven twelve"]
    rows = [(4, texts[0]), (3, texts[0]), (3, texts[1]), (1, texts[1]), (3, ""), (7, ""), (None, texts[0]), (None, texts[1])]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = collections.Counter((r.doc, r.component, r.kept) for r in found)
    assert groups == {(4, 1, False): 1, (3, 1, False): 3, (1, 1, True): 1, (7, 7, True): 1, (None, None, True): 2}
