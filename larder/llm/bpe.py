"""Streaming byte-pair encoding and decoding with constant working memory.

A merge further right can change how earlier symbols are joined, but only
through a chain of overlapping merges of ever higher priority.  The longest
such chain in the merge list is the lookahead after which a token is final, so
the encoder holds a window of a word, emits the tokens that lie the lookahead
before its end and moves on.  A word of any length needs no more than that.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Encoded words, and pieces of text between white space, remembered by each
# Python worker (about 150 bytes each).
REMEMBERED = 500_000
# Characters or tokens handled at a time.
BLOCK = 1 << 16
WORD_END = "</w>"
# A merge is one number: its rank above the 32 bits of the joined token.
TOKEN_BITS = (1 << 32) - 1
NO_MERGE = 1 << 62


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], length: dict[int, int]) -> int:
    """Symbols after a token's end that can still change it, at most.

    ``merges`` lists (left, right, joined) by priority; ``length`` gives a
    token's symbols.  Token t can be undone only if a merge takes its right
    edge (t itself or the last part it was built from) before that edge is
    used; whether that merge happens depends on its own right side, at a higher
    priority again.
    """
    parts: dict[int, tuple[int, int]] = {}
    ranks: dict[int, list[int]] = {}
    reach: dict[int, list[int]] = {}

    def beyond(token: int, before: int) -> int:
        most = 0
        while True:
            at = bisect_left(ranks.get(token, ()), before)
            if at:
                most = max(most, reach[token][at - 1])
            if token not in parts:
                return most
            built, token = parts[token]
            before = min(before, built)

    for rank, (left, right, joined) in enumerate(merges):
        far = length[right] + beyond(right, rank)
        ranks.setdefault(left, []).append(rank)
        reach.setdefault(left, []).append(max(far, reach[left][-1] if left in reach and reach[left] else 0))
        parts.setdefault(joined, (rank, right))
    return max((max(r) for r in reach.values()), default=0)


class WordEncoder:
    """Encoder for vocabularies that mark word ends, read from a tokenizer's JSON file.

    Texts are composed (NFC), lower-cased and cut into letters, single digits
    and other symbols; white space is dropped.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_alphabet()
        self._inner = [vocabulary[c] for c in letters]
        self._last = [vocabulary[c + WORD_END] for c in letters]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in spec["model"]["merges"]]
        self._merge = {(a, b): rank << 32 | joined for rank, (a, b, joined) in enumerate(merges)}
        self._length = {i: len(token.removesuffix(WORD_END)) for token, i in vocabulary.items()}
        self.lookahead = sufficient_lookahead(merges, self._length)
        self._known: dict[str, bytes] = {}

    def _join(self, symbols: list[int]) -> list[int]:
        """Apply the merges in order of priority, from the left, until none fits."""
        fitting = self._merge.get
        found = [fitting(pair, NO_MERGE) for pair in zip(symbols, symbols[1:])]
        while found and (best := min(found)) != NO_MERGE:
            i = found.index(best)
            symbols[i : i + 2] = [best & TOKEN_BITS]
            del found[i]
            if i:
                found[i - 1] = fitting((symbols[i - 1], symbols[i]), NO_MERGE)
            if i < len(found):
                found[i] = fitting((symbols[i], symbols[i + 1]), NO_MERGE)
        return symbols

    def _word(self, word: str) -> Iterator[int]:
        data = word.encode("utf-8")
        at, window = 0, 2 * self.lookahead + 64
        while len(data) - at > window:
            tokens, end = self._join([self._inner[b] for b in data[at : at + window]]), at
            for token in tokens:
                if end + self._length[token] > at + window - self.lookahead:
                    break
                end += self._length[token]
                yield token
            at = end
        yield from self._join([*(self._inner[b] for b in data[at:-1]), self._last[data[-1]]])

    def _piece(self, piece: str) -> bytes:
        """Ids of text without white space, as 32-bit integers."""
        found = self._known.get(piece)
        if found is None:
            words = self._words.findall(piece)
            if words == [piece]:
                found = array("i", self._word(piece)).tobytes()
            else:
                found = b"".join(map(self._piece, words))
            if len(piece) < 64:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                self._known[piece] = found
        return found

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of ``text`` as blocks of 32-bit integers; strings of special tokens give their ids."""
        parts = self._special.split(text) if "<|" in text else [text]
        for part in parts:
            if part in self.special:
                yield np.int32(self.special[part]).tobytes()
                continue
            for block in blocks_at_spaces(part):
                # A capital sigma becomes the same letter everywhere, also at a word's end.
                plain = unicodedata.normalize("NFC", block).replace("Σ", "σ").lower()
                yield b"".join(map(self._piece, split_at_spaces(plain)))


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, loaded once per Python worker with all it remembers."""
    return WordEncoder(path)


# Python's own split also cuts at four control characters that are not white space.
_CONTROLS = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\s+")


def split_at_spaces(text: str) -> list[str]:
    return [p for p in _SPACE.split(text) if p] if _CONTROLS.search(text) else text.split()


def blocks_at_spaces(text: str) -> Iterator[str]:
    """``text`` in blocks of at least ``BLOCK`` characters, each but the last ending before white space."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + BLOCK) if len(text) - at > BLOCK else None
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


class TokenDecoder:
    """Text of token ids: their tokens' strings joined by blanks.

    The bytes pass through an incremental UTF-8 decoder, so a character split
    between blocks or tokens is held back until it is complete.
    """

    def __init__(self, path: str, separator: str = " "):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._bytes = {i: (separator + token).encode("utf-8") for token, i in tokens.items()}
        self._skip = len(separator)

    def decode(self, ids: list[int]) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), BLOCK):
            text = state.decode(b"".join(map(self._bytes.__getitem__, ids[at : at + BLOCK])))
            yield text if at else text[self._skip :]
        yield state.decode(b"", True)


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, so that little is held as Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_texts(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``row`` (the other columns of each row) and ``ids`` (array of int), for every whole text.

    ``tokenizer`` is the path of a JSON file that all executors can read.  Null
    and empty texts have no ids.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in in_slices(batches):
            ids = [b"".join(encoder.encode(t)) if t else b"" for t in batch.column("body").to_pylist()]
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.ListArray.from_arrays(pa.array(offsets), values)], ["row", "ids"]
            )

    rows = documents.select(
        F.struct(*(c for c in documents.columns if c != text)).alias("row"), F.col(text).alias("body")
    )
    return rows.mapInArrow(encoded, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``row``, ``ids`` and ``decoded``, the text of the ids of ``encode_texts``."""

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TokenDecoder(tokenizer)
        for batch in in_slices(batches):
            texts = ["".join(decoder.decode(ids.as_py())) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["row", "ids", "decoded"])

    kind = encoded.schema["row"].dataType.simpleString()
    return encoded.mapInArrow(decoded, f"row {kind}, ids array<int>, decoded string")
