"""Token counts of whole texts from the lengths of their pre-tokens, without encoding the texts.

A byte-level tokenizer encodes every pre-token (a word with the space before it, a number, a run of punctuation or of
white space) by itself, so a text has as many tokens as its pre-tokens together. Their lengths come from two tiers:

1. The entries of the tokenizer's own vocabulary are the pre-tokens that are frequent in ordinary text. Their lengths
   are counted once and broadcast as a sorted table of hashes, about half a megabyte whatever the corpus.
2. Every other pre-token is encoded where it turns up, and its length kept in a table of fixed size in that worker.

Texts are read once, where they lie: no pre-token is ever shuffled or counted over the corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm import textscan
from stationlab.llm.tokens import tokenizer_text

UNKNOWN, LETTER, NUMBER, SPACE, OTHER = range(5)
#: What may follow an apostrophe that starts a pre-token: with it, these letters are one.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
LONGEST_KEPT = np.iinfo(np.uint16).max


class PreTokens:
    """Cuts the texts of a chunk into the pre-tokens of a byte-level tokenizer.

    Which characters are letters, numbers or white space is asked of the tokenizer, once for each character seen.
    """

    def __init__(self, tokenizer):
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.kinds = np.zeros(0x110000, np.uint8)
        self.special = [str(t.content).encode() for t in tokenizer.get_added_tokens_decoder().values()]

    def _learn(self, codes: np.ndarray) -> None:
        """A character shares a pre-token with a letter, a digit or a mark if it is of that kind."""
        for code in codes.tolist():
            joins = lambda other: len(self.pre_tokenizer.pre_tokenize_str(other + chr(code))) == 1
            self.kinds[code] = LETTER if joins("a") else NUMBER if joins("1") else OTHER if joins("!") else SPACE

    def _specials(self, texts: textscan.Texts) -> list[tuple[int, int]]:
        """Byte ranges of special tokens, the first of overlapping ones."""
        raw, found, place = texts.data.tobytes(), [], 0
        if any(s in raw for s in self.special):
            hits = sorted((at, -len(s)) for s in self.special for at in _occurrences(raw, s))
            for at, size in hits:
                if at >= place and np.searchsorted(texts.starts, at, "right") == np.searchsorted(texts.starts, at - size, "left"):
                    found.append((at, at - size))
                    place = at - size
        return found

    def cut(self, texts: textscan.Texts) -> tuple[np.ndarray, np.ndarray]:
        """First byte of every pre-token, in order, and which of them are special tokens."""
        heads = np.flatnonzero((texts.data & 0xC0) != 0x80)
        codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        n = len(codes)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, bool)
        kind = self.kinds[codes]
        if not kind.all():
            self._learn(np.unique(codes[kind == UNKNOWN]))
            kind = self.kinds[codes]
        specials = self._specials(texts)
        edges = np.concatenate((texts.starts, np.array(specials, np.int64).ravel()))
        edge = np.zeros(n + 1, bool)  # nothing reaches over the ends of texts and special tokens
        edge[np.searchsorted(heads, edges)] = True

        begins = edge[:-1].copy()
        begins[1:] |= kind[1:] != kind[:-1]
        # White space before a word: its last character stands alone, or belongs to the word if it is a plain space.
        before_word = np.zeros(n, bool)
        before_word[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:-1]
        begins |= before_word
        joined = np.flatnonzero(before_word & (codes == 0x20)) + 1
        begins[joined] = False
        quotes = np.flatnonzero(begins & (codes == 0x27))
        for ending in ENDINGS:
            at = quotes[quotes + len(ending) < n]
            for k, letter in enumerate(ending, 1):
                at = at[(codes[at + k] == ord(letter)) & ~edge[at + k]]
            begins[at + 1] = False
            after = at + len(ending) + 1
            begins[after[after < n]] = True
        for lo, hi in specials:
            lo, hi = np.searchsorted(heads, (lo, hi))
            begins[lo + 1: hi] = False
        start = heads[begins]
        return start, np.isin(start, [lo for lo, _ in specials])


def _occurrences(raw: bytes, part: bytes) -> Iterator[int]:
    at = raw.find(part)
    while at >= 0:
        yield at
        at = raw.find(part, at + 1)


class TokenCounter:
    """Counts the tokens of texts in one worker: the shared table first, then the worker's own."""

    SLOT_BITS = 20

    def __init__(self, tokenizer_json: str, frequent: tuple[np.ndarray, np.ndarray]):
        self.tokenizer = _tokenizer(tokenizer_json)
        self.pre_tokens = PreTokens(self.tokenizer)
        self.frequent_keys, self.frequent_sizes = frequent
        self.keys = np.zeros(1 << self.SLOT_BITS, np.uint64)
        self.sizes = np.zeros(1 << self.SLOT_BITS, np.uint16)

    def count(self, texts: textscan.Texts) -> np.ndarray:
        """Tokens of each text of a chunk."""
        start, special = self.pre_tokens.cut(texts)
        if not len(start):
            return np.zeros(len(texts), np.int64)
        end = np.append(start[1:], len(texts.data))
        keys = textscan.range_keys(texts, start, end)
        sizes = special.astype(np.int64)  # a special token is one token
        slot = (keys >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        kept = ~special & (self.keys[slot] == keys)
        sizes[kept] = self.sizes[slot[kept]]
        open_ = np.flatnonzero(~special & ~kept)
        if len(open_):
            new, first, back = np.unique(keys[open_], return_index=True, return_inverse=True)
            found = np.minimum(np.searchsorted(self.frequent_keys, new), len(self.frequent_keys) - 1)
            lengths = np.where(self.frequent_keys[found] == new, self.frequent_sizes[found], 0).astype(np.int64)
            rare = np.flatnonzero(lengths == 0)
            raw, at = texts.data.tobytes(), open_[first[rare]]
            pieces = [raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())]
            lengths[rare] = _lengths(self.tokenizer, pieces)
            sizes[open_] = lengths[back]
            short = lengths <= LONGEST_KEPT
            into = (new[short] >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
            # One write of keys and one of lengths, in the same order, so that the last of two in a slot wins in both.
            self.keys[into], self.sizes[into] = new[short], lengths[short]
        total = np.concatenate(([0], np.cumsum(sizes)))
        return np.diff(total[np.searchsorted(start, texts.starts)])


def _lengths(tokenizer, pieces: list[str]) -> np.ndarray:
    return np.fromiter((len(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)), np.int64, len(pieces))


def _tokenizer(tokenizer_json: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per task, as Spark counts cores
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


def frequent_lengths(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the vocabulary's entries that are whole pre-tokens, and the number of tokens of each."""
    tokenizer = _tokenizer(tokenizer_json)
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    entries = [e for e in tokenizer.decode_batch([[i] for i in ids]) if e and "�" not in e]
    texts = next(textscan.chunks(pa.array([" ".join(entries)]), 1 << 30))
    size = np.fromiter((len(e.encode()) for e in entries), np.int64, len(entries))
    start = np.cumsum(size + 1) - size - 1
    keys, first = np.unique(textscan.range_keys(texts, start, start + size), return_index=True)
    return keys, np.minimum(_lengths(tokenizer, entries)[first], LONGEST_KEPT).astype(np.uint16)


def _check(tokenizer_json: str) -> None:
    """Refuse a tokenizer whose texts are not the sum of their pre-tokens."""
    spec = json.loads(tokenizer_json)
    cut = spec["pre_tokenizer"] or {}
    plain = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space") and not spec["normalizer"])
    if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError("token counts need a byte-level tokenizer without normaliser, prefix space or stripping special tokens")


_counters: dict[int, TokenCounter] = {}


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``, as the tokenizer file's own library counts them.

    No tokens are added at the ends; the strings of special tokens within a text are one token each. Texts are never
    cut or truncated. A null text has no bytes and no tokens. Repeated rows and rows with a null id are counted each;
    other columns are ignored. Raises ``ValueError`` for a tokenizer that is not byte-level.
    """
    spec = tokenizer_text(tokenizer_path)
    _check(spec)
    shared = docs.sparkSession.sparkContext.broadcast((spec, frequent_lengths(spec)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, frequent = shared.value
        if hash(spec) not in _counters:  # later tasks of this worker find its table filled
            _counters.clear()
            _counters[hash(spec)] = TokenCounter(spec, frequent)
        counter = _counters[hash(spec)]
        for batch in batches:
            for texts in textscan.chunks(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["id"].slice(texts.lo, len(texts)), pa.array(np.diff(texts.starts)),
                                                  pa.array(counter.count(texts))], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {dict(rows.dtypes)['id']}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
