"""Token ids of whole texts, encoding each word once: an exact cache in front of a ``tokenizers`` tokenizer."""

from __future__ import annotations

import os

import numpy as np

from stationlab.llm import textscan

_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
# ASCII punctuation that never belongs to a word; an apostrophe may ("'s", "'ll").
_MARK = np.isin(np.arange(256), [b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b != 0x27])
_SPECIAL = b"<|"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and encodes every word by itself.

    Such a tokenizer gives a text the ids of its pieces, cut at white space and between ASCII letters and
    punctuation, one after the other. The ids of recent pieces are kept in a table of fixed size (about 35 MB),
    so only new pieces are encoded. Texts that hold ``<|`` may name special tokens and are encoded whole.
    """

    SLOT_BITS, WIDTH = 20, 12

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per task, as Spark counts cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.keys = np.zeros(1 << self.SLOT_BITS, np.uint64)
        self.sizes = np.zeros(1 << self.SLOT_BITS, np.uint8)
        self.ids = np.zeros((1 << self.SLOT_BITS, self.WIDTH), kind)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces end to end, and how many each has.

        Pieces are encoded as one text with a digit word between them, which is much faster than one by one;
        if some piece holds that digit, or the digit's id turns up elsewhere, they are encoded one by one.
        """
        if not any("0" in p or "<|" in p for p in pieces):
            joined = self.tokenizer.encode_batch_fast([" 0 ".join(pieces) + " 0"], add_special_tokens=False)[0].ids
            ids = np.array(joined, np.uint32)
            between = np.flatnonzero(ids == ids[-1])
            if len(between) == len(pieces):
                return np.delete(ids, between), np.diff(between, prepend=-1) - 1
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: textscan.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk end to end, and where each text's ids start."""
        data = texts.data
        inside = textscan.SPACED_WORD[data]
        letter, mark = _LETTER[data], _MARK[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
        raw = data.tobytes()
        at = raw.find(_SPECIAL)
        fold = self.folds_case and at < 0
        while at >= 0:  # a text with special tokens is one piece
            text = int(np.searchsorted(texts.starts, at, "right")) - 1
            lo, hi = int(texts.starts[text]), int(texts.starts[text + 1])
            inside[lo:hi], cut[lo:hi] = True, False
            at = raw.find(_SPECIAL, hi)
        start, end = textscan.spans(texts, inside, np.flatnonzero(cut))
        first = np.searchsorted(start, texts.starts)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        keys = textscan.range_keys(texts, start, end, fold)
        if not fold:
            keys = textscan.mix(keys + np.uint64(1))  # apart from the folded keys of other chunks
        slot = (keys >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        known = self.keys[slot] == keys
        sizes = self.sizes[slot].astype(np.int64)
        new = np.flatnonzero(~known)
        if len(new):
            order = new[np.argsort(keys[new], kind="stable")]
            fresh = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
            one = order[fresh]
            pieces = [raw[a:b].decode() for a, b in zip(start[one].tolist(), end[one].tolist())]
            plain = [k for k, p in enumerate(pieces) if "0" not in p and "<|" not in p]
            odd = sorted(set(range(len(pieces))) - set(plain))
            (ids, n), (more, m) = (self._encode([pieces[k] for k in group]) if group else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
                                   for group in (plain, odd))
            one = one[plain + odd]
            ids, lengths = np.concatenate((ids, more)), np.concatenate((n, m))
            begins = np.cumsum(lengths) - lengths
            rank = np.argsort(np.array(plain + odd))
            which = rank[np.cumsum(fresh) - 1]  # the encoded piece of each entry of ``order``
            sizes[order] = lengths[which]
        total = np.concatenate(([0], np.cumsum(sizes)))
        out = np.empty(total[-1], np.uint32)

        def place(pieces: np.ndarray, pool: np.ndarray, begin: np.ndarray) -> None:
            n = sizes[pieces]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            out[np.repeat(total[pieces], n) + step] = pool[np.repeat(begin, n) + step]

        old = np.flatnonzero(known)
        place(old, self.ids.reshape(-1), slot[old] * self.WIDTH)
        if len(new):
            place(order, ids, begins[which])
            short = lengths <= self.WIDTH
            into, begin, n = slot[one][short], begins[short], lengths[short]
            take = np.minimum(begin[:, None] + np.arange(self.WIDTH), max(len(ids) - 1, 0))
            if len(ids):
                self.ids[into] = ids[take]
            self.sizes[into], self.keys[into] = n, keys[one][short]
        return out, total[first]


_encoders: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process for a tokenizer, so that later tasks find its table filled."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
