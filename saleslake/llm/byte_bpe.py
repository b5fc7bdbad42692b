"""Byte-level BPE encoding with an index from symbol pairs to their positions."""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from saleslake.llm.tables import map_texts, split_at_spaces

#: Contractions, then letters, numbers and other signs with one leading space, then white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class WordMemo(dict):
    """Encodings of distinct words, computed for a whole batch at once and then joined to texts.

    ``encode`` takes a list of unseen words and returns one bytes value for
    each. Past ``limit`` entries the memo starts afresh, so memory is bounded
    however many distinct words a corpus has.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 800_000):
        super().__init__()
        self._encode, self._limit = encode, limit
        self._new: list[str] = []
        self._values: list[bytes] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self._new.append(word)
        return number

    def join(self, texts: list[str], split: Callable[[str], list[str]]) -> list[bytes]:
        """The joined encodings of each text's words."""
        if len(self) > self._limit:
            self.clear()
            self._values.clear()
        numbers = [array("i", map(self.__getitem__, split(text))) for text in texts]
        self._values += self._encode(self._new)
        self._new = []
        return [b"".join(map(self._values.__getitem__, own)) for own in numbers]


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        size = max(vocab.values()) + 1
        left, right = (np.array([vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order
        self._left, self._right = left, right
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        to_byte = printable_bytes()
        self._byte_ids = np.zeros(256, np.int64)
        for char, byte in to_byte.items():
            self._byte_ids[byte] = vocab[char]
        self._bytes = [b""] * size
        for token, i in vocab.items():
            self._bytes[i] = bytes(map(to_byte.__getitem__, token))
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._bytes += [b""] * (max([0, *self._special.values()]) + 1 - size)
        for token, i in self._special.items():
            self._bytes[i] = token.encode()
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        self._memo = WordMemo(self._encode_words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; special tokens' strings in a text get their own ids."""
        return [np.frombuffer(ids, "<u4") for ids in self._memo.join(texts, self._split)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _split(self, text: str) -> list[str]:
        """Pieces that no token crosses: a word with the space before it.

        A single space always starts a new piece. Texts with longer runs of
        white space are left to the pattern, which looks at whole runs.
        """
        if self._cut and any(s in text for s in self._special):
            return [w for part in self._cut.split(text) for w in ([part] if part in self._special else self._words(part))]
        return self._words(text)

    @staticmethod
    def _words(text: str) -> list[str]:
        words = split_at_spaces(text)
        return PIECES.findall(text) if words is None else words

    def _encode_words(self, words: list[str]) -> list[bytes]:
        pieces = [[w] if w in self._special else PIECES.findall(w) for w in words]
        distinct = list({p for own in pieces for p in own if p not in self._special})
        ids = dict(zip(distinct, self.merge(distinct), strict=True)) | {s: np.array([i], "<u4").tobytes() for s, i in self._special.items()}
        return [b"".join(map(ids.__getitem__, own)) for own in pieces]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where the pair never merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._ranks[at], -1)

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, all words at once.

        The words' symbols lie in one array, a gap after each word. An index
        maps each pair's rank to all positions where the pair occurs. Ranks
        are applied in ascending order: a merge rewrites its positions and
        adds the pairs that arise there, whose ranks are always higher. A
        position may be listed twice; merging it again changes nothing.
        """
        if not words:
            return []
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) + 1 for w in raw])
        symbols = self._byte_ids[np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)]
        symbols[ends - 1] = -1
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = self._rank(symbols[positions], symbols[after[positions]])
            found = ranks >= 0
            positions, ranks = positions[found], ranks[found]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for start, end, rank in zip(starts, [*starts[1:], len(ranks)], ranks[starts].tolist(), strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(positions[start:end])

        add(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            a, b = self._left[rank], self._right[rank]
            at = at[(symbols[at] == a) & (symbols[after[at]] == b)]
            if a == b:
                at = _every_other(np.unique(at), after)
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self._merged[rank], -2
            following = after[gone]
            after[at] = following
            before[following] = at
            earlier = before[at]
            add(np.concatenate([at, earlier[earlier >= 0]]))
        kept = symbols != -2
        ids = symbols[kept]
        cuts = np.flatnonzero(ids == -1)
        data, bounds = ids.astype("<u4").tobytes(), (cuts * 4).tolist()
        return [data[start:end] for start, end in zip([0, *(c + 4 for c in bounds[:-1])], bounds, strict=True)]


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping positions (aaa), those that merge when read from the left."""
    kept, taken = [], -1
    for position, follower in zip(at.tolist(), after[at].tolist(), strict=True):
        if position != taken:
            kept.append(position)
            taken = follower
    return np.array(kept, np.int64)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, digests: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds ``n_tokens``, and either ``ids`` (little-endian unsigned 32-bit) and
    ``decoded``, or with ``digests`` their SHA-256 as lowercase hex. The column
    ``text`` is replaced, all other columns are kept. A null text counts as
    empty: no tokens, an empty decoded text. Repeated rows stay repeated.
    """
    from hashlib import sha256

    def make():
        bpe = load(tokenizer_path)

        def compute(texts: list[str]) -> dict:
            ids = bpe.encode(texts)
            out = {"n_tokens": [len(i) for i in ids]}
            if digests:
                return out | {"ids_sha256": [sha256(i.tobytes()).hexdigest() for i in ids], "decoded_sha256": [sha256(bpe.decode(i).encode()).hexdigest() for i in ids]}
            return out | {"ids": [i.tobytes() for i in ids], "decoded": [bpe.decode(i) for i in ids]}

        return compute

    return map_texts(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "n_tokens long, ids binary, decoded string")
