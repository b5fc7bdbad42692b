"""Exact token counts at every prefix of a text, by dynamic programming."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from saleslake.llm.tables import Memo, map_texts, split_at_spaces

#: What the tokenizer puts in place of a space, and before each text.
SPACE = "▁"


class PrefixCounter:
    """Counts the tokens of every prefix of a text under a byte-fallback BPE piece model.

    The encoding of a prefix is the encoding of a shorter prefix plus one last
    piece: the only piece ending there that stays whole beside the piece before
    it. So one pass over the characters finds each prefix's last piece and its
    count, and no prefix is encoded anew. Pieces never run past a space into
    the next word, so each distinct word is worked out once.
    """

    def __init__(self, path: str):
        model = model_format.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        model.normalizer_spec.add_dummy_prefix = False
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self._pieces = {p.piece for p in model.pieces if p.type == p.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self._pieces):
            raise ValueError("the model has pieces that run across a space")
        self._starts = {p[:n] for p in self._pieces for n in range(len(p) + 1)}
        self._next: dict[str, str] = {}
        self._ending: dict[str, tuple[str, ...]] = {}
        self._whole: dict[tuple[str, str], bool] = {}
        self._memo = Memo(self.steps)

    def steps_of(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the change in token count that each character brings, the leading space mark first."""
        return [np.frombuffer(own, np.int8) for own in map(self._memo.join, map(self._split, texts))]

    @staticmethod
    def _split(text: str) -> list[str]:
        if not text:
            return []
        words = None if SPACE in text else split_at_spaces(" " + text)
        return [" " + text] if words is None else words

    def _advance(self, seen: str) -> str:
        """The longest ending of ``seen`` with which some piece starts."""
        found = seen
        while found not in self._starts:
            found = found[1:]
        self._next[seen] = found
        return found

    def _pieces_ending(self, state: str) -> tuple[str, ...]:
        found = self._ending[state] = tuple(state[i:] for i in range(len(state)) if state[i:] in self._pieces)
        return found

    def _stay_whole(self, left: str, right: str) -> bool:
        found = self._whole[left, right] = self._library.encode(left + right, out_type=str) == [left, right]
        return found

    def steps(self, word: str) -> bytes:
        """Changes in token count along one word, a signed byte for each character."""
        word = word.replace(" ", SPACE)
        counts, last, out, state = [0], [""], [], ""
        ahead, ending, whole = self._next, self._ending, self._whole
        for i, char in enumerate(word, 1):
            seen = state + char
            state = ahead.get(seen)
            if state is None:
                state = self._advance(seen)
            for piece in ending.get(state) or self._pieces_ending(state):
                before = i - len(piece)
                left = last[before]
                if not left:
                    break
                fits = whole.get((left, piece))
                if fits or fits is None and self._stay_whole(left, piece):
                    break
            else:  # no piece has this character: one token for each of its bytes, and nothing merges across it
                state, piece, before = "", "", i - 1
            count = counts[before] + (1 if piece else len(char.encode()))
            out.append((count - counts[-1]) & 255)
            counts.append(count)
            last.append(piece)
        return bytes(out)


@lru_cache(maxsize=2)
def load(path: str) -> PrefixCounter:
    """The counter of a model file, loaded once per Python worker."""
    return PrefixCounter(path)


def tokens_in_prefix(steps: bytes, n_chars: int) -> int:
    """Tokens of the text's first ``n_chars`` characters, from its stored steps."""
    return int(np.frombuffer(steps, np.int8)[: n_chars + 1].sum(dtype=np.int64)) if n_chars else 0


def longest_prefix(steps: bytes | np.ndarray, max_tokens: int) -> int:
    """Characters of the longest prefix that has at most ``max_tokens`` tokens."""
    changes = np.frombuffer(steps, np.int8) if isinstance(steps, bytes) else steps
    fitting = np.flatnonzero(np.cumsum(changes[1:], dtype=np.int64) + (changes[0] if len(changes) else 0) <= max_tokens)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = 4096, keep_steps: bool = True) -> DataFrame:
    """Count the tokens of every whole text and of its prefixes.

    Replaces ``text`` by ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more
    than ``max_tokens``) and ``fitting_chars``: how many characters may stay for
    the text to hold at most ``max_tokens`` tokens. With ``keep_steps`` the
    column ``prefix_steps`` stores the count at every prefix, which
    ``tokens_in_prefix`` and ``longest_prefix`` read without encoding again. A
    null or empty text has no bytes and no tokens. All other columns and
    repeated rows are kept.
    """

    def make():
        counter = load(model_path)

        def compute(texts: list[str]) -> dict:
            steps = counter.steps_of(texts)
            counts = [int(s.sum(dtype=np.int64)) for s in steps]
            out = {
                "n_bytes": [len(t.encode()) for t in texts],
                "n_tokens": counts,
                "over_limit": [n > max_tokens for n in counts],
                "fitting_chars": [longest_prefix(s, max_tokens) if n > max_tokens else len(t) for s, n, t in zip(steps, counts, texts, strict=True)],
            }
            return out | {"prefix_steps": [s.tobytes() for s in steps]} if keep_steps else out

        return compute

    return map_texts(docs, make, "n_bytes long, n_tokens long, over_limit boolean, fitting_chars long" + ", prefix_steps binary" * keep_steps)
