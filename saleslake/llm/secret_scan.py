"""Secrets in texts: known formats, and random strings found by how badly they compress into tokens."""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from functools import lru_cache
from hashlib import sha256

import tiktoken
from pyspark.sql import DataFrame

from saleslake.llm.tables import map_texts

#: A secret assigned to a telling name; letters count in either case, but only those of ASCII.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Strings without a break that are long enough to hold a key.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: The same for one part of such a string, between the signs that join names in paths and addresses.
PART = re.compile(r"(?<![A-Za-z0-9+])[A-Za-z0-9+]{16,}")
#: Keys mix letters with digits, or small letters with capitals.
MIXED = re.compile(r"(?=.*[A-Za-z])(?=.*[0-9])|(?=.*[a-z])(?=.*[A-Z])")
#: Digests of the usual lengths (MD5 to SHA-512) and UUIDs: random by nature, but not secret.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})\Z")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z")
#: Identifiers people write: words, dates and numbers joined by signs, such as order-2024-0117 or v2_final_report.
IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*\Z")
KINDS = ("assign", "access", "hex", "random")

#: How the vocabulary's training text was cut into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python worker."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def find_spans(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each secret in order; kinds are numbered as in ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    starts, reach = [], [0]  # where known secrets start, and how far they reach up to there
    for start, _, end in sorted(spans):
        starts.append(start)
        reach.append(max(reach[-1], end))

    def is_random(m: re.Match) -> bool:
        word = m[0]
        if not MIXED.match(word) or DIGEST.match(word) or UUID.match(word) or IDENTIFIER.match(word):
            return False
        if reach[bisect_left(starts, m.end())] > m.start():
            return False
        return len(word) <= max_chars_per_token * len(encoding.encode_ordinary(word))

    for m in CANDIDATE.finditer(text):
        found = [m] if is_random(m) else filter(is_random, PART.finditer(text, m.start(), m.end()))
        spans += [(f.start(), 3, f.end()) for f in found]
    return sorted(spans)


def scan_secrets(docs: DataFrame, ranks_path: str, max_chars_per_token: float = 2.0) -> DataFrame:
    """Find secrets in every whole text.

    Text that people write takes few tokens for its length; a random string
    takes many. A string of 16 or more characters that mixes letters with digits,
    or small letters with capitals, counts as a secret if it has at most ``max_chars_per_token`` characters per
    token and is no known digest, UUID or readable identifier, nor part of a
    secret found by its format. In a longer string that is readable on the
    whole, such as an address with a key at its end, each part between ``/``,
    ``=``, ``_`` and ``-`` is judged in the same way. Replaces ``text`` by ``n_assign``,
    ``n_access``, ``n_hex``, ``n_random``, ``base_sha256`` (of the spans found
    by format) and ``spans``, comma-joined ``kind:start:end`` in code points,
    the end exclusive. A null or empty text has no spans. All other columns and
    repeated rows are kept.
    """

    def make():
        encoding = vocabulary(ranks_path)

        def compute(texts: list[str]) -> dict:
            found = [find_spans(t, encoding, max_chars_per_token) for t in texts]
            joined = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
            counts = {f"n_{name}": [sum(s[1] == i for s in spans) for spans in found] for i, name in enumerate(KINDS)}
            base = [sha256(joined([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
            return counts | {"base_sha256": base, "spans": list(map(joined, found))}

        return compute

    return map_texts(docs, make, "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
