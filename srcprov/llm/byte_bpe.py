"""Byte-level byte-pair encoding of whole documents, and back.

The vocabulary is a published rank file (one line per token: base64 of its bytes,
and its rank); it is read, never trained.  A text is cut into pieces by a fixed
pattern.  A piece that is a token itself is found at once in a minimal perfect
hash; any other piece is merged from its bytes, which are linked to their
neighbours, with the mergeable pairs in a heap: a piece of n bytes costs
O(n log n) however long it is.
"""

from __future__ import annotations

import os
import re
import struct
from base64 import b64decode
from functools import cache
from heapq import heapify, heappop, heappush
from unicodedata import category

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from xxhash import xxh3_64_intdigest

from srcprov.llm.memo import Memo
from srcprov.llm.rows import documents, map_text

RANKS = "byte_bpe_50k.tiktoken"
#: The published split pattern of the vocabulary: as it is, for all texts, and for those in ASCII.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
ASCII_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: An example of each kind of character that the pattern tells apart: letter, number, symbol.
KINDS = "a1!"

GOLDEN, WORD = 0x9E3779B97F4A7C15, (1 << 64) - 1


@cache
def kind_of(character: str) -> str:
    """An older character of the same kind as one newer than Python's tables.

    The vocabulary's library is asked, with tokens that join a character's last
    byte to an example of its kind: they only apply where the pattern does not cut.
    """
    return next((k for k in KINDS if kind_library().encode_ordinary(character + k)[-1] > 255), KINDS[-1])


@cache
def kind_library() -> Encoding:
    joined = [bytes([last, ord(kind)]) for last in range(0x80, 0xC0) for kind in KINDS]
    tokens = [*(bytes([b]) for b in range(256)), *joined]
    return Encoding("kinds", pat_str=PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(tokens)})


class PerfectHash:
    """Gives each of n byte strings its own slot below n, and finds it again in constant time.

    Keys are dealt into small buckets; each bucket, largest first, has a shift
    that sends its keys to slots still free.  A bucket of one key names its
    slot (as a negative shift).  Any other string lands on some slot too, so
    the key kept there is compared.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = max(1, len(keys)), max(1, len(keys) // 4)
        self.seed = 0
        while not self.place(keys):
            self.seed += 1

    def place(self, keys: list[bytes]) -> bool:
        hashes = np.array([xxh3_64_intdigest(k, self.seed) for k in keys], np.uint64)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=self.buckets)
        starts = np.cumsum(counts) - counts
        free, slots, shifts = np.ones(self.size, bool), np.zeros(len(keys), np.int64), np.zeros(self.buckets, np.int64)
        for b in np.argsort(-counts, kind="stable"):
            if counts[b] < 2:
                break
            mine = order[starts[b]:starts[b] + counts[b]]
            for first in (0, *(1 << k for k in range(6, 24))):
                to = self.slots(hashes[mine], np.arange(first, max(64, 2 * first), dtype=np.uint64)[:, None])
                fits = free[to].all(axis=1)
                for i in range(len(mine)):
                    for j in range(i):
                        fits &= to[:, i] != to[:, j]
                if fits.any():
                    at = int(fits.argmax())
                    shifts[b], slots[mine], free[to[at]] = first + at, to[at], False
                    break
            else:
                return False
        single = order[starts[counts == 1]]
        slots[single] = np.flatnonzero(free)[:len(single)]
        shifts[bucket[single]] = -1 - slots[single]
        self.shifts, self.keys = shifts.tolist(), [None] * self.size
        for key, slot in zip(keys, slots.tolist()):
            self.keys[slot] = key
        return True

    def slots(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (((hashes ^ shifts) * np.uint64(GOLDEN) >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def find(self, key: bytes) -> int:
        """The slot of ``key``, or -1 if it is none of the keys."""
        h = xxh3_64_intdigest(key, self.seed)
        shift = self.shifts[h % self.buckets]
        slot = -1 - shift if shift < 0 else (((h ^ shift) * GOLDEN & WORD) >> 32) % self.size
        return slot if self.keys[slot] == key else -1


class ByteEncoder(Memo):
    """Maps a piece of text to its ids, packed as little-endian uint32."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.whole = PerfectHash(list(ranks))
        self.ids = [ranks[key] for key in self.whole.keys] + [-1]  # -1 for "not found" is the last place
        self.ranks, self.token = ranks, {i: key for key, i in ranks.items()}
        self.length = {i: len(key) for key, i in ranks.items()}
        self.byte = [ranks[bytes([b])] for b in range(256)]

    def compute(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.ids[self.whole.find(raw)]
        ids = [whole] if whole >= 0 else self.merge(raw)
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge(self, raw: bytes) -> list[int]:
        """Merge the pair of lowest rank, the leftmost of equals, until no two neighbours form a token."""
        size, rank, length = len(raw), self.ranks.get, self.length
        ids = [self.byte[b] for b in raw]
        after, before = list(range(1, size + 2)), list(range(-1, size))
        # one number holds the rank of a pair and, below it, the place of its left part
        pairs = [r * size + i for i in range(size - 1) if (r := rank(raw[i:i + 2])) is not None]
        heapify(pairs)
        while pairs:
            merged, left = divmod(heappop(pairs), size)
            right, end = after[left], left + length[merged]
            # a pair is out of date if its first part is gone or one of its parts has grown
            if ids[left] < 0 or after[right] != end:
                continue
            ids[left], ids[right], after[left], before[end] = merged, -1, end, left
            if end < size and (r := rank(raw[left:after[end]])) is not None:
                heappush(pairs, r * size + left)
            if (previous := before[left]) >= 0 and (r := rank(raw[previous:end])) is not None:
                heappush(pairs, r * size + previous)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        if text.isascii():
            pieces = ASCII_PIECES.findall(text)
        elif kinds := {ord(c): kind_of(c) for c in set(text) if category(c) == "Cn"}:
            pieces = [text[m.start():m.end()] for m in PIECES.finditer(text.translate(kinds))]
        else:
            pieces = PIECES.findall(text)
        return b"".join(map(self.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a rank file with their ids."""
    with open(path, "rb") as f:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Byte-level token ids of every whole text, and the bytes they decode to.

    ``ranks`` is the path of the rank file.  Returns ``doc_id``, ``n_tokens``,
    ``ids`` (binary: little-endian uint32) and ``decoded`` (binary).  No special
    token is ever produced: text that looks like one is ordinary text.  A null
    text counts as empty and has no tokens; repeated rows are encoded each; null
    ids stay; an empty table gives an empty result.  Rows are encoded where they
    are read, without a shuffle; the vocabulary (a few MB) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteEncoder(read_ranks(ranks)))

    def make(texts: list[str]) -> dict:
        encoder = shared.value
        ids = [encoder.encode(t) for t in texts]
        return {"n_tokens": [len(i) // 4 for i in ids], "ids": ids, "decoded": [encoder.decode(i) for i in ids]}

    return map_text(docs, make, "n_tokens bigint, ids binary, decoded binary")


def byte_token_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes, to compare corpora without storing tokens."""
    return encode_documents(docs, ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token digests of the ``documents`` table."""
    return byte_token_digests(documents(spark, folder))
