"""Byte-pair encoding of whole documents, and back.

The vocabulary file is a published one with lower-cased words and word ends
(``</w>``); it is read, never trained.  A text is cut at special tokens,
normalised, split into words, and each distinct word is merged by the ranks of
its adjacent pairs.  A short word looks through a list of them; a long one has a
segment tree: the root holds the lowest rank, the walk down takes the leftmost
leaf that has it, and a merge updates three leaves.  So a word of n characters
costs O(n log n) however long it is.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from srcprov.llm.memo import Memo
from srcprov.llm.rows import documents, map_text

VOCABULARY = "word_bpe_49k.json"
NONE = 1 << 60
#: Words of at most so many pairs are merged by plain search.
SHORT = 64

ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Each keeps a character only if it is of that kind.
LETTER, SYMBOL = (Split(Regex(kind), "removed", invert=True) for kind in (r"\p{L}", r"[^\p{L}\p{N}]"))


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordEncoder(Memo):
    """Maps a normalised word to its ids, as little-endian uint32 bytes."""

    KEPT = 60_000

    def __init__(self, spec: str):
        super().__init__()
        read = json.loads(spec)
        vocab = read["model"]["vocab"]
        end = read["model"]["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + end] for c in letters]
        # for each token the ranks of its merges, by the token that follows
        self.after, self.merged = {i: {} for i in vocab.values()}, []
        for r, pair in enumerate(read["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.after[vocab[a]][vocab[b]] = r
            self.merged.append(vocab[a + b])
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.token = {i: t for t, i in (vocab | self.special).items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def compute(self, word: str) -> bytes:
        ids = self.merge(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge(self, word: bytes) -> list[int]:
        """Merge the leftmost pair of lowest rank until no pair has a rank."""
        ids = list(map(self.inner.__getitem__, word))
        ids[-1] = self.last[word[-1]]
        pairs = len(ids) - 1
        if not pairs:
            return ids
        follow, merged = self.after, self.merged
        if pairs <= SHORT:
            ranks = [follow[a].get(b, NONE) for a, b in zip(ids, ids[1:])]
            while (best := min(ranks)) != NONE:
                i = ranks.index(best)
                ids[i] = new = merged[best]
                del ids[i + 1], ranks[i]
                if i:
                    ranks[i - 1] = follow[ids[i - 1]].get(new, NONE)
                if i < len(ranks):
                    ranks[i] = follow[new].get(ids[i + 1], NONE)
                elif not i:
                    break
            return ids
        size = 1 << (pairs - 1).bit_length()
        tree = [NONE] * (2 * size)
        for i in range(pairs):
            tree[size + i] = follow[ids[i]].get(ids[i + 1], NONE)
        for i in range(size - 1, 0, -1):
            low, other = tree[2 * i], tree[2 * i + 1]
            tree[i] = low if low < other else other
        after, before = list(range(1, pairs + 2)), list(range(-1, pairs))

        def put(leaf: int, value: int) -> None:
            i = size + leaf
            if tree[i] == value:
                return
            tree[i] = value
            while i > 1:
                value = value if value < tree[i ^ 1] else tree[i ^ 1]
                i >>= 1
                if tree[i] == value:
                    return
                tree[i] = value

        while (best := tree[1]) != NONE:
            i = 1
            while i < size:
                i *= 2
                i += tree[i] != best
            left = i - size
            right = after[left]
            ids[left], ids[right] = merged[best], -1
            follower = after[left] = after[right]
            if right < pairs:
                put(right, NONE)
            if follower <= pairs:
                before[follower] = left
                put(left, follow[ids[left]].get(ids[follower], NONE))
            else:
                put(left, NONE)
            if (previous := before[left]) >= 0:
                put(previous, follow[ids[previous]].get(ids[left], NONE))
        return [i for i in ids if i >= 0]

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text.lower())
        # letters are lower-cased one by one, so a capital sigma has one lower case
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if new := [c for c in set(text) if unicodedata.category(c) == "Cn"]:
            # characters newer than Python's tables: the tokenizer's own library knows their case and kind
            text = Lowercase().normalize_str(text)
            new = [c for c in set(text) if unicodedata.category(c) == "Cn"]
            kinds = {ord(c): "\ue000" if SYMBOL.pre_tokenize_str(c) else "a" if LETTER.pre_tokenize_str(c) else "1"
                     for c in new}
            return [text[m.start():m.end()] for m in WORDS.finditer(text.translate(kinds))]
        return WORDS.findall(text)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian uint32 bytes, and the text they decode to."""
        ids = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                ids.append(struct.pack("<I", self.special[part]))
            else:
                ids += map(self.__getitem__, self.words(part))
        packed = b"".join(ids)
        return packed, " ".join(map(self.token.__getitem__, struct.unpack(f"<{len(packed) // 4}I", packed)))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (binary: little-endian uint32,
    the layout that training loaders map into memory) and ``decoded``.  A null
    text counts as empty and has no tokens; repeated rows are encoded each;
    null ids stay; an empty table gives an empty result.  Rows are encoded
    where they are read, without a shuffle; the vocabulary (a few MB) is broadcast.
    """
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(f.read()))

    def make(texts: list[str]) -> dict:
        found = [shared.value.encode(t) for t in texts]
        return {"n_tokens": [len(i) // 4 for i, _ in found], "ids": [i for i, _ in found], "decoded": [d for _, d in found]}

    return map_text(docs, make, "n_tokens bigint, ids binary, decoded string")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text, to compare corpora without storing tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(docs, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of the ``documents`` table."""
    return token_digests(documents(spark, folder))
