"""Byte-level encoding against the tiktoken library, and the hash that finds whole tokens."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from srcprov.llm import byte_bpe
from srcprov.llm.memo import Memo

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_perfect_hash_gives_every_key_its_own_slot(ranks):
    for keys in ([], [b"a"], [b"", b"b", b"ab"], list(ranks)):
        found = byte_bpe.PerfectHash(keys)
        assert sorted(map(found.find, keys)) == list(range(len(keys)))
        assert all(found.keys[found.find(k)] == k for k in keys)
        assert found.find(b"\xff no such key") == -1


def test_ids_equal_the_library(ranks, library):
    own = byte_bpe.ByteEncoder(ranks)
    rng = random.Random(3)
    letters = "abcdeéÉßΣσ '’.,!<|>0123½Ⅷ́İ \n\t\x1c\x85\xa0漢字🎉࢏Ɤ"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["x<|endoftext|>Y", "it's THE o'clock's  \n\n end  ", "ab" * 30_000, "xq7" * 500, "é" * 999]
    texts += ["".join(f"a{chr(c)}b 1{chr(c)}2  {chr(c)}'re" for c in range(start, start + 512) if not 0xD800 <= c < 0xE000)
              for start in range(0, 0x20000, 512)]
    for text, want in zip(texts, library.encode_ordinary_batch(texts)):
        ids = own.encode(text)
        assert ids == struct.pack(f"<{len(want)}I", *want)
        assert own.decode(ids) == text.encode()


def test_digests_of_odd_rows(odd_docs, no_docs, library):
    want = []
    for r in odd_docs.collect():
        ids, raw = library.encode_ordinary(r.text or ""), (r.text or "").encode()
        want.append((r.doc_id, len(ids), *(hashlib.sha256(b).hexdigest() for b in (struct.pack(f"<{len(ids)}I", *ids), raw))))
    assert sorted(map(tuple, byte_bpe.byte_token_digests(odd_docs).collect()), key=str) == sorted(want, key=str)
    assert byte_bpe.byte_token_digests(no_docs).count() == 0


def test_memo_is_bounded_and_keeps_recent_values():
    class Lengths(Memo):
        KEPT, LONGEST = 10, 5
        asked = 0

        def compute(self, key):
            self.asked += 1
            return len(key)

    memo = Lengths()
    for k in range(1000):
        assert memo[str(k)] == len(str(k)) and memo["often"] == 5 and memo["too long"] == 8
        assert len(memo) + len(memo.older) <= 20
    assert memo.asked == 2001
