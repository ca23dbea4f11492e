import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from adlens.llm import token_alignment
from tests.llm.made_up import documents, odd_texts, words

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in (token_alignment.BYTE_MODEL, token_alignment.PIECE_MODEL)]


def _texts():
    """Made-up texts, with characters that one tokenizer changes, strings of special tokens, and unusual letters."""
    common = " ".join(words(4, 60))
    return [*odd_texts(), "▁ here", "a <|endoftext|> <s> </s> <unk> <0x41>", " two  spaces \n\n end ", "naïve Ⅷ ① ﬁ ٣٤ don't I'LL",
            "͸\U0001FAE8 ᲀ \U00016D40 ﻿\x00\x1f", *[common + f" {k}" for k in range(6)], common + " 0", "a", " "]


def _tokens_of():
    """Plain tokenization of one text by both libraries, as (id, bytes) lists."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in kept} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in kept)}

    def both(text):
        if not text:
            return [], []
        of_a = [(k, bytes(byte[c] for c in a.id_to_token(k))) for k in a.encode(" " + text, add_special_tokens=False).ids]
        of_b = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)]
        exact = all(b"".join(t for _, t in side) == (" " + text).encode() for side in (of_a, of_b))
        return (of_a, of_b) if exact else ([], [])

    return both


def test_alignment_equals_a_byte_by_byte_count(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(token_alignment, "PIECE_BYTES", 1000)
    rows, both = _texts(), _tokens_of()
    found, holders = [], Counter()
    for text in rows:
        spans = []
        for side in both(text):
            end, own = 0, []
            for k, spelled in side:
                own.append((k, end, end + len(spelled)))
                end += len(spelled)
            spans.append(own)
        a, b = spans
        links, at = [], 0
        for k, start, end in a:
            while at < len(b) and b[at][2] <= start:
                at += 1
            near = at
            while near < len(b) and b[near][1] < end:
                links.append((k, b[near][0]))
                near += 1
        common = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[",".join(str(k) for k, _, e in side if low < e <= high) for side in (a, b)] for low, high in zip([0, *common], common)] if len(a) < 2000 else None
        found.append((a, b, links, common, groups))
        holders.update(set(links))
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    got = {r.doc_id: r for r in token_alignment.alignments(documents(spark, rows), ["doc_id", "score"], *FILES).collect()}
    assert len(got) == len(rows)
    for k, (a, b, links, common, groups) in enumerate(found):
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.score) == (len(a), len(b), len(common), len(links), "y")
        assert (r.n_best, r.count_sum) == (sum(holders[x] == best[x[0]] for x in links), sum(holders[x] for x in links))
        if groups is not None:
            assert r.groups_sha256 == (hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "")
    assert got[12].n_a == 0 and got[13].n_a > 0


@given(st.sets(st.integers(0, 3000), max_size=400), st.sets(st.integers(0, 3000), max_size=400))
def test_galloping_finds_the_rank_of_every_value(a, b):
    a, b = (np.array(sorted(x), np.int64) for x in (a, b))
    assert token_alignment.ranks(a, b).tolist() == np.searchsorted(b, a).tolist()


def test_no_documents(spark):
    assert token_alignment.alignments(documents(spark, []), ["doc_id"], *FILES).count() == 0
