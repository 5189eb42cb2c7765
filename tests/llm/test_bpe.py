import hashlib
import random

import numpy as np
import pytest
import tiktoken

from shopwise.llm import queries
from shopwise.llm.bpe import SPLIT, coder, digest_texts, encode_texts
from tests.llm.helpers import ODD_TEXTS, TOKENIZERS, documents, table_rows, test_dirs

RANKS = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def expected():
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=coder(RANKS).ranks, special_tokens={})


def test_random_pieces_merge_exactly(expected):
    draw = random.Random(5)
    own = coder(RANKS)
    for _ in range(3000):
        piece = bytes(draw.choices(draw.choice([b"ab", b"the ing", b"aeinrst", bytes(range(256))]), k=draw.randint(1, 40)))
        assert own.encode_piece(piece) == own.merge(piece)


def test_random_texts_encode_as_the_public_library_does(expected):
    draw = random.Random(6)
    signs = "ab's t'll\n\r\t    \x1c\x85.,!12²é́你\U0001f600　"
    for _ in range(5000):
        text = "".join(draw.choices(signs, k=draw.randint(0, 30)))
        assert coder(RANKS).encode(text).tolist() == expected.encode_ordinary(text), repr(text)


def test_odd_texts(spark, expected):
    docs = documents(spark, ODD_TEXTS)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = sorted(((r.doc_id, r.ids) for r in encode_texts(docs, RANKS).collect()), key=key)
    assert got == sorted(((i, expected.encode_ordinary(t or "")) for i, t in ODD_TEXTS), key=key)
    digests = digest_texts(docs, RANKS).collect()
    assert sorted(r.decoded_sha256 for r in digests) == sorted(
        hashlib.sha256((t or "").encode()).hexdigest() for _, t in ODD_TEXTS)
    assert digest_texts(docs.limit(0), RANKS).count() == 0


@pytest.mark.parametrize("data_dir", test_dirs())
def test_corpus_digests(spark, expected, data_dir):
    want = sorted((i if i is not None else -1, len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest())
                  for i, t in table_rows(data_dir, "documents", ["doc_id", "text"])
                  for ids in [expected.encode_ordinary(t or "")])
    got = queries.token_digests(spark, data_dir).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.ids_sha256) for r in got) == want
