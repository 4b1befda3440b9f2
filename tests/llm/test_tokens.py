import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fareline.llm.cutting_stock import fill_patterns
from fareline.llm.packing import pack
from fareline.llm.token_counts import count_section_tokens, owners
from fareline.llm.tokens import default_tokenizer, encoder

# Invented texts, some deliberately odd.
TEXTS = ["", " ", "\n", "Hello  world\n\n\tIt's 42 é日本 <|endoftext|> x", "a" * 5000, "word " * 900, "\r\n x\n" * 50, " " * 120_000 + "end", "🙂🙂\n🙂"]


def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_library():
    ids = plain()
    for text in TEXTS:
        assert encoder(default_tokenizer()).ids(text).tolist() == ids(text)


def test_section_counts_add_up(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (50, None)], "doc_id long, text string")
    ids = plain()
    for rule in ("first", "last", "most"):
        got = defaultdict(list)
        for r in count_section_tokens(docs, rule=rule).orderBy("doc_id", "section").collect():
            got[r.doc_id].append(r)
        assert len(got) == len(TEXTS) + 1
        for i, text in [*enumerate(TEXTS), (50, "")]:
            assert sum(r.tokens for r in got[i]) == len(ids(text))
            assert "".join(text[r.start : r.start + r.length] for r in got[i]) == text
            assert all(text[r.start : r.start + r.length].find("\n") in (-1, r.length - 1) for r in got[i])
    assert count_section_tokens(docs.limit(0)).count() == 0


def test_a_crossing_token_counts_once():
    starts, ends, edges = np.array([0, 2, 9]), np.array([2, 9, 10]), np.array([0, 4, 8, 10])
    assert owners(starts, ends, edges, "first").tolist() == [0, 0, 2]
    assert owners(starts, ends, edges, "last").tolist() == [0, 2, 2]
    assert owners(starts, ends, edges, "most").tolist() == [0, 1, 2]


def test_patterns_hold_all_pieces_with_little_waste():
    rng = np.random.default_rng(1)
    demand = rng.poisson(200, 128) * (np.arange(128) != 17)
    sizes = np.flatnonzero(demand) + 1
    used = fill_patterns(sizes, demand[sizes - 1], 128)
    assert (sum(t * p for t, p in used) == demand[sizes - 1]).all()
    assert all(p @ sizes <= 128 for _, p in used)
    assert sum(t for t, _ in used) <= (demand[sizes - 1] @ sizes) / 128 + len(sizes)  # rounding costs one container a pattern at most
    assert fill_patterns(np.array([], int), np.array([], int), 128) == []


def test_packed_pieces_cover_every_id_once(spark):
    rows = [*enumerate(TEXTS), (50, None), (3, TEXTS[3]), *((100 + i, "some words " * (i % 90)) for i in range(400))]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, length int")
    got = pack(docs).collect()
    ids, whole, sequences = plain(), defaultdict(list), defaultdict(list)
    for r in got:
        whole[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        want = np.array([*ids(text or ""), 0], dtype="<u4")
        pieces = sorted({(r.start, r.length, r.ids_crc32) for r in whole[doc_id]})
        assert [p[0] for p in pieces] == [0, *np.cumsum([p[1] for p in pieces])[:-1]]
        assert all(zlib.crc32(want[a : a + n].tobytes()) == crc for a, n, crc in pieces)
        assert {r.doc_tokens for r in whole[doc_id]} == {len(want)} == {sum(p[1] for p in pieces)}
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [0, *np.cumsum([n for _, n in held])[:-1]]
        assert sum(n for _, n in held) <= 1024
    assert len(sequences) * 1024 <= 1.03 * sum(r.length for r in got) + 1024
    assert pack(docs.limit(0)).count() == 0
