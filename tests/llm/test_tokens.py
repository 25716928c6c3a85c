"""Packing and token counts against the tokenizer's own output."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pathcast.llm.bpe import Encoder, read_ranks
from pathcast.llm.packing import balanced, capacities, pack_documents
from pathcast.llm.token_counts import section_token_counts
from tests.llm.texts import documents, sentence

TEXTS = [
    " ".join(sentence(1, 900)),
    "Two  spaces, a tab\tand\n\nempty lines \n here.",
    None,
    "",
    "größer 中文字 \U0001f600 it's",
    "a" * 5000,
    " ".join(sentence(2, 40)),
    " ".join(sentence(2, 40)),
]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS, 1)}


def test_packed_pieces_rebuild_every_document(spark, ids):
    rows = pack_documents(documents(spark, TEXTS), length=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert set(pieces) == set(ids)
    for doc_id, own in pieces.items():
        tokens = np.array([*ids[doc_id], 1], dtype="<u4")
        own.sort(key=lambda r: r["start"])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)]).tolist()[:-1]
        assert sum(r["length"] for r in own) == len(tokens) == own[0]["doc_tokens"]
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(tokens[r["start"] : r["start"] + r["length"]].tobytes())
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        ends = np.cumsum([0, *(r["length"] for r in own)]).tolist()
        assert [r["offset"] for r in own] == ends[:-1]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_capacities_hold_exactly_the_tokens():
    assert capacities(2048 * 2 + 1300, 2048).tolist() == [2048, 2048, 1024, 256, 16, 4]
    assert capacities(0, 2048).tolist() == []


def test_balanced_spreads_the_cost_and_cuts_little():
    sizes = np.random.default_rng(2).integers(10, 1500, 600)
    pieces = balanced(sizes, 2048, 4096)
    cost = defaultdict(float)
    for _, _, size, sequence, _ in pieces:
        cost[sequence] += size * (4096 + size)
    full = [c for s, c in cost.items() if s < sizes.sum() // 2048]
    assert max(full) < 1.3 * min(full)
    # A sequence's last free places cut one document at most.
    assert len(pieces) <= len(sizes) + len(cost)


def test_pack_an_empty_table(spark):
    assert pack_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_section_counts_add_up(spark, ids, rule):
    rows = defaultdict(list)
    for r in section_token_counts(documents(spark, TEXTS), rule).collect():
        rows[r["doc_id"]].append(r)
    for doc_id, own in rows.items():
        text = TEXTS[doc_id - 1] or ""
        own.sort(key=lambda r: r["section"])
        assert "".join(text[r["start"] : r["end"]] for r in own) == text
        assert [text[r["start"] : r["end"]] for r in own] == (text.splitlines(keepends=True) or [""])
        assert sum(r["n_tokens"] for r in own) == len(ids[doc_id])


@pytest.mark.parametrize("rule", ["first", "last"])
def test_tokens_of_each_line_equal_the_tokenizer(spark, rule):
    # Line ends of all kinds, so that some tokens cross them.
    breaks = ["\n", "\n\n", " \n", "\n  ", "\n\n\n\n", "\t\n\n"]
    words = sentence(5, 600)
    texts = ["".join(w + (breaks[(i + n) % 6] if i % 4 == n else " ") for i, w in enumerate(words)) for n in range(4)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {(r["doc_id"], r["section"]): r["n_tokens"] for r in section_token_counts(documents(spark, texts), rule).collect()}
    crossing = 0
    for doc_id, text in enumerate(texts, 1):
        want, end = [0] * (text.rstrip("\n").count("\n") + 1), 0
        for token in tokenizer.encode(text, add_special_tokens=False).ids:
            start, end = end, end + len(tokenizer.decode([token]))
            crossing += "\n" in text[start : end - 1]
            want[text.count("\n", 0, start if rule == "first" else end - 1)] += 1
        assert [got[doc_id, i] for i in range(len(want))] == want
    assert crossing > 0


def test_tokens_over_a_line_end_follow_the_rule(spark):
    # The two newlines are one token, and each line holds one of them.
    text = documents(spark, ["one\n\n\n\nx"])
    first = [r["n_tokens"] for r in section_token_counts(text, "first").orderBy("section").collect()]
    last = [r["n_tokens"] for r in section_token_counts(text, "last").orderBy("section").collect()]
    assert sum(first) == sum(last) and first != last
    with pytest.raises(ValueError):
        section_token_counts(text, "middle")


def test_end_marks_and_very_long_blanks_equal_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = Encoder(read_ranks()).encode
    blanks = " " * 1_100_000
    for text in ("a <|endoftext|> b<|endoftext|>", blanks, f"a{blanks}b", f"{blanks}<|endoftext|>\t\n", "　" * 120_000 + " 1"):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_beside_a_null_stay_exact(spark):
    big = 2**60 + 1
    rows = spark.createDataFrame([(None, "some words"), (big, "some words")], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in pack_documents(rows).collect()} == {None, big}
    assert {r["doc_id"] for r in section_token_counts(rows).collect()} == {None, big}
