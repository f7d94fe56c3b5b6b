"""Operators that look at one text at a time, against plain versions and the tokenizer libraries."""

import base64
import os
import random

import numpy as np
import pytest
import reference
from pyspark.sql import functions as F

from medallion.llm import byte_bpe, compression_rules, packing, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Texts made up for these tests: empty, odd white space, marks of the tokenizers, long runs, several scripts.
TEXTS = [
    None,
    "",
    " ",
    "   \n\t ",
    "a",
    " leading and trailing ",
    "don't I've  'tis it's, we'll 'S",
    "two  spaces▁and ▁ marks▁▁ x",
    "x\xa0 y \n z　  k ",
    "<|endoftext|> ab<|endoftext|>c </s> <unk> <|ENDOFTEXT|>",
    "Éa été naïve, Ünder ÷ × STRASSE ΟΔΥΣΣΕΥΣ İstanbul 12345 ½ é",
    "日本語のテキスト、そして中文。 ไทย 🦀🦀 👩‍👩‍👧",
    "a" * 5000,
    "ab" * 3000 + " " * 300 + "\n" * 50,
    "the same line\nthe same line\n\nanother line\nthe same line",
    " ".join(random.Random(1).choice(["one", "two", "three", "four,", "Five."]) for _ in range(30_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(4, "a", None, None), (None, "no id", "y", None)]
    # n_tokens, start and kept clash with columns that the operators add
    return spark.createDataFrame(rows, "doc_id long, text string, start string, n_tokens int").withColumnRenamed(
        "start", "kept"
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_token_counts_match_the_library(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = token_counts.count_tokens(docs, PIECES, limit=100)
    want = []
    for doc in docs.collect():
        text = doc.text or ""
        count = len(library.encode(text))
        want.append((doc.doc_id, doc.text, doc.kept, len(text.encode()), count, count > 100))
    assert found.columns == ["doc_id", "text", "kept", "n_bytes", "n_tokens", "over_limit"]
    assert _rows(found) == sorted(want, key=str)


def test_byte_bpe_matches_the_library_and_comes_back(docs):
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert len(found) == docs.count()
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(row.text or "")
        assert row.n_tokens == len(ids)
        assert bytes(row.decoded).decode() == (row.text or "")


def test_null_ids_decode_to_null(spark):
    ids = spark.createDataFrame([(None,), (b"",)], "ids binary")
    assert [r.decoded for r in byte_bpe.decode(ids, RANKS).collect()] == [None, b""]


def _sequences(pieces):
    by = {}
    for p in pieces:
        by.setdefault(p.sequence_id, []).append(p)
    for own in by.values():
        own.sort(key=lambda p: p.offset)
        at = 0
        for p in own:
            assert p.offset == at
            at += p.length
    return by


def test_packing_places_every_token_once_and_pads_nothing(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORDS)
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())  # pieces of rows that share an id can't be told apart
    pieces = packing.pack(docs, WORDS).collect()
    for own in _sequences(pieces).values():
        length = sum(p.length for p in own)
        assert length <= 4096 and length & (length - 1) == 0
    want = sorted(library.encode(d.text or "", add_special_tokens=False).ids + [2] for d in docs.collect())
    parts = sorted((p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces)
    whole, ids = [], b""
    for _, start, size, raw in parts:
        assert start == len(ids) // 4
        ids += raw
        if len(ids) == 4 * size:
            whole.append(np.frombuffer(ids, "<u4").tolist())
            ids = b""
    assert sorted(whole) == want


def test_rows_that_share_an_id_are_all_packed(docs):
    pieces = packing.pack(docs.where("doc_id = 4 OR doc_id IS NULL"), WORDS).collect()
    assert sum(p.length for p in pieces if p.doc_id == 4) == 4
    assert [p.doc_tokens for p in pieces if p.doc_id is None] == [3]


def test_packing_keeps_all_limits():
    rng = np.random.default_rng(0)
    tokens = np.concatenate([rng.integers(1, 3000, 400), np.ones(700, int), [50_000]])
    free = (tokens * rng.random(len(tokens))).astype(int)
    limits = packing.Limits(tokens=1024, segments=6, loss_tokens=300)
    packer = packing.Packer(limits, pool=64)
    packer.add(np.arange(len(tokens)), tokens, free)
    packer.finish()
    placed = np.array(packer.placed)
    sequence = placed[:, 3]
    loss = np.maximum(placed[:, 1] + placed[:, 2] - np.maximum(placed[:, 1], free[placed[:, 0]]), 0)
    assert np.bincount(sequence, weights=placed[:, 2]).max() <= 1024
    assert np.bincount(sequence).max() <= 6
    assert np.bincount(sequence, weights=loss).max() <= 300
    assert (np.bincount(placed[:, 0], weights=placed[:, 2]) == tokens).all()


def test_prompts_bear_no_loss_and_come_first(spark):
    chats = spark.createDataFrame([(1, "question one", "answer"), (2, None, "answer")], "doc_id long, prompt string, text string")
    pieces = packing.pack(chats, WORDS, prompt_col="prompt").collect()
    sizes = {p.doc_id: p.doc_tokens for p in pieces}
    assert sizes == {1: 4, 2: 2}


def test_structure_matches_plain_counts(docs):
    found = compression_rules.judge(docs)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    want = [(d.doc_id, *reference.structure(d.text)) for d in docs.collect()]
    assert _rows(found.select(*names)) == sorted(want, key=str)
    for row in found.collect():
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_compression_rejects_lists_and_noise_but_not_prose(spark):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # made-up prose: words of a vocabulary in random order, frequent ones more often
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(900)]
    prose = " ".join(words[int(900 * rng.random() ** 2)] for _ in range(1200))
    noise = " ".join("".join(rng.choices(letters + letters.upper() + "0123456789", k=60)) for _ in range(80))
    # short tables compress like prose; this one has 16 KB
    table = " | ".join(words[int(900 * rng.random() ** 2)] for _ in range(1900))
    rows = [(1, prose), (2, noise), (3, table), (4, prose + " " + noise)]
    kept = compression_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert [r.doc_id for r in kept.collect()] == [1]


def _prose(rng, letters, longest, n_words):
    """Made-up prose of words up to `longest` letters; frequent words come more often."""
    words = ["".join(rng.choices(letters, k=rng.randint(2, longest))) for _ in range(900)]
    return " ".join(words[int(900 * rng.random() ** 2)] for _ in range(n_words))


def test_compression_keeps_clean_prose_in_any_script(spark):
    rng = random.Random(4)
    scripts = {"az": 9, "ая": 9, "αω": 9, "את": 9, "कह": 9, "กฮ": 9, "აჰ": 9, "あん": 6, "一龥": 2}
    rows = []
    for ends, longest in scripts.items():
        letters = [chr(c) for c in range(ord(ends[0]), ord(ends[1]) + 1)]
        rows += [(f"{ends} {n}", _prose(rng, letters, longest, n)) for n in (120, 700, 1200)]
    kept = compression_rules.keep_good(spark.createDataFrame(rows, "doc_id string, text string"))
    assert {r.doc_id for r in kept.collect()} == {name for name, _ in rows}


def test_texts_without_spaces_have_words_too(spark):
    rng = random.Random(6)
    rows = [(name, "".join(chr(rng.randint(*map(ord, ends))) for _ in range(300))) for name, ends in
            {"thai": "กฮ", "kana": "あん", "han": "一龥", "latin": "az"}.items()]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    rules = compression_rules.CompressionRules(unspaced_letters=2)
    assert {r.doc_id for r in compression_rules.keep_good(df, rules=rules).collect()} == {"thai", "kana", "han"}
    assert {r.base_failed for r in compression_rules.judge(df).collect()} == {True}


def test_one_odd_chunk_does_not_spoil_a_long_text(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    parts = [_prose(rng, letters, 9, 700) for _ in range(40)]
    # made-up codes, as in a list of keys
    codes = [" ".join("".join(rng.choices(letters + letters.upper() + "0123456789", k=40)) for _ in range(110)) for _ in range(20)]
    rows = [(1, " ".join(parts)), (2, " ".join([*parts[:20], codes[0], *parts[20:]])), (3, " ".join(parts + codes))]
    kept = compression_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {1, 2}


def test_empty_tables(docs):
    none = docs.limit(0)
    for df in (
        token_counts.count_tokens(none, PIECES),
        byte_bpe.decode(byte_bpe.encode(none, RANKS), RANKS),
        packing.pack(none, WORDS),
        compression_rules.judge(none),
        compression_rules.keep_good(none),
    ):
        assert df.count() == 0
