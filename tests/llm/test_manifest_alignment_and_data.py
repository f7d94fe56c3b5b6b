"""Merkle proofs, alignment of two tokenizers, and personal data, against plain versions."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import reference
from pyspark.sql import functions as F
from test_text_operators import TEXTS

from medallion.llm import alignment, merkle, personal_data

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _proofs(found):
    return sorted(
        (
            (r.key, r.group, r.leaf, r.subroot, r.root, [(bytes(s.left).decode(), bytes(s.right).decode()) for s in r.steps])
            for r in found.collect()
        ),
        key=str,
    )


@pytest.mark.parametrize("ranges", [200_000, 300])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, ranges):
    monkeypatch.setattr(merkle, "ROWS_PER_RANGE", ranges)
    sizes = {"a": 1300, "b": 513, "B": 512, "é": 65, "": 9, None: 8, "one": 1}
    rng = random.Random(1)
    rows = [(rng.randrange(10**6), g, rng.randbytes(32).hex()) for g, n in sizes.items() for _ in range(n)]
    rows += [(None, "a", "f" * 64), (None, None, "e" * 64), (5, "a", "d" * 64), (5, "a", "d" * 64), (5, "a", "c" * 64)]
    rng.shuffle(rows)
    found = merkle.build(spark.createDataFrame(rows, "key long, group string, leaf string"), "group", "key", "leaf")
    assert _proofs(found) == sorted(reference.merkle_rows(rows), key=str)
    folded = found.select((merkle.fold(F.col("leaf"), F.col("steps")) == F.col("root")).alias("ok"))
    assert {r.ok for r in folded.collect()} == {True}
    other = found.select((merkle.fold(F.reverse("leaf"), F.col("steps")) == F.col("root")).alias("ok"))
    assert {r.ok for r in other.where("not ok").collect()} == {False}


def test_leaves_tell_null_empty_and_shifted_values_apart(spark):
    rows = [(None, "x"), ("", "x"), ("-", "x"), ("x", None), ("x", ""), ("1:x", ""), ("x1", ":"), ("x", "1:")]
    df = spark.createDataFrame(rows, "a string, b string")
    assert df.select(merkle.leaf_hash(F.col("a"), F.col("b"))).distinct().count() == len(rows)


def test_empty_and_single_trees(spark):
    one = spark.createDataFrame([(1, "x", "ab")], "key long, group string, leaf string")
    assert _proofs(merkle.build(one, "group", "key", "leaf")) == [(1, "x", "ab", "ab", "ab", [])]
    assert merkle.build(one.where("false"), "group", "key", "leaf").count() == 0


def _library_tokens(texts):
    """Both tokenizers' ids with their bytes, or None where those don't make up a space and the text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    # the characters that the vocabulary writes for bytes: those that print, then others from U+0100 on
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = dict(zip(map(chr, [*prints, *range(256, 256 + 256 - len(prints))]), [*prints, *sorted({*range(256)} - {*prints})]))
    found = []
    for text in texts:
        sides = (
            [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids],
            [
                (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text or "")
            ],
        )
        whole = all(b"".join(p for _, p in side) == f" {text}".encode() for side in sides)
        found.append(sides if text and whole else None)
    return found


# links of long texts are too many for the plain version
SHORT = [t for t in TEXTS if not t or len(t) < 4000]


@pytest.mark.parametrize("shared_pairs", [4_000_000, 0])
def test_alignment_equals_the_libraries_tokens(spark, shared_pairs):
    rng = random.Random(2)
    words = ["alpha", "Beta,", "gamma\n", "  delta", "été", "数据", "<0x0A>", "1234", "don't", "\t"]
    texts = [*SHORT, *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)), SHORT[5]]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    # n_a clashes with a column that the operator adds
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_a int").repartition(3)
    found = alignment.align(df, BYTE_LEVEL, PIECES, shared_pairs=shared_pairs)
    assert found.columns == ["doc_id", "text", "kept", *alignment.ALIGNED.names]
    want = reference.alignment(_library_tokens(texts))
    assert [tuple(r[3:]) for r in found.orderBy("doc_id").collect()] == want
    assert alignment.align(df.where("false"), BYTE_LEVEL, PIECES, shared_pairs=shared_pairs).count() == 0


def test_tasks_may_pass_pairs_on_early(spark, monkeypatch):
    df = spark.createDataFrame([(t,) for t in SHORT], "text string").coalesce(1)
    def counted():
        found = alignment.pair_counts(df, lambda: alignment._tokenizers(open(BYTE_LEVEL).read(), open(PIECES, "rb").read()))
        return sorted(map(tuple, found.collect()))

    want = counted()
    monkeypatch.setattr(alignment, "HELD_PAIRS", 3)
    monkeypatch.setattr(alignment, "slices", lambda batch, at: (batch.slice(i, 1) for i in range(batch.num_rows)))
    assert counted() == want


def test_each_distinct_word_is_aligned_once(monkeypatch):
    words = alignment._tokenizers(open(BYTE_LEVEL).read(), open(PIECES, "rb").read())
    words.forget()
    real, seen = alignment.Aligned.of, []
    monkeypatch.setattr(alignment.Aligned, "of", lambda new, *sides: seen.extend(new) or real(new, *sides))
    texts = pa.array(["one two  three", "two one one", "", "three two"])
    first = words.columns(words.align(texts))
    assert sorted(seen) == ["  three", " one", " three", " two"]
    words.forget()
    assert all(list(x) == list(y) for x, y in zip(first, words.columns(words.align(texts))))


def test_fixed_forms_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["1", "4", "0", "25", ".", ".", "-", " ", "@", "+", "a", "b.c", "(", ")", "é", "%", "4111 1111 1111 1111"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 30)))
        assert personal_data.seeds(text) == reference.personal_data(text)


@pytest.mark.parametrize("part", ["a", "1", "@", "1.", "1 ", "+", "a.", "+1 ", "a@"])
def test_long_texts_take_no_longer_per_character(part):
    assert len(personal_data.seeds(part * 300_000)) <= 300_000


@pytest.mark.parametrize("held_pairs", [1_000_000, 5])
def test_fillers_are_counted_exactly_unless_a_pattern_is_hopeless(spark, monkeypatch, held_pairs):
    monkeypatch.setattr(personal_data, "HELD_PAIRS", held_pairs)
    monkeypatch.setattr(personal_data, "slices", lambda batch, at: (batch.slice(i, 1) for i in range(batch.num_rows)))
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=40)) for _ in range(60)] + [None, "", "a b"]
    follow = {}
    for text in texts:
        words = (text or "").split()
        for a, b, c in zip(words, words[1:], words[2:]):
            follow.setdefault((a, b), set()).add(c)
    things = {pair: rng.choice([1, 3, 8, 40]) for pair in follow}
    hashes = {}
    for a, b in follow:
        marked = personal_data.Marked.of(pa.array([f"{a} {b} x"]), personal_data.Discovery())
        hashes[int(marked.other_patterns[0].view(np.int64)[-1])] = (a, b)
    patterns = spark.createDataFrame([(h, things[p]) for h, p in hashes.items()], "pattern long, things long")
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = personal_data._other_fillers(df, "text", patterns, personal_data.Discovery()).collect()
    counted = {hashes[r.pattern]: r.others for r in found if r.pattern in hashes}
    assert counted.keys() == follow.keys()
    for pair, others in counted.items():
        if others == float("inf"):
            assert len(follow[pair]) > things[pair]
        else:
            assert others == len(follow[pair])
    assert {n == float("inf") for n in counted.values()} == {True, False}


def test_identifiers_are_found_by_their_context(spark):
    """Made-up phone numbers after the same words teach where other identifiers stand."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]

    def some(n):
        return " ".join(rng.choices(words, k=n))

    phones = [f"{some(9)} my contact number is: +1 (555) 010-{1000 + i} {some(5)}" for i in range(30)]
    # the year stands where phone numbers also stand, but so do many other words
    years = [f"{some(9)} and the +1 (555) 011-{1000 + i} {some(5)} and the {w} {some(3)}" for i, w in enumerate(words[:30])]
    asked = [
        f"Ünd {some(9)} my contact number is: «CX-99812», {some(4)}",
        f"{some(5)} again cx-99812.",
        "and the 2023 report",
        None,
        "",
    ]
    texts = [*phones, *years, *asked]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_ip int")
    found = personal_data.find(df).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for text, row in zip(texts, found):
        spans = reference.personal_data(text or "")
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (0, 0, 0, len(spans))
        if not row.n_other:
            assert row.spans == ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    named = {r.doc_id - 60: texts[r.doc_id][slice(*map(int, r.spans.split(":")[1:]))] for r in found if r.n_other}
    assert named == {0: "CX-99812", 1: "cx-99812"}
    assert personal_data.find(df.where("false")).count() == 0
