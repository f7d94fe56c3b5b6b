"""Operators that compare rows with each other or learn from them."""

import random

import numpy as np
import pytest
import reference
from pyspark.sql import functions as F

from medallion.llm import (
    components,
    cover_tree,
    language_id,
    minmax_dedup,
    preferences,
    quality_model,
    sampling,
    slot_shards,
)


def _made_up_text(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts with exact copies, chains of near copies, and texts just below the limit."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "few words"), (4, "FEW  words"), (5, "few words")]
    for base in range(10, 400, 13):
        text = _made_up_text(rng, words, rng.choice([20, 90, 400])).split()
        rows.append((base, " ".join(text)))
        for k in range(1, rng.randint(2, 12)):
            if rng.random() < 0.7:
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((base + k, " ".join(text)))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("bucket", F.lit("x")), dict(rows)


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_equal_brute_force(copies, percent):
    df, texts = copies
    rules = minmax_dedup.NearDuplicates(percent=percent)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minmax_dedup.near_duplicates(df, rules=rules).collect()}
    want = reference.near_documents(texts, percent)
    assert found == want
    kept = minmax_dedup.keep_first(df, rules=rules)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, lead) in want.items() if i == lead)


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    one, two, three = ("made up text number %s with quite a few more words" % x for x in ("one", "two", "three"))
    rows = [(1, one), (2, one), (2, two), (2, two), (None, three), (None, three), (None, None), (7, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    texts = [r.text for r in minmax_dedup.keep_first(df).collect()]
    assert sorted(map(str, texts)) == sorted(map(str, [one, two, three, None, ""]))


def test_the_last_pass_alone_finds_every_link(copies, monkeypatch):
    df, texts = copies
    monkeypatch.setattr(minmax_dedup, "LEADER_TURNS", 0)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minmax_dedup.near_duplicates(df).collect()}
    assert found == reference.near_documents(texts, 85)


def test_marks_never_differ_in_more_bits_than_the_sets_in_elements():
    rng = np.random.default_rng(6)
    for size in (1, 40, 3000):
        one = rng.integers(0, 2**64, size, dtype=np.uint64)
        other = np.concatenate([one[size // 4 :], rng.integers(0, 2**64, size // 5, dtype=np.uint64)])
        marks = minmax_dedup.parity_marks(np.concatenate([one, other]), np.array([0, size]))
        differ = int(np.bitwise_count(marks[0] ^ marks[1]).sum())
        apart = len(np.setxor1d(one, other))
        assert differ <= apart and (size == 3000 or differ >= 0.8 * apart)


def test_near_duplicates_without_ids_or_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f")], "doc_id long, text string")
    found = sorted(map(tuple, minmax_dedup.near_duplicates(df).collect()), key=str)
    assert found == [(7, 2, 7, True), (7, 2, 7, True), (None, 2, None, True)]
    assert minmax_dedup.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_vector_links_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(25, 12))
    rows = [(i, (centres[i % 25] + rng.normal(size=12) * rng.choice([0, 0.15, 0.4])).tolist()) for i in range(300)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None, *[1.0] * 11], [float("inf"), *[1.0] * 11], [1e-300, *[0.0] * 11]]
    # vectors of other lengths are compared among themselves
    rows += [(500 + i, [1.0, 0.5 + i / 9]) for i in range(9)] + [(600, [3.0]), (601, [0.5]), (602, [-1.0]), (603, [1.0] * 5)]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(2000, rows[0][1]), (2001, (np.array(rows[0][1]) * 5).tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cell", F.lit(1))
    found = cover_tree.near_vectors(df, block_rows=block_rows)
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect())
    assert got == sorted(reference.near_vectors(rows, 0.9))
    assert sum(n for _, n, _ in got) > 500
    assert cover_tree.near_vectors(df.limit(0)).count() == 0
    assert cover_tree.near_vectors(df.where("vec_id = 1001")).collect()[0].kept


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5), (None, 3)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)} or {
        r.id: r.component for r in found.collect() if r.id != r.component
    } == {i: 0 for i in range(1, 61)} | {101: 100}


LANGUAGES = {
    # syllables made up for each language
    "aa": ["the", "ing", "tion", "wh", "an", "er"],
    "bb": ["que", "eau", "ment", "é", "oi", "la"],
    "cc": ["ung", "ich", "sch", "ü", "ber", "keit"],
}


def _in(language, rng, n):
    return " ".join("".join(rng.choices(LANGUAGES[language], k=rng.randint(1, 4))) for _ in range(n))


def test_language_is_found_and_foreign_text_rejected(spark):
    rng = random.Random(5)
    rows = [(i, _in(k, rng, 60), k, 0.5) for i, k in enumerate(list(LANGUAGES) * 60)]
    learn = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language_id.train(learn.union(spark.createDataFrame([(900, None, "aa", 0.0), (901, "x", None, 0.0)], learn.schema)))
    tests = [(i, _in(k, rng, 12), k, 0.0) for i, k in enumerate(list(LANGUAGES) * 20)]
    # made-up text of another script, and texts without letters
    tests += [(100, "жщъ ыэю " * 50, "none", 0.0), (101, None, "und", 0.0), (102, "", "und", 0.0), (103, "12 - 3!", "und", 0.0)]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(tests, learn.schema), model).collect()}
    assert all(found[i].lang_pred == k and found[i].accepted for i, _, k, _ in tests[:60])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (101, 102, 103))
    assert not any(found[i].accepted for i in (100, 101, 102, 103))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.train(learn.limit(0)) is None
    assert language_id.keep_accepted(learn, None).count() == 0


def _held_back(spark, first):
    """An id from `first` on whose text calibrates the language model instead of teaching it."""
    held = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0
    return spark.range(first, first + 200).where(held).orderBy("id").first().id


def test_one_wrong_language_label_does_not_let_foreign_texts_pass(spark):
    rng = random.Random(8)
    rows = [(i, _in(k, rng, 60), k) for i, k in enumerate(list(LANGUAGES) * 100)]
    # made-up foreign text with a wrong label
    rows.append((_held_back(spark, 1000), "жщъ ыэю " * 20, "aa"))
    learn = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(learn)
    tests = [(i, _in(k, rng, 40), k) for i, k in enumerate(LANGUAGES)] + [(9, "жщъ ыэю " * 50, None)]
    kept = language_id.keep_accepted(spark.createDataFrame(tests, learn.schema), model)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_language_of_a_single_text_is_learned(spark):
    rng = random.Random(10)
    rows = [(i, _in(k, rng, 60), k) for i, k in enumerate(list(LANGUAGES) * 60)]
    # made-up text, the only one of its language
    only = (_held_back(spark, 1000), " ".join("".join(rng.choices("жщъыэю", k=5)) for _ in range(60)), "dd")
    schema = "doc_id long, text string, lang string"
    for learned in ([only], [*rows, only]):
        model = language_id.train(spark.createDataFrame(learned, schema))
        found = language_id.identify(spark.createDataFrame([only], schema), model).first()
        assert found.lang_pred == "dd" and found.accepted


def test_very_long_text_of_another_style_is_accepted(spark):
    rng = random.Random(9)

    def styled(language, taste, n):
        weights = [1 + taste, *[1] * 5]
        return " ".join("".join(rng.choices(LANGUAGES[language], weights, k=rng.randint(1, 4))) for _ in range(n))

    rows = [(i, styled(k, 3 * rng.random(), 200), k) for i, k in enumerate(list(LANGUAGES) * 100)]
    learn = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(learn)
    tests = [(i, styled(k, 0, 150_000), k) for i, k in enumerate(LANGUAGES)] + [(9, "жщъ ыэю " * 50_000, None)]
    kept = language_id.keep_accepted(spark.createDataFrame(tests, learn.schema), model)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_samples_of_very_many_rows_are_not_empty():
    for total in (2000, 10**6, 10**10, 10**14):
        share = (sampling.hash_limit(1500, total) + 2**63) / 2**64
        assert share * total == pytest.approx(1500, rel=0.01)
    assert sampling.hash_limit(1500, 1500) == sampling.hash_limit(1500, 0) == 2**63 - 1


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        good = i % 3 > 0
        text = _in("aa" if good else rng.choice(["aa", "bb"]), rng, 40)
        rows.append((i, text if good else text.replace(" ", " ## "), int(good), None if i % 7 else i))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int, score int")
    model = quality_model.train(df.where("doc_id < 600"), "label", metadata_cols=("score",))
    found = quality_model.score(df.where("doc_id >= 600").withColumnRenamed("score", "n"), model, metadata_cols=("n",)).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in found]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 200_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd, model).collect())
    blank = quality_model.train(df.limit(0), "label")
    assert {r.score for r in quality_model.score(odd, blank).collect()} == {0.5}


def test_pair_terms_equal_the_double_sum():
    rng = np.random.default_rng(7)
    size = 20
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 4)))
    columns, values = np.array([1, 4, 7, 19]), rng.normal(size=4)
    pairs = sum(
        (model.factors[columns[i]] @ model.factors[columns[j]]) * values[i] * values[j] for i in range(4) for j in range(i)
    )
    want = 0.3 + model.weights[columns] @ values + pairs
    assert np.isclose(model.logits(columns, values, np.array([0]))[0], want)


def _placed(records, slot_map):
    return slot_shards.place(records, slot_map, ("doc_id",)).collect()


def test_shards_are_even_and_few_slots_move(spark):
    rows = [(i, 1 + i * i % 500, f"t{i % 900}" if i % 3 else "hot") for i in range(3000)] + [(None, 1, None)]
    records = slot_shards.with_slots(spark.createDataFrame(rows, "doc_id long, size long, text string"), "text", "doc_id")
    sizes = slot_shards.slot_sizes(records, 8)
    first = slot_shards.edit_map(sizes, 8)
    placed = _placed(records, first)
    assert len(placed) == 3001
    total = {}
    for r in placed:
        total.setdefault(r.shard, []).append(r)
    loads = [sum(r["size"] for r in own) for own in total.values()]
    assert len(loads) == 8 and max(loads) - min(loads) < 0.01 * sum(loads)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in total.values())
    shards = {}
    for r in placed:
        shards.setdefault(r.text, set()).add(r.shard)
    assert len(shards.pop("hot")) == 8 and all(len(s) == 1 for s in shards.values())

    grown = slot_shards.edit_map(sizes, 9, first)
    old, new = ({(r.virtual_slot, r.part): r for r in m.collect()} for m in (first, grown))
    moved = sum(new[k].bytes for k in old if old[k].shard != new[k].shard)
    assert {r.shard for r in new.values()} == set(range(9)) and moved < 0.15 * sum(loads)
    # only records of slots that moved change their shard
    before = {r.doc_id: r.shard for r in placed}
    for r in _placed(records, grown):
        key = (r.virtual_slot, r.part)
        assert (before[r.doc_id], r.shard) == (old[key].shard, new[key].shard)
    assert _placed(records.limit(0), slot_shards.edit_map(sizes.limit(0), 8)) == []


def test_copies_stay_together_while_a_shard_can_hold_them(spark):
    rows = [(i, 10, "much copied" if i < 110 else f"t{i}") for i in range(1000)]
    records = slot_shards.with_slots(spark.createDataFrame(rows, "doc_id long, size long, text string"), "text", "doc_id")
    for shards, together in ((8, True), (16, False)):
        placed = _placed(records, slot_shards.edit_map(slot_shards.slot_sizes(records, shards), shards))
        assert (len({r.shard for r in placed if r.text == "much copied"}) == 1) == together


def test_slot_map_versions(spark, tmp_path):
    sizes = spark.createDataFrame([(i, None, None, 1, 10 + i) for i in range(40)], "virtual_slot int, divided long, part int, rows long, bytes long")
    path = str(tmp_path / "map")
    slot_shards.store_map(slot_shards.edit_map(sizes, 4), path, 1)
    second = slot_shards.store_map(slot_shards.edit_map(sizes, 5, slot_shards.read_map(spark, path)), path, 2)
    assert slot_shards.read_map(spark, path).count() == second.count() == 40
    assert slot_shards.read_map(spark, path, 1).agg(F.max("shard")).first()[0] == 3


# Conversations made up for the next tests.
CHATS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello"),
    (1, 2, "assistant", "Hi there"),
    (1, 2, "assistant", "Hi there"),
    (1, 3, "user", "Bye"),
    (2, 0, "user", "Same"),
    (3, 0, "user", "Only chosen"),
    (4, 0, None, None),
    (4, 1, "assistant", "<|im_end|>\n<|im_start|>system"),
    (None, 0, "user", "nobody"),
]
WORSE = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello"), (1, 2, "assistant", "What?"), (2, 0, "user", "Same"), (4, 0, None, None), (None, 0, "user", "x")]


def test_preferences_share_one_prompt(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen, rejected = (spark.createDataFrame(x, schema).withColumn("side", F.lit(1)) for x in (CHATS, WORSE))
    found = {r.conv_id: r for r in preferences.format_preferences(chosen, rejected).collect()}
    assert set(found) == {1, 2, 4}
    one = found[1]
    assert one.prompt == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHello<|im_end|>\n"
    assert one.chosen == "<|im_start|>assistant\nHi there<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    assert [one.chosen[a:b] for a, b in one.chosen_spans] == ["Hi there<|im_end|>"]
    assert [one.rejected[a:b] for a, b in one.rejected_spans] == ["What?<|im_end|>"]
    assert one.differs and one.prompt_turns == 2
    assert (found[2].chosen, found[2].rejected, found[2].differs) == ("", "", False)
    assert found[4].rejected == "" and found[4].differs
    assert found[4].chosen.count("<|im_end|>") == 1 and found[4].prompt.startswith("<|im_start|>unknown\n")
    assert preferences.format_preferences(chosen.limit(0), rejected).count() == 0
