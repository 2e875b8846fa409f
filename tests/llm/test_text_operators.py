"""Text operators against brute force, on few odd rows (made up) and on none at all."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from hirelens.llm import bpe, byte_model, exact_dedup, grading, mixing, shards, simhash, stored_copies
from hirelens.llm.components import components
from hirelens.llm.fuse_filter import FuseFilter
from tests.llm.conftest import TEXTS

PLAIN = {number: text or "" for number, text, _ in TEXTS}


def test_bpe_equals_the_tokenizer_library_and_decodes_exactly(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = bpe.read_ranks(file.read())
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode, decode = bpe.bpe_columns(spark, path)
    coded = documents.select("doc_id", encode(F.col("text")).alias("ids"))
    for row in coded.select("doc_id", "ids", decode(F.col("ids")).alias("bytes")).collect():
        assert row.ids == other.encode_ordinary(PLAIN[row.doc_id])
        assert bytes(row.bytes) == PLAIN[row.doc_id].encode()
    assert documents.limit(0).select(encode(F.col("text"))).count() == 0


def test_bpe_knows_every_character():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [f"a{chr(i)} {chr(i)}1" for i in range(0x3000)]
    ids, offsets = bpe.ByteBpe(ranks).encode(texts)
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == other.encode_ordinary(text)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 5000])
def test_fuse_filter_finds_all_keys_and_few_others(size):
    random = np.random.default_rng(size)
    keys = np.unique(random.integers(0, 2**64, size, dtype=np.uint64))
    made = FuseFilter.build(keys)
    assert made.may_hold(keys).all()
    assert made.may_hold(random.integers(0, 2**64, 20_000, dtype=np.uint64)).mean() < 0.01


def test_exact_copies(documents):
    groups = defaultdict(list)
    for number, text in PLAIN.items():
        groups[re.sub("[\x20\x09-\x0d]", "", text)].append((-len(text), number))
    want = {
        (number, min(group)[1], len(group), number == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items()
        for _, number in group
    }
    got = exact_dedup.copies(exact_dedup.halves(documents, "doc_id"), "doc_id", "text")
    assert {tuple(row) for row in got.collect()} == want
    kept = exact_dedup.drop_copies(documents.union(documents), "doc_id", "text")
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert exact_dedup.drop_copies(documents.limit(0), "doc_id", "text").count() == 0


def test_equal_digests_of_different_texts_stay_apart(spark):
    digests = spark.createDataFrame([("d",)], "digest string")
    group = "digest string, variant int, keep struct<points:int,no_id:boolean,id:long>"
    ours = spark.createDataFrame([("d", 1, (-1, False, 1))], group)
    known = exact_dedup.Snapshot(spark.createDataFrame([("d", 0, (-1, False, 2))], group), ours, 1)
    texts = spark.createDataFrame([(1, "x"), (2, "y")], "id long, text string")
    assert exact_dedup._same_bytes(digests, ours, known, texts).count() == 0


def test_new_documents_are_checked_against_stored_snapshots(spark, scratch_dir):
    def batch(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    monday, tuesday = f"{scratch_dir}/monday", f"{scratch_dir}/tuesday"
    stored_copies.store(batch((1, "a b"), (2, "ab"), (3, None), (4, "only monday")), "doc_id", "text", monday)
    stored_copies.store(batch((1, "new"), (5, "a  b")), "doc_id", "text", tuesday)
    today = batch((1, "AB"), (2, "a\tb"), (6, "ne w"), (7, " "), (8, "fresh"), (9, "fre sh"), (None, "fresh"))
    got = stored_copies.check(today, "doc_id", "text", [monday, tuesday])
    assert {row.doc_id: (row.keep_id, row.known_in, row.kept) for row in got.collect()} == {
        1: (1, None, True),
        2: (1, monday, False),
        6: (1, tuesday, False),
        7: (3, monday, False),
        8: (9, None, False),
        9: (9, None, True),
        None: (9, None, False),
    }
    assert stored_copies.check(today, "doc_id", "text", []).where("kept").count() == 5
    empty = f"{scratch_dir}/empty"
    stored_copies.store(today.limit(0), "doc_id", "text", empty)
    assert stored_copies.check(today, "doc_id", "text", [empty]).where("kept").count() == 5


def test_near_groups_equal_all_pairs(documents):
    got = {row.doc_id: row for row in simhash.near_groups(documents, "doc_id", "text", 4, 4).collect()}
    prints = {}
    for number, text in PLAIN.items():
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        prints[number] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[number].fingerprint & (2**64 - 1) == prints[number]
    reach = {number: number for number in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    reach[a] = reach[b] = min(reach[a], reach[b])
    assert {number: row.component_id for number, row in got.items()} == reach
    kept = simhash.drop_near_copies(documents.union(documents), "doc_id", "text", 4, 4)
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(reach.values()))
    assert simhash.near_groups(documents.limit(0), "doc_id", "text", 4, 4).count() == 0


@pytest.mark.parametrize("block", [50_000, 40])
def test_near_links_across_tiles_and_blocks(spark, monkeypatch, block):
    """Chains of fingerprints a few bits apart, most of them in different tiles."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    random = np.random.default_rng(6)
    prints = [int(x) for x in random.integers(0, 2**64, 150, dtype=np.uint64)]
    for _ in range(350):
        flips = sum(1 << int(b) for b in random.choice(64, random.integers(1, 8), replace=False))
        prints.append(prints[random.integers(len(prints))] ^ flips)
    prints = sorted(set(prints))
    signed = [x - 2**64 if x >= 2**63 else x for x in prints]
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "print long"), 4)
    group = {x: x for x in signed}
    for _ in range(30):
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 4:
                    group[signed[i]] = group[signed[j]] = min(group[signed[i]], group[signed[j]])
    got = {x: x for x in signed} | {row.node: row.component for row in components(links).collect()}
    assert got == group


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    found = components(spark.createDataFrame([*links, (5, 5), (1, 0)], "a long, b long")).collect()
    assert {(row.component, row.node) for row in found} == (
        {(0, i) for i in range(1, 41)} | {(100, i) for i in range(101, 160)} | {(200, 201), (200, 202)}
    )


def test_mix_reaches_its_targets(documents):
    rows = mixing.mix(documents, "doc_id", "text", "source", [5.0, 2.0, 1.0]).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for row in rows:
        name = row["row"]["source"]
        assert row["size"] == len(re.findall("[^\x20\x09-\x0d]+", PLAIN[row["row"]["doc_id"]]))
        assert row.taken <= 2 * row["size"]
        sizes[name] += row["size"]
        taken[name] += row.taken
        target[name] = row.target
    assert len(rows) == len(TEXTS)
    assert all(target[name] <= 2 * sizes[name] for name in sizes)
    assert all(abs(taken[name] - target[name]) <= 40_000 for name in sizes)
    again = mixing.mix(documents, "doc_id", "text", "source", [5.0, 2.0, 1.0]).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixing.mixed(documents.limit(0), "doc_id", "text", "source", [1.0]).columns == documents.columns


def test_water_filling_hands_on_what_a_source_cannot_give(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {row.source: row.target for row in mixing.targets(sources, [5.0, 2.0, 1.0], 1.0, 2.0).collect()}
    assert got == {"a": 20.0, "b": pytest.approx(1990 * 2 / 3), None: pytest.approx(1990 / 3)}


def test_shards_are_even_and_without_gaps(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 7 = 0, NULL, repeat('ü', int(id % 90))) AS text")
    places, sizes = defaultdict(list), Counter()
    for row in shards.deal(docs, "doc_id", "text", 24).collect():
        text = "" if row.doc_id % 7 == 0 else "ü" * (row.doc_id % 90)
        assert (row["size"], row.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        places[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert len(sizes) == 24 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert shards.deal(docs.limit(0), "doc_id", "text", 3).count() == 0


def test_a_later_run_keeps_records_in_their_shards(spark, scratch_dir):
    def shard_of(rows, **maps):
        docs = spark.range(rows).selectExpr("id AS doc_id", "repeat('x', int(id % 90)) AS text")
        dealt = shards.deal(docs, "doc_id", "text", 8, **maps).collect()
        return {row.doc_id: row.shard for row in dealt}, {row.map_version for row in dealt}

    first, versions = shard_of(20_000, map_path=f"{scratch_dir}/1")
    assert versions == {1}
    stored = spark.read.parquet(f"{scratch_dir}/1")
    later, versions = shard_of(21_000, slot_map=stored, map_path=f"{scratch_dir}/2")
    assert versions == {2} and len(later) == 21_000
    assert sum(later[i] != shard for i, shard in first.items()) < 0.03 * len(first)
    sizes = Counter(later.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_a_new_shard_takes_slots_and_no_other_shard_does(spark):
    sizes = spark.range(shards.SLOTS).selectExpr("int(id) AS virtual_slot", "100 + id % 50 AS bytes")
    old = shards.rebalance(shards.first_map(spark, 5), sizes, 5)
    new = shards.rebalance(old, sizes, 6)
    moved = old.alias("o").join(new.alias("n"), "virtual_slot").where("o.shard != n.shard")
    to = Counter(row[0] for row in moved.select("n.shard").collect())
    assert new.count() == shards.SLOTS and new.first().version == 2
    assert to[5] > 0.95 * sum(to.values()) and sum(to.values()) < 0.2 * shards.SLOTS


def test_byte_model_is_a_distribution():
    grams, _ = byte_model.text_grams([b"abracadabra", b"abraham was a bear"])
    keys, counts = byte_model._sums(grams, np.ones(len(grams), np.int64))
    pairs = byte_model._sums(grams & 0xFFFF, np.ones(len(grams), np.int64))
    for context in (b"abra", b"zzba", b"qqqq", b"\xff\xff\xff\xff"):
        asked = np.union1d(np.arange(256) + (int.from_bytes(context, "big") << 8), keys)
        at, there = byte_model._find(keys, asked)
        chances = 10 ** byte_model.prices(asked, np.where(there, counts[at], 0), *pairs)
        assert chances[asked >> 8 == int.from_bytes(context, "big")].sum() == pytest.approx(1)


def test_likelihoods(documents):
    trains = F.col("doc_id") % 2 == 1
    rows = byte_model.score_texts(documents, "doc_id", "text", trains).collect()
    tokens = {number: [*text.encode().lower().split(), b""] for number, text in PLAIN.items()}
    seen = Counter(word for number in tokens if number % 2 for word in tokens[number])
    total = sum(seen.values())
    for row in rows:
        words = tokens[row.doc_id]
        base = sum(math.log10((seen[word] + 0.1) / (total + 0.1 * (len(seen) + 1))) for word in words)
        assert (row.n_tokens, row.train_tokens, row.held_out) == (len(words), total, row.doc_id % 2 == 0)
        assert row.n_known == sum(seen[word] > 0 for word in words)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert len(rows) == len(TEXTS)
    nothing = byte_model.score_texts(documents, "doc_id", "text", F.lit(False)).where("doc_id = 10").first()
    assert nothing.score == pytest.approx(4 * math.log10(1 / 256))


def test_grades_of_texts_held_out():
    random = np.random.default_rng(5)
    texts, grades = [], []
    for i in range(600):
        words = [f"w{random.integers(3000)}" for _ in range(40)]
        words[3] = ("dreadful", "plain", "splendid")[i % 3]
        texts.append(" ".join(words))
        grades.append(i % 3)
    model = grading.GradeModel.fit(texts[:450], np.array(grades[:450]), 2)
    reach = model.reach([*texts[450:], "", None])
    assert (np.diff(model.thresholds) > 0).all() and np.isfinite(reach).all()
    assert (np.round(reach[:-2].sum(axis=1)) == grades[450:]).mean() > 0.9


@pytest.mark.parametrize("kinds", [[], [0], [2], [0, 1], [0, 2], [0, 1, 2]])
def test_grades_are_unknown_where_labels_cannot_part_them(spark, documents, kinds):
    """Without good or without other labelled texts no document is judged, and none fails."""
    rated = [(number, kinds[number % len(kinds)]) for number in PLAIN if kinds]
    labels = spark.createDataFrame(rated, "doc_id long, grade int")
    model = grading.train(documents, labels, "doc_id", "text", F.col("grade"), 2)
    rows = documents.select(grading.grade_texts(model, F.col("text"), 2).alias("grade")).select("grade.*").collect()
    judged = 2 in kinds and len(kinds) > 1
    assert len(rows) == len(TEXTS)
    assert all((row.tail_probability is not None) == judged for row in rows)
