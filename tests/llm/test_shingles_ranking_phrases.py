"""Similar documents, ranked search and phrases against brute force, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import lexical_search, ngram_join, phrases
from hirelens.llm.components import components
from hirelens.llm.overlap_search import groups_of_similar, in_several
from tests.llm.conftest import TEXTS


def smallest_reached(linked, ids):
    """Brute-force components: the smallest id that each one reaches."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[a] != group[b] and linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def similar(a: set, b: set) -> bool:
    return bool(a | b) and 100 * len(a & b) >= 80 * len(a | b)


def near_sets(seed: int, count: int) -> list[set[int]]:
    """Sets made from a few by small changes, so that many pairs are close to the limit."""
    random_ = random.Random(seed)
    first = [set(random_.sample(range(60), random_.randint(1, 20))) for _ in range(5)]
    out = []
    for _ in range(count):
        made = set(random_.choice(first))
        for _ in range(random_.randint(0, 3)):
            made ^= {random_.randrange(60)}
        out.append(made)
    return out


@pytest.mark.parametrize("seed", range(40))
def test_merging_lists_counts_like_a_counter(seed):
    random_ = random.Random(seed)
    runs = [sorted(random_.sample(range(30), random_.randint(0, 15))) for _ in range(random_.randint(0, 8))]
    counts = Counter(number for run in runs for number in run)
    for least in range(1, 6):
        assert dict(in_several(runs, least)) == {n: c for n, c in counts.items() if c >= least}


@pytest.mark.parametrize("seed", range(40))
def test_groups_equal_all_pairs(seed):
    sets = near_sets(seed, 40)
    owners = np.array([i for i, held in enumerate(sets) for _ in held])
    elements = np.array([element for held in sets for element in held])
    got = groups_of_similar(np.array([len(held) for held in sets]), owners, elements, 80)
    want = smallest_reached(lambda a, b: similar(sets[a], sets[b]), range(40))
    assert got.tolist() == [want[i] for i in range(40)]


def test_crowded_areas_lose_no_link(spark):
    sets = {i: held for i, held in enumerate(near_sets(3, 60)) if held}
    distinct = {frozenset(held): i for i, held in sets.items()}
    sets = {i: held for held, i in distinct.items()}
    rows = [(i, len(held), sorted(held)) for i, held in sets.items()]
    frame = spark.createDataFrame(rows, "node long, size long, elements array<long>")
    found = components(ngram_join.similar_sets(frame, 80, at_once=60)).collect()
    got = {i: i for i in sets} | {row.node: row.component for row in found}
    assert got == smallest_reached(lambda a, b: similar(sets[a], sets[b]), list(sets))


def test_similar_documents_equal_all_pairs(spark, documents):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    long = [words[i * i % 10] + str(i % 37) for i in range(200)]
    changed = [(100 + i, " ".join([*long[: 3 * i], "new", *long[3 * i + 1 :]]), "a") for i in range(12)]
    extra = [*changed, (200, " ".join(long[:150]), "a"), (201, " ".join(long[:170]), "a")]
    rows = [(*row, 0, "x", 1.5) for row in extra]
    docs = documents.union(spark.createDataFrame(rows, documents.schema))
    sets = {}
    for number, text, _ in [*TEXTS, *extra]:
        held = (text or "").encode().lower().split()
        sets[number] = {tuple(held[i : i + 5]) for i in range(max(1, len(held) - 4))} if held else set()
    want = smallest_reached(lambda a, b: similar(sets[a], sets[b]), list(sets))
    got = ngram_join.similar_documents(docs.union(docs), "doc_id", "text").collect()
    assert len(got) == 2 * len(sets)
    assert {(row.doc_id, row.n_shingles, row.component_id) for row in got} == {
        (i, len(held), want[i]) for i, held in sets.items()
    }
    assert ngram_join.similar_documents(docs.limit(0), "doc_id", "text").count() == 0


def terms(text: str | None) -> Counter:
    lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered))


def best_by_brute_force(texts, queries, most):
    held = {i: terms(text) for i, text in texts}
    documents = sum(bool(found) for found in held.values())
    total = sum(found.total() for found in held.values())
    df = Counter(term for found in held.values() for term in found)
    for name, query in queries:
        scores = []
        for i, found in held.items():
            size = 25 + 75 * found.total() * documents // total
            score = sum(
                often
                * math.floor(1000 * math.log((2 * documents + 2) / (2 * df[term] + 1)))
                * (10**9 * found[term] // (1000 * found[term] + 8 * size))
                for term, often in terms(query).items()
                if term in found
            )
            scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:most], 1):
            if score:
                yield name, rank, i, -score


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET_DOCUMENTS", 7)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 4)
    random_ = random.Random(5)
    vocabulary = [f"w{i}" for i in range(80)] + ["Über", "don't", "日本"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [
        (i, " ".join(random_.choices(vocabulary, weights, k=random_.randint(1, 60)))) for i in range(300)
    ]
    texts += [(900, None), (901, ""), (902, " .,! "), (903, texts[0][1]), (904, "W5 " * 3000)]
    queries = [(i, " ".join(random_.choices(vocabulary, k=8))) for i in range(9)]
    queries += [(20, None), (21, "unknown"), (22, "w5 W5 w70")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("x"))
    items = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical_search.best_documents(docs, "doc_id", "text", items.union(items), "item_id", "text")
    want = sorted(best_by_brute_force(texts, queries, 10))
    assert sorted(tuple(row) for row in got.collect()) == want and len(want) > 90
    for some, asked in ((docs.limit(0), items), (docs, items.limit(0))):
        assert lexical_search.best_documents(some, "doc_id", "text", asked, "item_id", "text").count() == 0


@pytest.mark.parametrize("capacity", [34, 60, 5000])
def test_no_frequent_key_leaves_a_summary(capacity):
    random_ = np.random.default_rng(capacity)
    keys = np.minimum(random_.zipf(1.3, 1000), 400).astype(np.uint32)
    summary = phrases.Summary(capacity)
    for part in np.split(keys, 20):
        summary.merge(*np.unique(part, return_counts=True))
    found = set(summary.may_reach(30).tolist())
    assert summary.lost <= 1000 / capacity
    assert {key for key, count in Counter(keys.tolist()).items() if count >= 30} <= found


def test_phrases_equal_brute_force(spark):
    random_ = random.Random(8)
    words = ["New", "york", "city", "hall", "the", "a", "in", "été"]
    texts = [
        (random_.choice(["en", "fr", None]), " ".join(random_.choices(words, k=40)) + ", New York City\tHall. a")
        for _ in range(60)
    ]
    texts += [("en", None), ("xx", ""), ("en", "a  a " * 4000), ("fr", "\n,,! \t")]
    least, runs, totals = 9, {}, Counter()
    for language, text in texts:
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        counts = runs.setdefault(language or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            held = re.findall("[^\x20\x09]+", piece)
            totals[language or "und"] += len(held)
            counts.update(tuple(held[i : i + k]) for k in range(1, 5) for i in range(len(held) - k + 1))
    want = set()
    for language, counts in runs.items():
        frequent = {run: a for run, a in counts.items() if len(run) > 1 and a >= least}
        inside = {
            longer[i : i + k]
            for longer, a in frequent.items()
            for k in range(2, len(longer))
            for i in range(len(longer) - k + 1)
            if 100 * a >= 80 * counts[longer[i : i + k]]
        }
        rows = []
        for run, a in frequent.items():
            parts = [(counts[run[:k]], counts[run[k:]]) for k in range(1, len(run))]
            score, cut = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
            if run not in inside:
                rows.append((-score, -a, " ".join(run).encode(), *parts[cut]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:25], 1):
            want.add((language, rank, phrase.decode(), -a, left, right, totals[language], -score))
    docs = spark.createDataFrame(texts, "lang string, text string").withColumn("phrase", F.lit(1))
    got = phrases.collocations(docs, "text", "lang", least=least, most=25).collect()
    assert {tuple(row) for row in got} == want and len(got) == len(want)
    assert phrases.collocations(docs.limit(0), "text", "lang").count() == 0
