"""Decontamination, sharding, fingerprints and near-duplicates on small made-up texts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm import decontaminate, minhash, sharding, simhash

ODD = [None, "", " \n ", "one", "x" * 50_000, "Ünï çødé wörds"]


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_benchmark_passages_are_found_and_removed(spark, make_docs):
    item, short = words(1, 14), "Short item here"
    docs = make_docs([f"{words(2, 20)}. {item.upper()}! {words(3, 5)}", words(4, 40), f"x short, ITEM; here y", *ODD])
    bench = spark.createDataFrame([(7, item), (8, short), (9, None), (10, "..."), (7, item)], "item_id int, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination_report(docs, bench).collect()}
    assert found[0] == (39, 14, ["7"]) and found[2] == (5, 3, ["8"]) and found[1] == (40, 0, [])
    assert all(found[i][1] == 0 for i in range(3, 9)) and found[3][0] == 0
    kept = decontaminate.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(9)) - {0, 2}
    cut = {r.doc_id: r.text for r in decontaminate.remove_contaminated(docs, bench, remove="spans").collect()}
    assert cut[0] == f"{words(2, 20)}. {words(3, 5)}" and cut[2] == "x y" and cut[3] is None and len(cut) == 9
    assert decontaminate.contamination_report(docs.limit(0), bench).count() == 0
    assert decontaminate.remove_contaminated(docs, bench.limit(0)).count() == 9


@pytest.mark.parametrize("copies, single", [(0, 150), (30, 150), (100, 150), (100, 0)])
def test_shards_are_even_and_keep_copies_together(make_docs, copies, single):
    texts = ["same"] * copies + [words(i // 3, 4) for i in range(60)] + [words(-1 - i, 4) for i in range(single)]
    docs = make_docs(texts + ODD)
    placed = sharding.balanced_shards(docs, shards=5).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(placed) == copies + single + 66 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    placed["group"] = placed.doc_id.map(lambda i: -1 if i < copies else (i - copies) // 3)
    linked = placed[(placed.doc_id >= copies) & (placed.doc_id < copies + 60)]
    cut = (linked.groupby("group").shard.nunique() > 1).sum()  # of 20; at random nearly all
    assert cut <= (3 if single else 10)  # without single documents there is little room to move


def test_no_copies_are_parted_if_they_fit(make_docs):
    pairs = [words(i // 2, 4) for i in range(400)]
    docs = make_docs(["same"] * 200 + pairs + [words(-1 - i, 4) for i in range(10)])
    placed = sharding.balanced_shards(docs, shards=5).toPandas()
    assert len(placed) == 610 and set(placed.groupby("shard").size()) == {122}
    assert placed[placed.doc_id < 200].shard.nunique() == 2
    linked = placed[(placed.doc_id >= 200) & (placed.doc_id < 600)]
    assert (linked.groupby(linked.doc_id // 2).shard.nunique() == 1).all()


def test_empty_table_has_no_shards(make_docs):
    assert sharding.balanced_shards(make_docs(["x"]).limit(0), shards=3).count() == 0


def test_fingerprints_estimate_shared_shingles(spark, make_docs):
    base = words(5, 400).split()
    texts = [" ".join(base), " ".join(base), " ".join(base[:200] + words(6, 200).split()), words(7, 400), *ODD]
    printed = make_docs(texts).select("doc_id", minhash.fingerprint(F.col("text")).alias("p"))
    pairs = printed.alias("a").join(printed.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id")).select(
        "a.doc_id", F.col("b.doc_id").alias("other"), minhash.likeness(F.col("a.p"), F.col("b.p")).alias("near"))
    near = {(r.doc_id, r.other): r.near for r in pairs.collect()}
    assert near[0, 1] == 1 and abs(near[0, 2] - 196 / 596) < 0.12 and near[0, 3] < 0.1
    assert near[4, 5] == near[5, 6] == 1 and near[7, 8] < 0.15


def test_next_document_goes_round(spark):
    rows = [(i, f"t{i}") for i in range(57)] + [(None, "none")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.next.text for r in minhash.with_next(docs, "doc_id", ["text"]).collect()}
    assert got == {**{i: f"t{i - 1}" for i in range(1, 57)}, 0: "none", None: "t56"}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    fps = [0, 7]
    for _ in range(40):
        fps.append(rng.getrandbits(64))
        for _ in range(rng.choice((0, 1, 30))):  # chains of near fingerprints
            fps.append(fps[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    roots = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 3:
                old, new = roots[i], roots[j]
                roots = [new if r == old else r for r in roots]
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    got = {r.fp: r.root for r in simhash.near_classes(spark.createDataFrame([(f,) for f in signed], "fp bigint")).collect()}
    assert len({(got[f], r) for f, r in zip(signed, roots)}) == len(set(roots)) == len(set(got.values()))


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs(["A b c d", "a B c d", words(1, 50), None, "", *[words(2, 30)] * 3])
    near = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert near == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 5}
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 5]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_large_benchmarks_are_joined_without_a_broadcast(spark, make_docs, monkeypatch):
    docs = make_docs([f"a {words(1, 14)} b", words(4, 40), *ODD])
    bench = spark.createDataFrame([(7, words(1, 14)), (8, "one")], "item_id int, text string")
    expected = decontaminate.contamination_report(docs, bench).orderBy("doc_id").collect()
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    assert decontaminate.contamination_report(docs, bench).orderBy("doc_id").collect() == expected
    assert [r.doc_id for r in expected if r.n_hit] == [0, 5]


def test_propagation_gathers_nearly_all_copies(spark, monkeypatch):
    """What is placed afterwards without regard to neighbours is the exception."""
    moved = {}

    def settle(linked, targets, settle=sharding.settle):
        def shards(labels):
            return {r.place: set(r.shards) for r in labels.groupBy("place").agg(
                F.collect_set("shard").alias("shards")).collect()}

        settled = settle(linked, targets)
        before, after = shards(linked), shards(settled)
        moved["share"] = sum(before[place] != after[place] for place in before) / len(before)
        return settled

    monkeypatch.setattr(sharding, "settle", settle)
    texts = [f"text {i}" for i in range(600) for _ in range(1 + i % 4)] + ["hot"] * 300
    texts += [f"single {i}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = sharding.balanced_shards(docs, 10).select("doc_id", "shard").collect()
    counts = Counter(r.shard for r in found)
    assert max(counts.values()) - min(counts.values()) <= 1 and moved["share"] < 0.05
    places = {}
    for r in found:
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(s) > 1 for text, s in places.items() if text != "hot") <= 6
