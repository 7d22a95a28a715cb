"""Source mixing: targets against a plain loop, taken words against the targets."""

import os
import random
import re
from collections import defaultdict

import duckdb
import pytest

from millrace.llm.mixing import document_mix, mix_sources
from tests.conftest import data_root

SCHEMA = "doc_id bigint, source string, size int, target string"


def plain_targets(sizes, weights, share, most):
    """Target of each source; what exceeds a limit is shared out until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    rest, open_sources, targets = share * sum(sizes.values()), set(names), {}
    while True:
        total = sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if rest * weight[s] / total > most * sizes[s]}
        if not above:
            return targets | {s: rest * weight[s] / total for s in open_sources}
        for s in above:
            targets[s] = most * sizes[s]
            rest -= targets[s]
        open_sources -= above


def check(found, docs, weights, share, most):
    """``docs`` are ``(doc_id, source, size)`` with different ids."""
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, size in docs:
        sizes[source] += size
    targets = plain_targets(sizes, weights, share, most)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(docs)
    part = defaultdict(int)
    for doc_id, source, size in docs:
        row = rows[doc_id]
        assert (row.size, row.source_size) == (size, sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= most * size
        taken[source] += row.taken
        part[source] += size > 0 and row.taken % size > 0
    for source in sizes:
        assert abs(taken[source] - targets[source]) < 1
        assert part[source] <= 1
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_documents_table(spark, folder):
    tables = os.path.join(data_root(), folder)
    docs = duckdb.sql(f"SELECT doc_id, source, text FROM '{tables}/documents.parquet'").fetchall()
    docs = [(i, s, len(re.findall(r"[^ \t-\r]+", t or ""))) for i, s, t in docs]
    check(document_mix(spark, tables), docs, (5, 2, 1), 1.5, 2)


def test_large_source_needs_several_rounds_and_reruns_agree(spark):
    chance = random.Random(2)
    docs = [(i, chance.choice(["big", "big", "big", "é", "a", None]), int(chance.paretovariate(1))) for i in range(40000)]
    rows = [(*d, "own") for d in docs]
    found = check(mix_sources(spark.createDataFrame(rows, SCHEMA), (3, 1), 0.7, 2), docs, (3, 1), 0.7, 2)
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), (3, 1), 0.7, 2)
    assert {r.doc_id: r for r in again.collect()} == found
    # Every document has the same chance, whatever its size.
    copies = defaultdict(list)
    for doc_id, source, size in docs:
        if source == "big" and size:
            copies[min(size, 4)].append(found[doc_id].taken / size)
    rates = [sum(c) / len(c) for c in copies.values()]
    assert max(rates) - min(rates) < 0.06


def test_odd_rows(spark):
    rows = [(1, "a", None, None), (2, "a", 0, None), (3, None, 7, None), (3, None, 7, None), (None, "b", 5, None)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), (1,), 1.0)
    assert sorted(((r.doc_id or 0, r.size, r.taken) for r in found.collect())) == [
        (0, 5, 10), (1, 0, 0), (2, 0, 0), (3, 7, 3), (3, 7, 7)]
    assert mix_sources(spark.createDataFrame([], SCHEMA), (1,), 1.0).count() == 0
