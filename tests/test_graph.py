"""Connected components of graphs of any shape, without needless work."""

from __future__ import annotations

from collections import Counter

from shoprec.operators import graph

N = 300


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_chains_stars_and_odd_edges(spark):
    shuffled = [i * 7919 % 10_007 for i in range(1, N)]
    pairs = [(i, i + 1) for i in range(N)]  # a chain in order
    pairs += [(10_000 + a, 10_000 + b) for a, b in zip(shuffled, shuffled[1:])]  # one without order
    pairs += [(30_500, 30_000 + i) for i in range(N)] + [(40_000, 40_001), (40_001, 40_000), (40_000, 40_001)]
    pairs += [(50_000, 50_000), (None, 1), (2, None)]
    got = {r.node: r.group_id for r in graph.connected_components(edges(spark, pairs)).collect()}
    want = {i: 0 for i in range(N + 1)} | {10_000 + a: 10_000 + min(shuffled) for a in shuffled}
    want |= {30_000 + i: 30_000 for i in [*range(N), 500]} | {40_000: 40_000, 40_001: 40_000}
    assert got == want
    assert graph.connected_components(edges(spark, [])).count() == 0


def test_edges_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    given = edges(spark, [(i, i + 1) for i in range(0, 2 * N, 2)]).mapInArrow(count, "src long, dst long")
    assert graph.connected_components(given).count() == 2 * N
    assert seen.value == N


def test_finished_components_drop_out(spark, monkeypatch):
    """A long chain takes many rounds; the many pairs beside it must not be handled in each of them."""
    written = Counter()
    plain = graph.materialize

    def counted(df, label):
        table = plain(df, label)
        written[label] += table.count()
        return table

    monkeypatch.setattr(graph, "materialize", counted)
    pairs = [(i, i + 1) for i in range(N)] + [(i, i + 1) for i in range(10_000, 10_000 + 20 * N, 2)]
    nodes = graph.connected_components(edges(spark, pairs)).count()
    assert nodes == 21 * N + 1
    assert written.total() < 4 * nodes
