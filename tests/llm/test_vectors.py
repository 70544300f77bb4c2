"""Vector search and whitening against plain numpy, on random rows."""

from __future__ import annotations

import numpy as np
import pytest

from rostra.llm import vector_search, whitening

SCHEMA = "id bigint, vector array<bigint>, shard int, score string"


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with copies, ties, zeros and large entries."""
    random = np.random.default_rng(4)
    centres = random.integers(-200, 200, (6, 8))
    vectors = [(centres[i % 6] + random.integers(-20, 20, 8)).tolist() for i in range(900)]
    vectors[10:60] = [vectors[10]] * 50
    vectors[70] = [0] * 8
    return list(enumerate(vectors))


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)


def plain_search(rows, asked, k):
    found = []
    for i, query in asked:
        scored = sorted((-sum(a * b for a, b in zip(query, v)), j) for j, v in rows if j != i)
        found += [(i, rank, j, -score) for rank, (score, j) in enumerate(scored[:k], 1)]
    return found


@pytest.mark.parametrize("shard_size", [200, 5000])
def test_search_equals_all_products(spark, rows, shard_size):
    odd = [(None, rows[0][1]), (2000, None), (2001, []), (2002, [1, None, 1, 1, 1, 1, 1, 1]), (2003, [5, 5])]
    asked = rows[::20]
    found = vector_search.largest_products(table(spark, rows + odd), table(spark, asked + odd), 5, shard_size)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(rows, asked, 5))


def test_search_returns_all_of_a_few_and_none_of_none(spark):
    few = [(1, [1, 2]), (2, [3, 4]), (3, [3, 4])]
    found = vector_search.largest_products(table(spark, few), table(spark, few), 5)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(few, few, 5))
    none = table(spark, few).limit(0)
    assert vector_search.largest_products(none, none, 5).collect() == []


def test_search_is_exact_beyond_floating_point(spark):
    large = [(i, [(1 << 29) + i, -(1 << 29), 1]) for i in range(300)]
    found = vector_search.largest_products(table(spark, large), table(spark, large[:3]), 4)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(large, large[:3], 4))


def test_whitened_components_are_uncorrelated(spark, rows):
    odd = [(2000, None), (2001, []), (2002, [1, None, 1, 1, 1, 1, 1, 1]), (2003, [5, 5])]
    shifted = [(i, [x + 1_000_000 for x in v]) for i, v in rows]
    found = whitening.whiten(table(spark, shifted + odd), components=5).toPandas()
    x = np.array([v for _, v in rows], float)
    value, vector = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vector[:, ::-1][:, :5] / np.sqrt(value[::-1][:5])
    whitened = found.pivot(index="id", columns="component", values="whitened")
    assert list(whitened.index) == [i for i, _ in rows] and list(whitened.columns) == [1, 2, 3, 4, 5]
    signs = np.sign((whitened.to_numpy() * expected).sum(axis=0))
    assert np.abs(whitened.to_numpy() * signs - expected).max() < 1e-9
    assert found["identity_error"].max() < 1e-9
    share = found.groupby("component")["explained"].first()
    assert np.abs(share.to_numpy() - value[::-1][:5] / value.sum()).max() < 1e-12
    whole = np.array([v for _, v in shifted], object)
    deviation = ((whole * len(rows) - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in found[found["component"] == 1].sort_values("id")["deviation"]] == deviation.tolist()


def test_whitening_without_variance_and_without_rows(spark):
    same = whitening.whiten(table(spark, [(1, [3, 4]), (2, [3, 4])])).collect()
    assert [(r.id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in sorted(same)] == [
        (i, c, 2, 0, None, None) for i in (1, 2) for c in (1, 2)
    ]
    assert whitening.whiten(table(spark, [(1, None)])).collect() == []


def test_squares_are_exact_beyond_64_bits():
    assert whitening.exact_squares(np.array([[1 << 40], [3]])).tolist() == [(1 << 80) + 9]
