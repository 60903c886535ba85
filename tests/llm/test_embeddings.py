"""Near duplicates and whitening of embeddings against dense matrix computations."""

import math

import numpy as np
import pytest

from topicnb.llm import vectors
from topicnb.llm.vectors import near_duplicates
from topicnb.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string"


def close_pairs(rows):
    """Links and smallest reachable id of each row, by comparing all pairs."""
    def usable(v, label):
        return label is not None and v and all(c is not None and math.isfinite(c) for c in v) and any(v)

    own = [k for k, (_, v, label, _) in enumerate(rows) if usable(v, label)]
    unit = {k: vectors.unit(np.array([rows[k][1]]))[0] for k in own}
    links = {k: [j for j in own if j != k and rows[j][2] == rows[k][2] and len(unit[j]) == len(unit[k]) and unit[j] @ unit[k] >= 0.98] for k in own}
    first = {k: r[0] for k, r in enumerate(rows)}
    for _ in rows:
        first = {k: min([first[k], *(first[j] for j in links.get(k, []))]) for k in first}
    return sorted((r[0], len(links.get(k, [])), first[k], r[0] == first[k]) for k, r in enumerate(rows))


def clustered(seed, centres, copies, size):
    random = np.random.default_rng(seed)
    centre = random.normal(size=(centres, size))
    found = [c + random.normal(size=size) * width for c in centre for width in random.uniform(0.05, 0.3, copies)]
    return [(k, [float(x) for x in v], k % 2, "x") for k, v in enumerate(found)]


@pytest.mark.parametrize("part", [1024, 7])
def test_links_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(vectors, "PART", part)
    rows = clustered(1, 12, 25, 24)
    rows += [(1000 + k, rows[3][1], 1, "copy") for k in range(5)] + [(2000, rows[3][1], 0, "other label")]
    rows += [(3000, None, 1, ""), (3001, [], 1, ""), (3002, [0.0, 0.0], 1, ""), (3003, [1.0, None], 1, ""), (3004, [1.0, math.nan], 1, "")]
    rows += [(3005, [1.0, 2.0], None, ""), (3006, [1.0, 2.0], 1, ""), (3007, [2.0, 4.0], 1, ""), (3008, [1e300, 2e300], 1, "")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == close_pairs(rows)


def test_pairs_at_the_least_cosine_are_found():
    random = np.random.default_rng(2)
    a, b = (vectors.unit(random.normal(size=(4000, 64))) for _ in range(2))
    b = vectors.unit(b - (a * b).sum(1, keepdims=True) * a)
    b = 0.98 * a + (1 - 0.98**2) ** 0.5 * b
    (row, number), (other, theirs) = vectors.decoded(a), vectors.decoded(b)
    shared = {*zip(row, number)} & {*zip(other, theirs)}
    assert len({r for r, _ in shared}) >= 3998


def test_vectors_without_an_id_and_no_vectors(spark):
    rows = [(None, [1.0, 1.0], 1, ""), (4, [1.0, 1.0], 1, "")]
    assert {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()} == {(None, 0, None, True), (4, 0, 4, True)}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def check_whitening(spark, found, components=4):
    rows = [(k, [float(c) for c in v], 0, "x") for k, v in enumerate(found)]
    rows += [(len(found), None, 0, ""), (len(found) + 1, [math.inf] * len(found[0]), 0, ""), (len(found) + 2, [None] * len(found[0]), 0, "")]
    out = whitened(spark.createDataFrame(rows, SCHEMA), components=components).toPandas()
    x = np.floor(256 * np.array(found)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    variance = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert len(out) == len(found) * components and set(out.n) == {n} and out.identity_error.max() < 1e-9
    explained = out.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, variance[:components] / variance.sum(), rtol=1e-9)
    exact = dict(zip(range(len(x)), ((n * x - sums) ** 2).sum(1)))
    assert all(exact[i] == d for i, d in zip(out.vec_id, out.deviation))
    return x - sums / n, variance, out.pivot_table(index="vec_id", columns="component", values="whitened").to_numpy()


def test_whitening_equals_the_dense_decomposition(spark):
    random = np.random.default_rng(3)
    found = random.normal(size=(300, 12)) * 0.7 ** np.arange(12) + 1
    found = np.concatenate([found, found[:40]])
    x, variance, own = check_whitening(spark, found)
    turned = x @ np.linalg.svd(x[:300] - x[:300].mean(0), full_matrices=False)[2][:4].T / variance[:4] ** 0.5
    assert np.allclose(np.abs(own), np.abs(turned), atol=1e-8)


def test_equal_deviations_are_all_found(spark):
    widths = np.diag([3, 3, 3, 2, 1, 0.5, 0.25, 0.25])
    check_whitening(spark, np.concatenate([widths, -widths]))


def test_whitening_without_deviation(spark):
    for rows in ([], [(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")]):
        assert whitened(spark.createDataFrame(rows, SCHEMA)).collect() == []
