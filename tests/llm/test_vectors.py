"""Whitening and near duplicates of small sets of vectors against numpy."""

import numpy as np
import pytest

from termsync.llm import whitening
from termsync.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>"
ODD = [(900, None), (901, [1.0, None, 0.5]), (902, [float("nan"), 0.0, 0.0]), (903, [float("inf"), 0.0, 0.0])]


def rows_of(x):
    return [(i, [float(c) for c in row]) for i, row in enumerate(x)]


def test_polynomial_and_roots_are_exact():
    rng = np.random.default_rng(1)
    b = rng.integers(-9, 9, (6, 4))
    m = (b @ b.T).astype(object)  # of rank 4
    p = 2_147_483_647
    assert [int(c) for c in whitening.polynomial_modulo(m, p)] == [
        round(c) % p for c in np.poly(m.astype(float))[::-1]]
    repeated = [1, -16, 96, -256, 256]  # (t - 4) ** 4
    assert [round(root / (1 << bits), 9) for root, bits in whitening.largest_roots(repeated, 3)] == [4.0] * 3


@pytest.mark.parametrize("seed", [2, 3])
def test_whitened_vectors_match_a_decomposition_by_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    x = (rng.standard_normal((80, 7)) * [3, 2.5, 2, 1, 0.5, 0.1, 0]).astype(np.float32)
    rows = [*rows_of(x), *ODD, (None, x[3].tolist()), (3, x[3].tolist())]
    table = spark.createDataFrame([(*r, "extra") for r in rows], f"{SCHEMA}, x string").withColumnRenamed("x", "component")
    got = whitening.whiten(table).collect()
    whole = np.floor(256 * x.astype(float))
    distinct = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    n, centred = len(distinct), whole - distinct.mean(0)
    assert len(got) == 4 * 82 and {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-9
    for r in got:
        i, k = 3 if r["vec_id"] is None else r["vec_id"], -r["component"]
        assert r["deviation"] == round(((n * whole[i] - distinct.sum(0)) ** 2).sum())
        assert abs(r["whitened"]) == pytest.approx(abs(centred[i] @ axes[:, k]) / values[k] ** 0.5, abs=1e-7)
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)


def test_components_with_equal_variance_are_orthogonal(spark):
    corners = [[a, b, c] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    got = whitening.whiten(spark.createDataFrame(rows_of(corners), SCHEMA)).collect()
    assert len(got) == 24 and got[0]["identity_error"] < 1e-12
    assert all(r["explained"] == pytest.approx(1 / 3) for r in got)


def test_without_variance_there_are_no_components(spark):
    for rows in ([], ODD, [(1, [1.0, 2.0])] * 3, [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_huge_entries_are_summed_without_rounding(spark):
    got = whitening.whiten(spark.createDataFrame([(1, [3e10, 0.0]), (2, [-1e10, 1.0])], "vec_id long, embedding array<double>")).collect()
    assert [r["component"] for r in got] == [1, 1] and all(r["deviation"] is None and abs(r["whitened"]) == pytest.approx(1) for r in got)


def plain_links(x, least):
    """The number of links of each vector and the smallest index it can reach over them."""
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= least
    group = np.arange(len(x))
    while True:
        lower = np.where(near, group, len(x)).min(1)
        if (lower == group).all():
            return near.sum(1) - 1, group
        group = lower


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((5, 12))
    spread = [0.02, 0.06, 0.1, 0.15, 0.3]
    groups = [centres[i] + spread[i] * rng.standard_normal((60, 12)) for i in range(5)]
    chain = np.array([[np.cos(i / 5), np.sin(i / 5), *[0] * 10] for i in range(20)])
    x = np.concatenate([*groups, chain, rng.standard_normal((150, 12)), groups[0][:5], 7 * groups[1][:5]]).astype(np.float32)
    rows = [*rows_of(x), *ODD, (904, [0.0] * 12), (905, []), (None, None)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], f"{SCHEMA}, node int, vector int")
    got = {r["vec_id"]: r for r in near_vectors(table).collect()}
    links, group = plain_links(x.astype(float), 0.95)
    assert [got[i]["n_links"] for i in range(len(x))] == links.tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == group.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in [*range(900, 906), None])


def test_near_vectors_in_blocks_and_without_rows(spark, monkeypatch):
    monkeypatch.setattr("termsync.llm.near_vectors.BLOCK", 7)
    angles = np.linspace(0, 1.5, 40)
    x = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows_of(x), SCHEMA)).collect()}
    assert [got[i]["n_links"] for i in range(40)] == plain_links(x, 0.95)[0].tolist()
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
