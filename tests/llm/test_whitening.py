"""Whitened vectors against a plain eigendecomposition."""

import numpy as np

from aeromaint.llm import whitening


def vectors_frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int, n string")


def check(spark, vectors, most=32, extra=()):
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + list(extra)
    got = whitening.whitened_components(vectors_frame(spark, rows), most).toPandas()
    x = np.floor(vectors.astype(np.float32).astype(float) * 64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(values)[::-1]
    values, axes = values[order], axes[:, order]
    rank = min(most, int((values > 1e-12 * values.sum()).sum()))
    assert len(got) == len(vectors) * rank
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (x - x.mean(axis=0)) @ axes[:, :rank] / np.sqrt(values[:rank])
    assert np.abs(np.abs(table) - np.abs(want)).max() < 1e-8
    assert np.abs(table.T @ table / len(x) - np.eye(rank)).max() < 1e-10
    assert (got.groupby("component")["explained"].first() - values[:rank] / values.sum()).abs().max() < 1e-12
    assert got["identity_error"].max() < 1e-10 and got["n"].eq(len(x)).all()
    exact = [int(((len(x) * row - x.sum(axis=0)) ** 2).sum()) for row in x]
    assert got.groupby("vec_id")["deviation"].first().tolist() == exact


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    check(spark, rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 3 + 5)
    check(spark, rng.normal(size=(300, 40)) * np.geomspace(1, 50, 40), most=32)


def test_dependent_and_constant_columns_and_vectors_left_out(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(200, 6)) * 4)
    vectors[:, 3] = vectors[:, 1] * 2
    vectors[:, 5] = 7
    odd = [(900, None, 1, "x"), (901, [1.0, None] * 3, 1, "x"), (902, [float("nan")] * 6, 1, "x"), (903, [1.0], 1, "x"),
           (904, [float("inf")] * 6, 1, "x"), (905, [], 1, "x"), (906, [3e38] * 6, 1, "x")]
    check(spark, vectors, extra=odd)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, [1.0, 2.0], 1, "x")], [(1, None, 1, "x")], [(i, [1.0, 2.0], 1, "x") for i in range(5)]):
        result = whitening.whitened_components(vectors_frame(spark, rows))
        assert result.count() == 0
        assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
