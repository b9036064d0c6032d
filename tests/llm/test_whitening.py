"""Exact covariance and whitening against NumPy."""

import numpy as np
from pyspark.sql import functions as F

from vigil.llm import whitening
from vigil.session import shared_root


def test_plane_products_are_exact():
    rows = np.random.default_rng(1).integers(0, 2**20, (131, 5))
    counts = whitening.plane_products(rows.astype("uint64"), 20)
    total = sum(layer.astype(object) << weight for weight, layer in enumerate(counts))
    assert (total == rows.T.astype(object) @ rows.astype(object)).all()


def test_whitened_vectors_have_unit_covariance(spark):
    shared_root(spark)
    generator = np.random.default_rng(2)
    vectors = generator.normal(size=(300, 6)) @ generator.normal(size=(6, 6)) - 3
    odd = [None, [], [1.0] * 5, [None, *[1.0] * 5], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd, vectors[0].tolist()])]
    table = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "embedding")
    model = whitening.fit_whitening(table.select("steps").distinct().checkpoint())
    steps = np.floor(256 * vectors).astype("int64")
    centred = steps - steps.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / len(steps))[::-1]
    assert model.count == 300 and model.sums == steps.sum(axis=0).tolist() and np.allclose(model.variances, values, rtol=1e-12)
    found = {r["vec_id"]: r for r in whitening.whiten(table, model, "vec_id", 6).collect()}
    assert set(found) == {*range(300), 306} and found[0]["whitened"] == found[306]["whitened"]
    white = np.array([found[i]["whitened"] for i in range(300)])
    assert np.abs(white.T @ white / 300 - np.eye(6)).max() < 1e-9
    exact = ((steps.astype(object) * 300 - steps.sum(axis=0)) ** 2).sum(axis=1)
    assert [found[i]["deviation"] for i in range(300)] == exact.tolist()


def test_vectors_without_variance_and_none_at_all(spark):
    shared_root(spark)
    rows = spark.range(3).select(F.array(F.lit(1.0), F.col("id").cast("double"), F.lit(1e300)).alias("embedding"), "id")
    table = whitening.usable_vectors(rows, "embedding")
    model = whitening.fit_whitening(table.select("steps").distinct())
    found = whitening.whiten(table, model, "id", 3).collect()
    assert all(np.isfinite(r["whitened"][0]) and np.isnan(r["whitened"][1:]).all() for r in found)
    assert whitening.fit_whitening(whitening.usable_vectors(rows.limit(0), "embedding").select("steps")) is None
