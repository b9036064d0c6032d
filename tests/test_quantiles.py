import numpy as np
import pandas as pd
import pytest

from vigil.operators.quantiles import exact_group_median_mad, exact_group_quantile


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(1)
    rows = []
    for g in range(12):
        n = 300_000 if g == 0 else int(rng.integers(1, 30))
        vals = rng.integers(-5, 10 ** int(rng.integers(1, 12)), n)
        if g == 3:
            vals[:] = 7
        if g == 4:
            vals = np.concatenate([rng.integers(0, 100, 50), [2 ** 61]])
        rows += [(f"k{g}", int(v)) for v in vals]
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    return pdf, spark.createDataFrame(pdf)


def test_median_and_mad_match_numpy(groups):
    pdf, df = groups
    got = exact_group_median_mad(df, ["k"], "v").toPandas().set_index("k")
    for k, g in pdf.groupby("k"):
        m = np.quantile(g.v.values, 0.5)
        assert got.loc[k, "median"] == m
        assert got.loc[k, "mad"] == np.median(np.abs(g.v.values - m))


@pytest.mark.parametrize("q", [0.0, 0.25, 0.75, 1.0])
def test_global_quantile(groups, q):
    pdf, df = groups
    got = exact_group_quantile(df, [], "v", q).first()
    assert got["n"] == len(pdf)
    assert got["quantile"] == pytest.approx(np.quantile(pdf.v.values, q), rel=1e-15)
