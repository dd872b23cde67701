"""Sums of one pass of the fit against the same sums over the full table of features."""

import tracemalloc

import numpy as np
import pandas as pd

from spark_demand.operators import model as Mdl


def test_a_pass_adds_up_the_normal_equations_without_the_full_features():
    draw = np.random.default_rng(5)
    context, target = draw.poisson(3, (2000, 30)).astype(float), draw.poisson(3, (2000, 30)).astype(float)
    weights = Mdl.QuantileForecaster.baseline().weights + draw.normal(0, 0.05, (30, 7, 4))
    other = weights * 1.1
    run = Mdl._pass_function(weights, Mdl.LEVELS, 1e-3, [weights, other], lambda _: [(context, target)])
    tracemalloc.start()
    (found,) = run(iter([pd.DataFrame()]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    s, x = Mdl.design(context, 30, Mdl.LEVELS)
    s, q, u = s[:, None, None], np.array(Mdl.LEVELS), (target / s[:, None])[:, :, None]
    left = lambda w: u - np.einsum("nhqf,hqf->nhq", x, w)
    a = s / (2 * np.maximum(abs(left(weights)), 1e-3))
    losses = [(s * np.maximum(q * left(w), (q - 1) * left(w))).sum(0) for w in (weights, other)]
    equations = np.einsum("nhq,nhqf,nhqg->hqfg", a, x, x), np.einsum("nhq,nhqf->hqf", a * u + (q - 0.5) * s, x)
    want = np.concatenate([*(e.ravel() for e in equations), *(v.ravel() for v in losses), [2000]])
    assert np.allclose(found["stats"][0], want, rtol=1e-10)
    assert peak < x.nbytes
