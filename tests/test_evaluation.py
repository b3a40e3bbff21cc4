import numpy as np
import pandas as pd

from quarry.operators import evaluation as ev


def _brute_auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_auc_and_curve_against_brute_force(spark):
    # Made-up scores with ties, in two groups.
    rng = np.random.default_rng(3)
    n = 400
    y = rng.integers(0, 2, n)
    s = np.round(rng.normal(y * 0.8, 1.0), 1)
    g = rng.integers(0, 2, n)
    df = spark.createDataFrame(pd.DataFrame({"y": y, "s": s, "g": g}))
    got = ev.roc_auc(df, "y", "s").first()
    assert abs(got.auc - _brute_auc(y, s)) < 1e-12
    by = {r.g: r.auc for r in ev.roc_auc(df, "y", "s", keys=["g"]).collect()}
    for k in (0, 1):
        assert abs(by[k] - _brute_auc(y[g == k], s[g == k])) < 1e-12
    curve = ev.threshold_curve(df, "y", "s").toPandas().set_index("threshold")
    for t in [-1.0, 0.0, 0.5, 1.2]:
        if t in curve.index:
            pred = s >= t
            tp = (pred & (y == 1)).sum()
            assert abs(curve.loc[t, "precision"] - tp / pred.sum()) < 1e-12
            assert abs(curve.loc[t, "recall"] - tp / (y == 1).sum()) < 1e-12
    rep = ev.binary_report(df.withColumn("p", (df.s > 0.4).cast("int")), "y", "p").first()
    assert rep.tp + rep.fp + rep.fn + rep.tn == n
