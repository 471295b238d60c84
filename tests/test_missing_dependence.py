import random

import numpy as np
import pandas as pd

from cohortlens.operators import dependence as DEP
from cohortlens.operators import missingness as MS


def _frame(spark, seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a = rnd.choice(["x", "y", "z", None])
        b = rnd.choice(["u", "v"]) if a != "z" else "w"
        c = rnd.random() if rnd.random() > 0.2 else None
        d = (c * 3 + rnd.random()) if c is not None and rnd.random() > 0.1 else None
        e = float(rnd.randint(0, 4)) if rnd.random() > 0.05 else None
        rows.append((a, b, c, d, e))
    return rows, spark.createDataFrame(rows, "a string, b string, c double, d double, e double")


def test_missingness_matches_pandas(spark):
    rows, df = _frame(spark)
    pdf = pd.DataFrame(rows, columns=list("abcde"))
    patterns = MS.pattern_table(df)
    per_row = {r["missing_columns_per_row"]: r["row_n"] for r in MS.row_missingness("t", patterns, 5).collect()}
    assert per_row == pdf.isna().sum(axis=1).value_counts().to_dict()
    pairs = MS.missingness_pairs("t", patterns, list("abcde"), [0, 2, 3, 4]).collect()
    for r in pairs:
        x = pdf[r["left_column"]].isna().astype(float)
        y = pdf[r["right_column"]].isna().astype(float)
        assert r["both_missing_n"] == int((x * y).sum())
        assert np.isclose(r["missingness_phi"], np.corrcoef(x, y)[0, 1])
    top = MS.missingness_patterns("t", patterns, list("abcde"), 2).collect()
    assert len(top) == 2 and sum(r["count"] for r in top) <= len(rows)


def test_correlations_match_pandas(spark):
    rows, df = _frame(spark)
    pdf = pd.DataFrame(rows, columns=list("abcde"))
    got = {(r["left_column"], r["right_column"]): r for r in DEP.numeric_correlations("t", df, ["c", "d", "e"]).collect()}
    for (l, r), row in got.items():
        cc = pdf[[l, r]].dropna()
        assert row["n"] == len(cc)
        assert np.isclose(row["pearson_r"], cc[l].corr(cc[r]))
        assert np.isclose(row["spearman_rho"], cc[l].rank().corr(cc[r].rank()))
    assert len(got) == 3


def test_cramers_v_matches_dense_table(spark):
    rows, df = _frame(spark)
    pdf = pd.DataFrame(rows, columns=list("abcde"))
    cells = DEP.contingency_cells("t", df, ["a", "b"])
    row = DEP.categorical_associations(cells).first()
    tab = pd.crosstab(pdf["a"], pdf["b"]).to_numpy().astype(float)
    expected = tab.sum(1, keepdims=True) * tab.sum(0, keepdims=True) / tab.sum()
    chi = ((tab - expected) ** 2 / expected).sum()
    assert np.isclose(row["chi_square"], chi)
    assert np.isclose(row["cramers_v"], np.sqrt(chi / (tab.sum() * (min(tab.shape) - 1))))
    joint = DEP.categorical_joint(cells, DEP.categorical_associations(cells), min_v=0.0).collect()
    assert sum(r["count"] for r in joint) == row["n"]
