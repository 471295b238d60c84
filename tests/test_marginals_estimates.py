"""Categorical profile, within-patient consistency and the cheap estimates against brute force."""

import random
from collections import Counter

import numpy as np
from pyspark import StorageLevel
from cohortlens.operators import marginals as M
from cohortlens.plans.context import ExtractSet


def _cat_rows(seed=11, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a: few levels and nulls; b: a long tail with ties; c: one hot value and a rare one
        a = rnd.choice(["x", "y", "y", "z", None])
        b = f"v{int(rnd.paretovariate(1.2)) % 40}" if rnd.random() > 0.1 else None
        c = "hot" if rnd.random() < 0.7 else ("rare" if i % 97 == 0 else f"c{rnd.randint(0, 5)}")
        rows.append((a, b, c))
    return rows


def _brute_force_profile(rows, names, full_max_unique, top_n):
    out = {}
    n = len(rows)
    for j, name in enumerate(names):
        vals = [r[j] for r in rows]
        counts = Counter(v for v in vals if v is not None)
        if not counts:
            continue
        missing = sum(v is None for v in vals)
        if len(counts) <= full_max_unique:
            rows_out = dict(counts)
            if missing:
                rows_out["<MISSING>"] = missing
            mode = "full"
        else:
            everything = Counter(counts)
            if missing:
                everything["<MISSING>"] = missing
            ranked = sorted(everything.items(), key=lambda kv: (-kv[1], kv[0]))[:top_n]
            rows_out = dict(ranked)
            rest = n - sum(rows_out.values())
            if rest > 0:
                rows_out["__OTHER__"] = rest
            mode = "top_n"
        for v, c in rows_out.items():
            out[(name, v)] = (c, 100.0 * c / n, mode, len(counts))
    return out


def test_categorical_profile_matches_brute_force(spark):
    rows = _cat_rows()
    df = spark.createDataFrame(rows, "a string, b string, c string")
    vals = M.categorical_values("t", df, ["a", "b", "c"])
    for full_max, top in ((100, 30), (5, 3)):
        got = {
            (r["column"], r["value"]): (r["count"], r["pct"], r["profile_mode"], r["column_unique_n"])
            for r in M.categorical_profile(vals, full_max, top).collect()
        }
        want = _brute_force_profile(rows, ["a", "b", "c"], full_max, top)
        assert set(got) == set(want)
        for k, (c, pct, mode, u) in want.items():
            gc, gp, gm, gu = got[k]
            assert (gc, gm, gu) == (c, mode, u), k
            assert abs(gp - pct) < 1e-9


def test_within_entity_consistency_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(500):
        p = rnd.choice(["p1", "p1", "p1", "p2", "p3", "p4", None])
        rows.append((p, rnd.choice(["F", "M", None]) if p != "p2" else "F", rnd.choice(["a", "b"])))
    df = spark.createDataFrame(rows, "pk string, sex string, site string")
    got = {r["column"]: (r["patients_with_multiple_values_n"], r["patients_profiled_n"])
           for r in M.within_entity_consistency("t", df, "pk", ["sex", "site"]).collect()}
    patients = {r[0] for r in rows if r[0] is not None}
    for j, col in ((1, "sex"), (2, "site")):
        seen = {}
        for r in rows:
            if r[0] is not None and r[j] is not None:
                seen.setdefault(r[0], set()).add(r[j])
        assert got[col] == (sum(len(s) > 1 for s in seen.values()), len(patients))


def test_kept_views_are_released(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "EventId long, PatientHash string")
    x = ExtractSet(spark, {"t": df})
    assert x.keep_views()
    assert not x.keep_views()
    v = x.view("t")
    kept = x.keep(v.groupBy("PatientHash").count())
    assert v.storageLevel == StorageLevel.MEMORY_AND_DISK
    assert kept.count() == 2
    x.release()
    assert v.storageLevel == StorageLevel.NONE and kept.storageLevel == StorageLevel.NONE
    assert x.view("t").storageLevel == StorageLevel.NONE
