from cohortlens.operators.overlap import entity_overlap, identifier_overlap


def test_overlap_matches_sets(spark):
    a = spark.createDataFrame([(i, f"p{i % 30}") for i in range(100)] + [(None, None)], "id bigint, p string")
    b = spark.createDataFrame([(f"p{i}", i) for i in range(20, 60)], "p string, n int")
    c = spark.createDataFrame([(1.0,)], "x double")
    tables = {"a": a, "b": b, "c": c}
    got = {(r["left_table"], r["left_column"], r["right_table"], r["right_column"]): r
           for r in identifier_overlap(spark, tables, {"a": ["id", "p"], "b": ["p", "n"], "c": ["x"]}).collect()}
    assert got[("a", "p", "b", "p")]["overlap_n"] == 10
    assert got[("a", "id", "b", "n")]["overlap_n"] == 40
    assert got[("a", "p", "b", "n")]["overlap_n"] == 0
    assert got[("a", "id", "c", "x")]["left_n"] == 100
    e = entity_overlap(spark, tables, {"a": "p", "b": "p"}).first()
    assert (e["left_unique_patients"], e["right_unique_patients"], e["overlap_n"]) == (30, 40, 10)
    assert abs(e["jaccard"] - 10 / 60) < 1e-12


def test_overlap_of_more_labels_than_bits(spark):
    tables = {t: spark.createDataFrame([(n, *(f"{n % (c + 2)}" for c in range(40))) for n in range(50)], ", ".join(["id int", *(f"c{c} string" for c in range(40))])) for t in ("b", "a")}
    columns = {t: df.columns for t, df in tables.items()}
    values = {c: ({str(n) for n in range(50)} if c == "id" else {str(n) for n in range(int(c[1:]) + 2)}) for c in columns["a"]}
    found = identifier_overlap(spark, tables, columns).collect()
    assert len(found) == 41 * 41 and {r["left_table"] for r in found} == {"a"}
    for r in found:
        left, right = values[r["left_column"]], values[r["right_column"]]
        assert (r["left_n"], r["right_n"], r["overlap_n"]) == (len(left), len(right), len(left & right))
