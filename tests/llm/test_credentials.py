from __future__ import annotations

from cohortlens.llm.credentials import credential_report, find_credentials

# all credentials here are made up for the tests
KEY = "AKIA" + "Q7" * 8
LONE = "aB3" * 10


def test_spans_and_owners(corpus):
    rows = [
        (1, f'é API_Key = "abcdefabcdef123" then {KEY}', "one"),
        (2, "password=secret:abcdefghijklmnop token: short", "one"),
        (3, f"lone {LONE} here", "one"),
        (4, None, "one"),
        (5, "", None),
        (None, f"x {KEY}", "two"),
        *[(10 + i, f"passwd='copied-example-1' {'Zz9' * 9}", f"source {i}") for i in range(4)],
    ]
    got = {r["doc_id"]: r for r in credential_report(corpus(rows)).collect()}
    assert len(got) == len(rows)
    assert got[1]["spans"] == f"assign:2:28,access:35:{35 + len(KEY)}"
    assert (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"], got[1]["n_live"]) == (1, 1, 0, 2)
    assert got[2]["spans"] == got[4]["spans"] == got[5]["spans"] == ""  # the first match takes the second keyword with it
    assert got[3]["spans"] == f"lone:5:{5 + len(LONE)}"
    assert got[10]["spans"] == "assign:0:24" and (got[10]["n_live"], got[10]["n_copied"]) == (0, 1)


def test_a_value_in_many_documents_of_one_source_is_copied(corpus):
    rows = [(i, f"example {i}: {KEY} {LONE}", "one") for i in range(20)]
    rows += [(100, f"{KEY[::-1]} AKIA{'Z3' * 8} " * 20, "one")]  # often, but in one document
    got = {r["doc_id"]: r for r in credential_report(corpus(rows)).collect()}
    assert all((got[i]["n_live"], got[i]["n_copied"]) == (0, 1) and "lone" not in got[i]["spans"] for i in range(20))
    assert got[100]["n_live"] >= 20 and got[100]["n_copied"] == 0


def test_empty_table_and_many_matches(corpus):
    assert find_credentials(corpus([])).count() == 0
    (row,) = credential_report(corpus([(1, "0123456789abcdef " * 3000)])).collect()
    assert row["n_hex"] == 3000 and row["spans"].endswith(f"hex:{2999 * 17}:{2999 * 17 + 16}")
