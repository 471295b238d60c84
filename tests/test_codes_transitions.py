"""Code pairs within records and the order of events over tables."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cohortlens.operators.codes import slot_cooccurrence
from cohortlens.operators.transitions import EventColumns, transitions


def test_code_pairs_equal_a_plain_count(spark):
    draw = random.Random(2)
    codes = [None, "I10", "I10", "I10", "é", "Z", "a", ""]
    rows = [(n % 70, *(draw.choice(codes) for _ in range(4)), "text") for n in range(400)]
    df = spark.createDataFrame(rows + rows[:50], "id long, Diagnosis_1 string, Diagnosis_2 string, Diagnosis_3 string, Procedure_1 string, Procedure_1_desc string")
    together, alone = Counter(), Counter()
    for row in set(rows):
        found = sorted({code for code in row[1:4] if code is not None})
        alone.update(found)
        together.update(combinations(found, 2))
    expected = {(a, b): (n, alone[a], alone[b], n / (alone[a] + alone[b] - n)) for (a, b), n in together.items()}
    found = slot_cooccurrence("t", df).collect()
    assert {r["group"] for r in found} == {"Diagnosis"} and len(found) == len(expected)
    assert {(r["left_code"], r["right_code"]): tuple(r)[4:] for r in found} == expected


def test_table_without_slots(spark):
    assert slot_cooccurrence("t", spark.createDataFrame([(1,)], "id int")) is None


COLUMNS = EventColumns("who", "id", "at")


@pytest.mark.parametrize("hot", [5, 600])
def test_transitions_equal_a_plain_sort(spark, hot):
    """One patient may hold most events; many events share a time."""
    draw = random.Random(hot)
    start = dt.datetime(2020, 1, 1)
    tables = {}
    for name in ("b", "a", "c"):
        who = ["hot"] * hot + [draw.choice(["p", "q", "r", None]) for _ in range(60)]
        tables[name] = [(p, draw.choice([n, n, None]), draw.choice([None, *(start + dt.timedelta(hours=12 * draw.randrange(40)) for _ in range(6))])) for n, p in enumerate(who)]
        tables[name] += tables[name][:20] + [(p, n, start) for p, n, _ in tables[name][:3]]

    history = defaultdict(list)
    for rank, rows in enumerate(tables.values()):
        first = {}
        for who, event, at in rows:
            if None not in (who, event, at):
                first[who, event] = min(at, first.get((who, event), at))
        for (who, _), at in first.items():
            history[who].append((at, rank))
    names, gaps, patients, totals = list(tables), defaultdict(list), defaultdict(set), Counter()
    for who, seen in history.items():
        seen.sort()
        for (at, rank), following in zip(seen, [*seen[1:], None]):
            key = names[rank], names[following[1]] if following else "<NONE>"
            gaps[key].append((following[0] - at).total_seconds() / 86400 if following else None)
            patients[key].add(who)
            totals[names[rank]] += 1

    frames = {name: (spark.createDataFrame(rows, "who string, id long, at timestamp_ntz"), COLUMNS) for name, rows in tables.items()}
    found = {(r["from_table"], r["to_table"]): r for r in transitions(frames).collect()}
    assert set(found) == set(gaps)
    for key, days in gaps.items():
        row = found[key]
        assert (row["transitions_n"], row["patients_n"]) == (len(days), len(patients[key]))
        assert row["pct_from"] == pytest.approx(100 * len(days) / totals[key[0]])
        if key[1] == "<NONE>":
            assert row["mean_gap_days"] is row["median_gap_days"] is row["p90_gap_days"] is None
        else:
            assert row["mean_gap_days"] == pytest.approx(statistics.fmean(days)) and row["median_gap_days"] == pytest.approx(statistics.median(days))
