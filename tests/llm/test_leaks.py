from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.leaks import LeakIndex, LeakParams, edits_inside, find_leaks


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=25))
def test_fewest_edits_match_the_plain_table(item, text):
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (char != other)))
        row = new
    edits, end = edits_inside(item, text)
    assert edits == min(row) and row[end] == edits


def _sentence(words: int) -> str:
    return " ".join("".join(random.choices("aeinorstlmdk", k=random.randint(2, 9))) for _ in range(words))


def test_copied_and_edited_items_are_found_and_others_not(corpus, spark):
    random.seed(4)
    items = [(i, _sentence(random.randint(15, 60))) for i in range(40)] + [(90, None), (91, "too short"), (None, _sentence(30))]
    docs, expected = [], set()
    for i in range(40):
        text = items[i][1]
        if i % 2:  # an edit about every twentieth character
            text = "".join(random.choice((c + "x", "", "Q")) if random.random() < 0.05 else c for c in text)
        docs.append((i, f"{_sentence(random.randint(0, 200))} {text.upper()}\n{_sentence(50)}"))
        docs.append((i + 100, _sentence(300)))
        expected.add((i, i))
    docs += [(900, None), (901, ""), (902, "word " * 30_000), (None, items[0][1])]
    found = find_leaks(corpus(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r["row"]["doc_id"], leak["item_id"]) for r in found for leak in r["leaks"]}
    assert len(found) == len(docs)
    assert not got - expected - {(None, 0)}
    assert len(expected & got) >= 38


@pytest.mark.parametrize("every", [10, 7, 5])
@pytest.mark.parametrize("evenly", [True, False])
def test_all_passages_within_the_limit_are_found(every, evenly):
    random.seed(every)
    items = [(i, _sentence(100)[: random.choice((20, 33, 64, 100, 250))].strip().ljust(20, "x")) for i in range(100)]
    texts, expected = [], []
    for i, item in items:  # made-up edits
        edited = "".join(random.choice((c + "x", "", "q")) if (j % every == every - 1 if evenly else random.random() < 1 / every) else c for j, c in enumerate(item))
        texts.append(" ".join(f"{_sentence(i % 3 * 20)} {edited} {_sentence(i % 4 * 20)}".split()))
        edits, _ = edits_inside(item, texts[-1])
        expected.append((i, edits) if edits <= len(item) // 5 else None)
    found = LeakIndex(items, LeakParams()).find(texts)
    assert sum(e is not None for e in expected) >= 40
    assert all(e is None or e in [(i, edits) for i, edits, _ in leaks] for e, leaks in zip(expected, found, strict=True))


def test_empty_benchmark_finds_nothing(corpus, spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [r["leaks"] for r in find_leaks(corpus([(1, "text")]), empty).collect()] == [[]]
