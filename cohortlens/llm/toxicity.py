"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over a bounded vocabulary of word stems that labels mark as telling. A text's nearest examples
by exact cosine come from an inverted index whose postings lie in blocks with their largest weight: blocks that can't beat
the nearest ones found so far are skipped. The neighbours' labels, weighted by closeness, give score and evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.shared import checkpointed

WORD = re.compile(r"[^\W\d_]+")
#: A word counts as itself and as its beginnings, so that inflected forms of one stem meet.
STEMS = (4, 5, 6)


def _terms_of(word: str) -> tuple[str, ...]:
    return (word, *(word[:size] + "-" for size in STEMS if len(word) > size))


def _terms(text: str | None) -> set[str]:
    """A text's distinct terms."""
    return {term for word in set(WORD.findall((text or "").lower())) for term in _terms_of(word)}


def _counter(vocabulary: dict[str, int]) -> Callable[[str | None], dict[int, int]]:
    """A function that counts the terms of a text that are in the vocabulary, by term number, in one pass over the text."""
    search = ahocorasick.Automaton()
    for term in vocabulary:
        search.add_word(term.rstrip("-"), ())
    for term, i in vocabulary.items():
        stem = term.rstrip("-")
        search.add_word(stem, (*search.get(stem), (i, len(stem), term.endswith("-"))))
    search.make_automaton()

    def count(text: str | None) -> dict[int, int]:
        found: dict[int, int] = {}
        if not text or not vocabulary:
            return found
        text = text.lower()
        for end, terms in search.iter(text):
            for i, size, is_stem in terms:
                before, after = text[end - size : end - size + 1] if end >= size else "", text[end + 1 : end + 2]
                if not before.isalpha() and after.isalpha() == is_stem:
                    found[i] = found.get(i, 0) + 1
        return found

    return count


@dataclass(frozen=True)
class ToxicityParams:
    """max_examples bounds the labelled rows that the model is fitted on, max_terms its vocabulary."""

    max_examples: int = 20_000
    max_terms: int = 500
    min_documents: int = 4
    min_chi2: float = 25.0
    neighbours: int = 15
    prior_weight: float = 0.5
    block: int = 1024


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among sparse example vectors of unit length."""

    def __init__(self, examples: list[dict[int, float]], labels: list[int], ids: list[int], vocabulary: dict[str, int], idf: np.ndarray, prior: float, params: ToxicityParams):
        self.params, self.vocabulary, self.idf, self.prior = params, vocabulary, idf, prior
        # similar examples next to each other, so that blocks differ in their largest weights
        order = sorted(range(len(examples)), key=lambda i: (sorted(examples[i], key=lambda t: (-examples[i][t], t)), ids[i]))
        self.labels, self.ids = np.array([labels[i] for i in order], float), np.array([ids[i] for i in order], np.int64)
        self.blocks = -(-len(order) // params.block)
        postings: dict[int, list[tuple[int, float]]] = {}
        for at, i in enumerate(order):
            for term, weight in examples[i].items():
                postings.setdefault(term, []).append((at, weight))
        self.postings, self.largest = {}, {}
        for term, rows in postings.items():
            at, weight = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
            self.postings[term] = (at, weight, np.searchsorted(at, np.arange(self.blocks + 1) * params.block))
            most = np.zeros(self.blocks)
            np.maximum.at(most, at // params.block, weight)
            self.largest[term] = most

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        """The TF-IDF vector of term counts, of unit length."""
        raw = {t: (1 + np.log(n)) * self.idf[t] for t, n in counts.items()}
        length = np.sqrt(sum(w * w for w in raw.values()))
        return {t: float(w / length) for t, w in raw.items()} if length else {}

    def nearest(self, query: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and cosines of the nearest examples with any common term, ties by index."""
        k, size = self.params.neighbours, self.params.block
        query = {t: w for t, w in query.items() if t in self.postings}
        if not query:
            return np.zeros(0, int), np.zeros(0)
        bound = sum(w * self.largest[t] for t, w in query.items())
        best, found = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(found) == k and bound[block] < found[-1]:
                break
            cosine = np.zeros(size)
            for t, w in query.items():
                at, weight, edges = self.postings[t]
                own = slice(edges[block], edges[block + 1])
                cosine[at[own] - block * size] += w * weight[own]
            hit = np.flatnonzero(cosine)
            best, found = np.r_[best, hit + block * size], np.r_[found, cosine[hit]]
            order = np.lexsort((best, -found))[:k]
            best, found = best[order], found[order]
        return best, found

    def score(self, counts: dict[int, int]) -> tuple[float, list[int]]:
        """Share of toxic labels among the nearest, weighted by squared cosine, drawn to the prior where they are far; their ids."""
        at, cosine = self.nearest(self.vector(counts))
        weight = cosine**2
        pull = self.params.prior_weight
        return float((weight @ self.labels[at] + pull * self.prior) / (weight.sum() + pull)), self.ids[at].tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()) -> BlockMaxIndex:
    """An index over at most about max_examples labelled documents, drawn by a hash of the id; IDF covers all of docs.

    labels has (doc_id, toxic); rows with a null in either are left out, and an id with several labels counts as toxic if one is.
    Without usable labels every text scores 0.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, params.max_examples / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id", F.lit("example")), F.lit(1 << 53)) < int(share * (1 << 53)))
    texts = docs.select("doc_id", "text").where("text is not null").join(drawn, "doc_id").dropDuplicates(["doc_id"]).transform(checkpointed)

    def by_label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                terms = _terms(text)
                n.update(terms)
                if label:
                    toxic.update(terms)
            yield pd.DataFrame({"term": list(n), "n": list(n.values()), "n_toxic": [toxic[t] for t in n]})

    sizes = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    total, toxic = sizes["n"], sizes["toxic"]
    n, t = F.col("n"), F.col("n_toxic")
    expected = n * toxic / F.lit(max(total, 1))
    chi2 = F.pow(t - expected, 2) / expected * F.lit(total / max(total - toxic, 1)) * F.lit(total) / (F.lit(total) - n + F.lit(1))
    chosen = (
        texts.mapInPandas(by_label, "term string, n long, n_toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where((n >= params.min_documents) & (t > expected)).withColumn("chi2", chi2).where(F.col("chi2") >= params.min_chi2)
        .orderBy(F.desc("chi2"), "term").limit(params.max_terms).collect()
        if toxic else []
    )
    vocabulary = {row["term"]: i for i, row in enumerate(chosen)}

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, rows, count = np.zeros(len(vocabulary), np.int64), 0, _counter(vocabulary)
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                counts[list(count(text))] += 1
        yield pd.DataFrame({"term": np.arange(-1, len(vocabulary)), "n": np.r_[rows, counts]})

    seen = {r["term"]: r["n"] for r in docs.select("text").mapInPandas(frequencies, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()} if vocabulary else {}
    idf = np.array([np.log((1 + seen.get(-1, 0)) / (1 + seen.get(i, 0))) + 1 for i in range(len(vocabulary))])

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _counter(vocabulary)
        for batch in batches:
            known = [count(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [list(k) for k in known], "counts": [list(k.values()) for k in known]})

    rows = texts.mapInPandas(vectors, "doc_id long, toxic int, terms array<int>, counts array<int>")
    silent = rows.where(F.size("terms") == 0).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    examples = sorted(rows.where(F.size("terms") > 0).collect(), key=lambda r: r["doc_id"]) if vocabulary else []
    prior = (silent["toxic"] or 0) / silent["n"] if silent["n"] else 0.0
    empty = BlockMaxIndex([], [], [], vocabulary, idf, prior, params)
    return BlockMaxIndex([empty.vector(dict(zip(r["terms"], r["counts"], strict=True))) for r in examples], [r["toxic"] for r in examples], [r["doc_id"] for r in examples], vocabulary, idf, prior, params)


def toxicity(text: Column, index: BlockMaxIndex) -> Column:
    """Score from 0 to 1 and the ids of the nearest labelled examples as evidence, for every text; null counts as empty."""

    @F.pandas_udf("score double, nearest array<long>")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = _counter(index.vocabulary)
        for batch in texts:
            rows = [index.score(count(value)) for value in batch]
            yield pd.DataFrame({"score": [r[0] for r in rows], "nearest": [r[1] for r in rows]})

    return scored(text)
