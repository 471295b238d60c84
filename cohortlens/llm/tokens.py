"""Token counts of whole texts for a byte-pair vocabulary of scored pieces, without building the tokens.

Texts are cut into pre-tokens, a run of spaces with the word behind it. The distinct ones of a block of texts lie side by side
in one array of symbol numbers. In each step every sequence in it merges its best-scored pair, all at the same time, until no
pair is left; what counts is the number of symbols that survive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BLOCK = 1 << 21  # code points that are merged at a time
NO_PAIR = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as arrays. Symbols are numbers: pieces, then characters that only occur inside pieces, then 1 to 4 for any other
    character of so many bytes."""

    of_character: np.ndarray  # symbol of every code point
    tokens: np.ndarray  # tokens that a symbol makes if it is left over
    neighbours: np.ndarray  # characters that stand side by side in some piece, as first * len(tokens) + second, sorted
    pairs: np.ndarray  # symbols that merge, numbered likewise, sorted
    merged: np.ndarray  # the symbol that a pair becomes
    rank: np.ndarray  # 0 for the pair to merge first
    tied: np.ndarray  # for every rank, whether different pieces share it


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a sentencepiece model file of the BPE kind that writes unknown characters as bytes.

    ValueError for models that change texts beyond marking spaces or that have pieces with a space behind another character.
    """
    model = SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    if not any(model.is_byte(i) for i in numbers):
        raise ValueError("the model has no pieces for single bytes")
    if model.normalize("  ﬁ Ａ ") != f"{SPACE * 3}ﬁ{SPACE}Ａ{SPACE}":
        raise ValueError("the model normalizes texts")
    plain = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("pieces reach over word ends")

    symbols = {piece: i for i, piece in enumerate(pieces)}
    for character in sorted(set(chain.from_iterable(pieces)) - set(pieces)):
        symbols[character] = len(symbols)
    size = len(symbols) + 5
    tokens = [1] * len(pieces) + [len(s.encode()) for s in list(symbols)[len(pieces):]] + [0, 1, 2, 3, 4]
    of_character = len(symbols) + np.repeat([1, 2, 3, 4], [0x80, 0x780, 0xF800, 0x100000]).astype("int32")
    for symbol, i in symbols.items():
        if len(symbol) == 1:
            of_character[ord(symbol)] = i

    scores, shared = np.unique([-score for score in pieces.values()], return_counts=True)
    ranks = dict(zip(pieces, np.searchsorted(scores, [-score for score in pieces.values()]), strict=True))
    splits = [(p[:k], p[k:], p) for p in pieces for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
    table = np.array(sorted((symbols[a] * size + symbols[b], symbols[p], ranks[p]) for a, b, p in splits), "int64").reshape(-1, 3)
    beside = {symbols[a] * size + symbols[b] for p in pieces for a, b in zip(p, p[1:])}
    return Vocabulary(of_character, np.array(tokens), np.array(sorted(beside), "int64"), table[:, 0].copy(),
                      table[:, 1].astype("int32"), table[:, 2].astype("int32"), shared > 1)


def _find(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _pairs(left: np.ndarray, right: np.ndarray, same: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each pair of neighbours and the symbol it becomes; no rank where they belong to different sequences."""
    at, known = _find(left.astype("int64") * len(v.tokens) + right, v.pairs)
    return np.where(known & same, v.rank[at], NO_PAIR), v.merged[at]


def _chosen(rank: np.ndarray, starts: np.ndarray, best: np.ndarray, v: Vocabulary) -> np.ndarray:
    """Positions of the pairs to merge now: the best of each sequence wherever it stands, from the left without overlaps.

    Where different pieces share the best rank, only the first pair merges, for it may make a new one of the same rank."""
    sequence = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rank))))
    at = np.flatnonzero(rank == best[sequence])
    opens = np.append(True, np.diff(at) > 1)  # a sequence's last symbol has no pair, so runs end with it
    place = np.arange(len(at)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]
    first = np.append(True, np.diff(sequence[at]) > 0)
    return at[np.where(v.tied[rank[at]], first, place % 2 == 0)]


def count_tokens(words: list[str], v: Vocabulary) -> np.ndarray:
    """Tokens of each pre-token."""
    lengths = np.fromiter(map(len, words), "int64", len(words))
    symbol = v.of_character[np.frombuffer("".join(words).encode("utf-32-le"), "uint32")]
    word = np.repeat(np.arange(len(words)), lengths)
    counts = np.zeros(len(words))
    if not len(symbol):
        return counts.astype("int64")
    # no piece holds characters that never stand side by side in one: sequences end there, too
    _, joined = _find(symbol[:-1].astype("int64") * len(v.tokens) + symbol[1:], v.neighbours)
    sequence = np.append(0, np.cumsum(~joined | (word[1:] != word[:-1])))
    rank, merged = _pairs(symbol, np.roll(symbol, -1), np.append(sequence[1:] == sequence[:-1], False), v)
    while len(symbol):
        starts = np.append(0, np.flatnonzero(np.diff(sequence)) + 1)
        best = np.minimum.reduceat(rank, starts)
        open_ = np.repeat(best < NO_PAIR, np.diff(np.append(starts, len(rank))))
        if not open_.all():
            counts += np.bincount(word[~open_], v.tokens[symbol[~open_]], len(words))
            symbol, word, sequence, rank, merged = (a[open_] for a in (symbol, word, sequence, rank, merged))
            continue
        left = _chosen(rank, starts, best, v)
        symbol[left] = merged[left]
        stays = np.ones(len(symbol), bool)
        stays[left + 1] = False
        left = np.cumsum(stays)[left] - 1
        symbol, word, sequence, rank, merged = (a[stays] for a in (symbol, word, sequence, rank, merged))
        changed = np.zeros(len(symbol), bool)
        changed[left] = changed[np.maximum(left - 1, 0)] = True
        new = np.flatnonzero(changed)
        after = np.minimum(new + 1, len(symbol) - 1)
        rank[new], merged[new] = _pairs(symbol[new], symbol[after], (sequence[new] == sequence[after]) & (new < after), v)
    return counts.astype("int64")


def _count_texts(texts: list[str], v: Vocabulary) -> np.ndarray:
    words = [PRE_TOKEN.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
    number: dict[str, int] = {}
    which = [number.setdefault(word, len(number)) for word in chain.from_iterable(words)]
    text = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    return np.bincount(text, count_tokens(list(number), v)[which], len(texts)).astype("int64")


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Tokens of the whole text, none for a null or empty one, as the model's own library counts them without begin or end
    tokens. What looks like a special token in a text is ordinary text."""

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        filled = texts.fillna("").tolist()
        block = np.cumsum([len(t) for t in filled]) // BLOCK
        cuts = np.flatnonzero(np.diff(block, prepend=-1)).tolist() + [len(filled)]
        counts = [_count_texts(filled[a:b], vocabulary) for a, b in zip(cuts, cuts[1:])]
        return pd.Series(np.concatenate([*counts, np.zeros(0, "int64")]))

    return count(text)
