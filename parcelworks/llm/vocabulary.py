"""Byte-pair vocabularies read from tokenizer files, and the byte alphabet they are written in.

The driver reads the file once and broadcasts its text (one to two megabytes);
executors need no file of their own.
"""

from __future__ import annotations

import json
import os

import numpy as np

#: Unicode white space, as the inside of a character class
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class BytePairs:
    """Tokens, their numbers, the rank of each pair that merges, and special tokens of one vocabulary file."""

    def __init__(self, text: str):
        stored = json.loads(text)
        self.ids: dict[str, int] = stored["model"]["vocab"]
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in stored["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(self.merges)}
        self.special: dict[str, int] = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.letters = byte_letters()

    def merge_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of token numbers as one sorted key each, with their ranks; and the merged token of each rank."""
        pairs = np.array([self.ids[a] << 32 | self.ids[b] for a, b in self.merges], dtype=np.int64)
        ranks = np.argsort(pairs)
        return pairs[ranks], ranks, np.array([self.ids[a + b] for a, b in self.merges], dtype=np.int64)


NEVER = np.iinfo(np.int64).max  # rank of a pair that does not merge


def merge_symbols(
    symbols: np.ndarray, owner: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers left of every word once all its merges are done, and the word that each belongs to.

    ``symbols`` holds the first token numbers of all words one after the other, ``owner`` the
    ascending number of each one's word. In every round each word merges its lowest-ranked
    pair wherever it stands; only pairs beside a merge are looked up again.
    """
    keys, ranks, merged = table

    def rank_from(at: np.ndarray) -> np.ndarray:
        key = symbols[at] << 32 | symbols[at + 1]
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where((keys[place] == key) & (owner[at] == owner[at + 1]), ranks[place], NEVER)

    symbols, done = symbols.copy(), []
    rank = np.full(len(symbols), NEVER)
    rank[:-1] = rank_from(np.arange(len(symbols) - 1)) if len(symbols) > 1 else NEVER
    while len(symbols):
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(symbols)))
        stay = best != NEVER
        done.append((symbols[~stay], owner[~stay]))
        hit = stay & (rank == best)
        if (hit[1:] & hit[:-1]).any():  # in a run of one repeated symbol only every other pair can merge
            index = np.arange(len(symbols))
            run = np.maximum.accumulate(np.where(hit, -1, index)) + 1
            hit &= (index - run) % 2 == 0
        where = np.flatnonzero(hit)
        symbols[where] = merged[rank[where]]
        stay[where + 1] = False
        at = (np.cumsum(stay) - 1)[where]
        symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
        rank[at] = NEVER
        for beside in (at[at + 1 < len(symbols)], at[at > 0] - 1):
            rank[beside] = rank_from(beside)
    if not done:
        return symbols, owner
    symbols, owner = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(owner, kind="stable")
    return symbols[order], owner[order]
