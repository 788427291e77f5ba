"""Encoding and decoding with a word-level byte-pair vocabulary, over a trie of distinct words.

The vocabulary lower-cases text, drops white space and marks the last letter of a
word. A word's encoding is built from its prefixes: the last token of a prefix is
the one that may follow the last token of the prefix before it, and two tokens may
follow each other exactly if merging their joined letters gives those two tokens
again. Distinct words are visited in sorted order, which is a depth-first walk of
their trie, so the states of a shared prefix are computed once.

Defined results: a null or empty text has no tokens; the text of a special token
is that token wherever it stands.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from array import array
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.text_arrays import slices
from parcelworks.llm.vocabulary import WHITE_SPACE, BytePairs
from parcelworks.llm.worker import held

WORD_END = "</w>"
CACHED = 400_000  # pieces, and words, of text whose tokens a worker remembers; they take about 150 MB
CACHED_CHARACTERS = 1 << 24  # of those pieces together
SLICE = 1 << 18  # bytes of text that are encoded together

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_SPACES = re.compile(f"[{WHITE_SPACE}]+")
_NOT_SPACE = re.compile("[\x1c-\x1f]")  # str.split takes these for white space, the vocabulary does not


class WordEncoder:
    """Encodes and decodes whole texts; remembers the tokens of pieces and words it has seen."""

    def __init__(self, vocabulary: BytePairs):
        self.pairs = vocabulary
        self.longest = max(len(t.removesuffix(WORD_END)) for t in vocabulary.ids)
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.remembered = CACHED
        self.held = 0  # characters of pieces learned since the last clearing
        self._letters = {b: c for b, c in enumerate(vocabulary.letters)}
        self._special = re.compile("|".join(map(re.escape, vocabulary.special))) if vocabulary.special else None
        self._names = [vocabulary.names.get(i, "") for i in range(max(vocabulary.names) + 1)]

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging: the lowest-ranked pair first, left to right."""
        ranks = self.pairs.ranks
        while len(symbols) > 1:
            rank, at = min((ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def may_follow(self, before: str, token: str) -> bool:
        """Whether ``token`` stays whole after ``before`` (or alone, if that is empty)."""
        known = self.follows.get((before, token))
        if known is None:
            body = token.removesuffix(WORD_END)
            symbols = [*before, *body]
            if body != token:
                symbols[-1] += WORD_END
            known = self.merged(symbols) == ([before, token] if before else [token])
            self.follows[before, token] = known
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token numbers (little-endian, 32 bits each) of distinct words given in the byte alphabet."""
        ids, follows, longest = self.pairs.ids, self.follows, self.longest
        out: dict[str, bytes] = {}
        previous = ""
        last = [""]  # last[i]: the last token of the prefix of i letters, on the path from the trie's root
        for word in sorted(words):
            shared, most = 0, min(len(previous), len(word)) - 1
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                closing = WORD_END if end == len(word) else ""
                for start in range(max(0, end - longest), end):
                    token = word[start:end] + closing
                    if token in ids:
                        before = last[start]
                        fits = follows.get((before, token))
                        if fits or (fits is None and self.may_follow(before, token)):
                            last.append(token)
                            break
                else:
                    raise ValueError(f"the vocabulary has no token for the end of {word[:end]!r}")
            found, end = [], len(word)
            token = last.pop()  # closes the word, so no longer word shares it
            while end:
                found.append(ids[token])
                end -= len(token) - len(WORD_END) if end == len(word) else len(token)
                token = last[end]
            out[word] = array("I", reversed(found)).tobytes()
            previous = word
        return out

    def split(self, text: str) -> list[str]:
        """Pieces of a text between white space, special tokens on their own."""
        if self._special and "<" in text:
            text = self._special.sub(r" \g<0> ", text)
        return [x for x in _SPACES.split(text) if x] if _NOT_SPACE.search(text) else text.split()

    def learn(self, pieces: set[str]) -> None:
        """Encode the words of pieces not seen before, all in one walk."""
        if len(self.pieces) + len(pieces) > self.remembered or self.held > CACHED_CHARACTERS:
            self.pieces.clear()
        if len(self.words) > self.remembered or self.held > CACHED_CHARACTERS:
            self.words.clear()
        if len(self.follows) > CACHED:
            self.follows.clear()
        if not self.pieces:
            self.held = 0
        new = list(pieces.difference(self.pieces))
        self.held += sum(map(len, new))
        joined = "\n".join(new)  # a line feed takes part in no composition or case rule
        if not joined.isascii():
            joined = unicodedata.normalize("NFC", joined).replace("\u03a3", "\u03c3")
        single: dict[str, str] = {}  # pieces that are one word
        several: dict[str, list[str]] = {}
        for piece, plain in zip(new, joined.lower().split("\n")):
            if piece in self.pairs.special:
                self.pieces[piece] = array("I", [self.pairs.special[piece]]).tobytes()
            elif plain.isascii() and plain.isprintable():  # these characters stand for their own bytes
                if plain.isalpha():
                    single[piece] = plain
                else:
                    several[piece] = _WORDS.findall(plain)
            else:
                several[piece] = [w.encode().decode("latin-1").translate(self._letters) for w in _WORDS.findall(plain)]
        words = set(single.values()).union(*several.values())
        self.words.update(self.encode_words(words.difference(self.words)))
        known = self.words.__getitem__
        self.pieces.update(zip(single, map(known, single.values())))
        for piece, found in several.items():
            self.pieces[piece] = b"".join(map(known, found))

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Token numbers of each text, little-endian, 32 bits each."""
        split = [self.split(text or "") for text in texts]
        self.learn(set().union(*split))
        known = self.pieces.__getitem__
        return [b"".join(map(known, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' own texts, joined by spaces."""
        return " ".join(map(self._names.__getitem__, memoryview(ids).cast("I")))


def word_encoder(text: str) -> WordEncoder:
    """An encoder for a vocabulary file's text."""
    return WordEncoder(BytePairs(text))


def encoded_column(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Per text: token numbers and the decoded text."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, ids, decoded = held(word_encoder, shared.value), [], []
        for a, b in slices(texts, SLICE):
            for found in encoder.encode_batch(texts.slice(a, b - a).to_pylist()):
                ids.append(memoryview(found).cast("I").tolist())
                decoded.append(encoder.decode(found))
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return encode(text)


def round_trip_digests(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Per text: number of tokens, SHA-256 of the token numbers and of the decoded text.

    Digests are taken where the tokens are made, so neither tokens nor decoded texts leave the worker.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n_tokens bigint, ids_sha256 string, decoded_sha256 string>")
    def digest(texts: pa.Array) -> pa.Array:
        encoder, rows = held(word_encoder, shared.value), []
        for a, b in slices(texts, SLICE):
            for found in encoder.encode_batch(texts.slice(a, b - a).to_pylist()):
                decoded = encoder.decode(found).encode()
                rows.append((len(found) // 4, hashlib.sha256(found).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        columns = list(zip(*rows)) or [[], [], []]
        kinds = [pa.int64(), pa.string(), pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    return digest(text)
