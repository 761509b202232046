"""Byte-level BPE encoding and decoding in batches.

The words of many texts are merged together: their symbols lie in one flat array, each round looks up all
neighbouring pairs by binary search over the sorted merge table, and every word merges its lowest-ranked pair.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from lodestone.llm.batches import text_slices

#: How byte-level vocabularies split text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 400_000


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary: itself if it prints, else the next from 256 on."""
    prints = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    others = iter(range(256, 512))
    return [chr(b if one else next(others)) for b, one in enumerate(prints)]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, the merge table sorted by pair key, and tokens found in the text as they stand."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    rank_ids: np.ndarray
    whole: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer file that holds a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added = content["model"], {t["content"]: t["id"] for t in content["added_tokens"]}
        chars = _byte_characters()
        byte_of, vocab = {c: b for b, c in enumerate(chars)}, model["vocab"]
        tokens = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, i in vocab.items():
            tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in added.items():
            tokens[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * len(tokens) + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        return cls(tokens, np.array([vocab[c] for c in chars], np.int32), keys[order], order.astype(np.int64),
                   np.array([vocab[a + b] for a, b in pairs], np.int32), added)

    @cached_property
    def flat(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All token bytes in one array, with each token's start and length."""
        lengths = np.array([len(t) for t in self.tokens], np.int64)
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each word, as the bytes of an int32 array."""
    lengths = np.array([len(w) for w in words], np.int64)
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    done = [b""] * len(words)
    none = len(vocabulary.pair_keys)

    def settle(finished: np.ndarray) -> None:
        ids, of = symbols[finished], owner[finished]
        if len(of):
            edges = np.flatnonzero(np.diff(of, prepend=-1, append=-1))
            data = ids.tobytes()
            for word, a, b in zip(of[edges[:-1]].tolist(), edges.tolist(), edges[1:].tolist()):
                done[word] = data[4 * a:4 * b]

    while len(symbols):
        keys = symbols[:-1].astype(np.int64) * len(vocabulary.tokens) + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), none - 1)
        known = (vocabulary.pair_keys[at] == keys) & (owner[:-1] == owner[1:])
        ranks = np.append(np.where(known, vocabulary.pair_ranks[at], none), none)
        edges = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(ranks, edges), np.diff(np.append(edges, len(owner))))
        if (finished := lowest == none).any():
            settle(finished)
            symbols, owner, ranks, lowest = (x[~finished] for x in (symbols, owner, ranks, lowest))
        merged = ranks == lowest
        # Of overlapping pairs, as in "aaa", every second one from the left merges.
        places = np.flatnonzero(merged)
        if len(places) > 1 and (np.diff(places) == 1).any():
            first = np.flatnonzero(np.diff(places, prepend=-9) != 1)
            run = np.arange(len(places)) - np.repeat(first, np.diff(np.append(first, len(places))))
            places = places[run % 2 == 0]
        symbols[places] = vocabulary.rank_ids[ranks[places]]
        stay = np.ones(len(symbols), bool)
        stay[places + 1] = False
        symbols, owner = symbols[stay], owner[stay]
    return done


class Encoder:
    """Encodes texts one after another and remembers words between them, up to a fixed number."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS)
        self.whole = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.whole, key=len, reverse=True))) + ")")
        self.known: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        if not self.vocabulary.whole or not any(w in text for w in self.vocabulary.whole):
            return self.words.findall(text)
        parts = self.whole.split(text)
        return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self.words.findall(p))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as the bytes of an int32 array."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        split = [self._split(t) for t in texts]
        fresh = list(set().union(*split) - self.known.keys()) if split else []
        whole = self.vocabulary.whole
        self.known.update((w, np.int32(whole[w]).tobytes()) for w in fresh if w in whole)
        fresh = [w for w in fresh if w not in whole]
        self.known.update(zip(fresh, merge_words([w.encode() for w in fresh], self.vocabulary)))
        find = self.known.__getitem__
        return [b"".join(map(find, words)) for words in split]


def decode_ids(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The bytes that a run of token ids stands for."""
    data, starts, lengths = vocabulary.flat
    long = lengths[ids]
    ends = np.cumsum(long)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.repeat(starts[ids] - ends + long, long) + np.arange(total)].tobytes()


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with column ``text`` replaced by ``ids``, the whole text's token ids; null counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary file
    others = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for start, stop in text_slices(batch.column(len(others))):
                part = batch.slice(start, stop - start)
                found = encoder.encode([t or "" for t in part.column(len(others)).to_pylist()])
                offsets = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(found), np.int32))
                column = pa.ListArray.from_arrays(pa.array(offsets), flat)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], column], names=[*others, ids])

    schema = StructType([df.schema[c] for c in others]).add(ids, ArrayType(IntegerType()))
    return df.select(*others, text).mapInArrow(run, schema)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of token ids; bytes that are no UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else decode_ids(np.asarray(x.values, np.int64), vocabulary).decode(errors="replace")
                         for x in column], pa.string())

    return texts(ids)
