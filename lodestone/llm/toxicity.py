"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text. Both hold the same part trained on ordinary text; the toxic
one also holds what marks toxic text: the beginnings of words that toxic texts share and ordinary ones lack, as
inflected and compound words share no more than that. Each window of words of a text is compressed with both; where
the toxic dictionary saves at least a calibrated number of bytes, the window is marked. How many windows of a text are
marked, set against how often that happens in toxic and in ordinary texts, gives the score through a logistic curve.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.batches import encoded, text_slices
from lodestone.session import cut_lineage

WINDOW_WORDS = 16
DICTIONARY_BYTES = 16384
SAMPLE_CHUNK = 400
SAMPLE_CHUNKS = 10_000
#: Bytes of a word's beginning, with the blank before it, and the share of texts with it that a longer one must keep.
STEM_BYTES = range(5, 15)
STEM_KEPT = 0.8
MOST_SAVED = 10
#: Texts that share the least hash of their word runs, in one of so many orders, count once when a model is fitted.
COPY_WORDS, COPY_PRINTS = 4, 3


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw-content dictionaries, the bytes that mark a window, the evidence of a window that is not marked and of
    one that is, and the logistic curve."""

    ordinary: bytes
    toxic: bytes
    least_saved: int = MOST_SAVED
    evidence: tuple[float, float] = (0.0, 0.0)
    offset: float = 0.0
    slope: float = 0.0

    def score(self, windows: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """Scores of texts by their numbers of windows and of marked ones."""
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * _weigh(windows, marked, self.evidence), -30, 30)))


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    """This strategy stores what it does not match as it is, so that every matched byte counts in full."""
    params = zstd.ZstdCompressionParameters(
        strategy=zstd.STRATEGY_FAST, target_length=1, min_match=STEM_BYTES[0], window_log=17, hash_log=17, chain_log=6, search_log=1,
        format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0)
    if not content:
        return zstd.ZstdCompressor(compression_params=params)
    dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstd.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of ``WINDOW_WORDS`` words of a text, with the blanks around them."""
    chars = np.frombuffer(text, np.uint8)
    blanks = np.flatnonzero((chars == 32) | ((chars >= 9) & (chars <= 13)))
    ends = np.append(blanks[WINDOW_WORDS - 1::WINDOW_WORDS], len(text) - 1)
    starts = np.append(0, ends[:-1])
    return starts, ends - starts + 1


def saved_bytes(texts: list[bytes], ordinary: zstd.ZstdCompressor,
                toxic: zstd.ZstdCompressor) -> tuple[np.ndarray, np.ndarray]:
    """Text number of each window, and the bytes that the toxic dictionary saves on it, 0 to ``MOST_SAVED``."""
    if not texts:
        return np.zeros(0, int), np.zeros(0, int)
    texts = [b" " + t.lower() + b" " for t in texts]
    starts, lengths = zip(*map(_windows, texts))
    offsets = np.cumsum([0, *map(len, texts[:-1])])
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    segments = np.stack([np.concatenate(starts) + offsets[owner], np.concatenate(lengths)], axis=1)
    source = zstd.BufferWithSegments(b"".join(texts), segments.astype(np.uint64).tobytes())
    plain, marked = (c.multi_compress_to_buffer(source) for c in (ordinary, toxic))
    gains = np.fromiter((len(a) - len(b) for a, b in zip(plain, marked)), int, len(owner))
    return owner, np.clip(gains, 0, MOST_SAVED)


def _weigh(windows: np.ndarray, marked: np.ndarray, evidence: tuple[float, float]) -> np.ndarray:
    """Summed evidence of the windows of each text, on a logarithmic scale to both sides of zero."""
    total = (windows - marked) * evidence[0] + marked * evidence[1]
    return np.sign(total) * np.log1p(np.abs(total))


def _words(text: bytes) -> set[bytes]:
    return {b" " + w + b" " for w in text.lower().split()}


def _least_hashes(text: bytes) -> list[int]:
    """The least hash of all runs of ``COPY_WORDS`` words, in ``COPY_PRINTS`` orders; near copies share most of them."""
    words = np.array([xxhash.xxh64_intdigest(w) for w in text.lower().split()] or [0], np.uint64)
    runs = words[:max(1, len(words) - COPY_WORDS + 1)].copy()
    for i in range(1, min(COPY_WORDS, len(words))):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(runs)]
    orders = (runs * np.uint64(2 * i + 0xD6E8FEB86659FD93) for i in range(COPY_PRINTS))
    return [int((h ^ (h >> np.uint64(32))).min().view(np.int64)) for h in orders]


def _without_copies(sample: DataFrame) -> DataFrame:
    """``sample (place, text, ...)`` with near copies of a text once: what they repeat marks no kind of text."""
    names = [f"p{i}" for i in range(COPY_PRINTS)]

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([_least_hashes(t) for t in encoded(batch["text"])], np.int64).reshape(-1, COPY_PRINTS)
            yield pa.RecordBatch.from_arrays([batch["place"], *map(pa.array, prints.T)], names=["place", *names])

    kept = sample.select("place", "text").mapInArrow(tell, ", ".join(f"{c} long" for c in ["place", *names]))
    for name in names:
        kept = kept.groupBy(name).agg(F.min(F.struct("place", *names)).alias("first")).select("first.*")
    return sample.join(cut_lineage(kept.select("place")), "place", "left_semi")


def _count_stems(texts: DataFrame, known: frozenset[bytes] | None = None) -> DataFrame:
    """``(stem, half, n)``: how many ``texts (text, half)`` hold each beginning of a word, or each of the ``known``."""

    def stems(text: bytes) -> set[bytes]:
        if known is None:
            return {w[:n] for w in _words(text) for n in STEM_BYTES if len(w) >= n}
        return {w[:n] for w in _words(text) for n in STEM_BYTES if len(w) >= n and w[:n] in known}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text, half in zip(encoded(batch["text"]), batch["half"].to_pylist()):
                found.update((s, half) for s in stems(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in found], pa.binary()), pa.array([h for _, h in found], pa.int32()),
                 pa.array(found.values(), pa.int64())], names=["stem", "half", "n"])

    return texts.select("text", "half").mapInArrow(count, "stem binary, half int, n long").groupBy("stem").agg(
        *[F.sum(F.when(F.col("half") == h, F.col("n")).otherwise(0)).alias(f"n{h}") for h in (0, 1)])


def _marking_stems(sample: DataFrame, sizes: dict[tuple[int, int], int], least_texts: int, least_ratio: float) -> list[bytes]:
    """Beginnings of words that mark toxic texts in both halves of the sample, rarest first.

    In either half a marking stem is in ``least_texts`` toxic texts and ``least_ratio`` times as frequent there
    as among ordinary ones; asking both halves keeps chance findings out. Of stems that begin alike the shortest
    is taken, and made longer while that keeps most of its texts.
    """
    shared = _count_stems(sample.where("toxic = 1")).where(F.least("n0", "n1") >= least_texts)
    toxic = {bytes(r.stem): (r.n0, r.n1) for r in shared.collect()}  # bounded by the labelled sample
    held = _count_stems(sample.where("toxic = 0"), frozenset(toxic)) if toxic else None
    ordinary = {bytes(r.stem): (r.n0, r.n1) for r in held.collect()} if toxic else {}

    def marks_half(stem: bytes, h: int) -> bool:
        return (toxic[stem][h] / (sizes.get((h, 1), 0) + 1)
                > least_ratio * (ordinary.get(stem, (0, 0))[h] + 1) / (sizes.get((h, 0), 0) + 1))

    marks = {s for s in toxic if marks_half(s, 0) and marks_half(s, 1)}
    total, longer = {s: sum(n) for s, n in toxic.items()}, {}
    for s in sorted(toxic):
        longer[s[:-1]] = max(longer.get(s[:-1], s), s, key=total.__getitem__)
    stems = []
    for s in marks:
        if not any(s[:n] in marks for n in range(STEM_BYTES[0], len(s))):
            while s in longer and total[longer[s]] >= STEM_KEPT * total[s]:
                s = longer[s]
            stems.append(s)
    return sorted(stems, key=lambda s: (total[s], s))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Offset and slope of a lightly penalised logistic fit; the slope is never negative."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - ridge * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(max(beta[1], 0.0))


def _ordinary_dictionary(texts: DataFrame) -> bytes:
    """A dictionary trained on about ``SAMPLE_CHUNKS`` pieces, spread by hash over the whole ``texts (place, text)``."""
    pieces = texts.select("place", F.lower("text").alias("text"), F.explode(
        F.sequence(F.lit(0), F.floor((F.length("text") - 1) / SAMPLE_CHUNK))).alias("i")).where("text <> ''")
    every = max(1, round((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / SAMPLE_CHUNK / SAMPLE_CHUNKS))
    taken = pieces.where(F.pmod(F.xxhash64("place", "i"), F.lit(every)) == 0)
    rows = taken.select("place", "i", F.substring("text", F.col("i") * SAMPLE_CHUNK + 1, F.lit(SAMPLE_CHUNK)).alias("piece")).collect()
    pieces = [r.piece.encode() for r in sorted(rows)]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstd.ZstdError:  # too little text to train on
        return b" ".join(pieces)[-DICTIONARY_BYTES:]


def _windows_by_saving(texts: Iterable[bytes], ordinary: bytes, toxic: bytes) -> np.ndarray:
    """For each text how many windows save 0, 1, ... up to ``MOST_SAVED`` bytes."""
    texts = list(texts)
    owner, saved = saved_bytes(texts, _compressor(ordinary), _compressor(toxic))
    width = MOST_SAVED + 1
    return np.bincount(owner * width + saved, minlength=len(texts) * width).reshape(-1, width)


def _calibrate(model: ToxicityModel, windows: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """The threshold on saved bytes, and the curve on top of it, that make the labels likeliest."""
    best = None
    for least in range(1, MOST_SAVED + 1):
        total, marked = windows.sum(axis=1), windows[:, least:].sum(axis=1)
        ordinary, toxic = ((marked[labels == y].sum() + 0.5) / (total[labels == y].sum() + 1) for y in (0, 1))
        evidence = (math.log((1 - toxic) / (1 - ordinary)), math.log(toxic / ordinary))
        offset, slope = _logistic(_weigh(total, marked, evidence), labels)
        fitted = ToxicityModel(model.ordinary, model.toxic, least, evidence, offset, slope)
        score = fitted.score(total, marked)
        likelihood = np.log(np.where(labels == 1, score, 1 - score)).sum()
        if best is None or likelihood > best[0]:
            best = likelihood, fitted
    return best[1]


def fit_labelled(docs: DataFrame, labels: DataFrame, max_texts: int = 12000, least_texts: int = 5,
                 least_ratio: float = 4.0) -> ToxicityModel:
    """Fit on the texts of ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` marks.

    The sample is bounded: the ``max_texts`` labelled documents with the smallest hash of their id, each with its whole
    text, near copies once. Only counts and some pieces of it leave the tasks. Repeated labels of one document count once, the higher one
    wins; null labels and ids are left out. Without labels of both kinds every text scores the share of toxic ones.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    sample = _without_copies(cut_lineage(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
        .select(F.xxhash64("doc_id").alias("place"), "toxic", "text")
        .withColumn("half", F.pmod("place", F.lit(2)).cast("int"))))
    sizes = {(r.half, r.toxic): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    count = [sum(n for (_, toxic), n in sizes.items() if toxic == y) for y in (0, 1)]
    ordinary = _ordinary_dictionary(sample.where("toxic = 0"))
    stems = _marking_stems(sample, sizes, least_texts, least_ratio) if all(count) else []
    model = ToxicityModel(ordinary, ordinary + b"".join(stems))
    if not stems:
        rate = (count[1] + 0.5) / (sum(count) + 1)
        return ToxicityModel(ordinary, ordinary, offset=math.log(rate / (1 - rate)))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                windows = _windows_by_saving(encoded(batch["text"][a:b]), model.ordinary, model.toxic)
                yield pa.RecordBatch.from_arrays([batch["toxic"][a:b], pa.array(list(windows))], names=["toxic", "windows"])

    told = sample.mapInArrow(tell, "toxic int, windows array<long>").toArrow()  # a dozen numbers for each text
    return _calibrate(model, np.array(told["windows"].to_pylist()), told["toxic"].to_numpy())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a whole text between 0 and 1, higher when it is likelier toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [_windows_by_saving(encoded(texts[a:b]), model.ordinary, model.toxic) for a, b in text_slices(texts)]
        windows = np.concatenate([np.zeros((0, MOST_SAVED + 1), int), *found])
        return pa.array(model.score(windows.sum(axis=1), windows[:, model.least_saved:].sum(axis=1)))

    return score(F.coalesce(text, F.lit("")))
