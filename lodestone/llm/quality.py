"""Quality rules for documents: text statistics, fixed limits and robust multivariate outliers.

Each document becomes a vector of statistics that say nothing of its length. For every language and source the
minimum covariance determinant is estimated: the centre and spread of that three quarters of the documents which lie
closest together, so that junk cannot widen the limits it is judged by. Documents far from the centre are outliers.
All documents take part in every step: a step adds up the moments of the documents by rings of distance, and only
these sums, a few hundred rows for each language and source, are looked at as a whole.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.llm.batches import encoded, text_slices
from lodestone.session import cut_lineage

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

IS_BLANK, IS_SYMBOL = np.zeros(256, bool), np.zeros(256, bool)
IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
IS_SYMBOL[list(SYMBOLS)] = True

#: The judged statistics, and for each the least spread: smaller differences never make a document an outlier.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "ln(1 + 10 * n_symbols / n_words)": 0.1,
    "n_dup_lines / n_lines": 0.1,
    "n_repeat_words / n_words": 0.1,
}
RINGS_PER_STEP = 32


def _codes(values: pa.Array) -> np.ndarray:
    """A number for each value, equal for equal values."""
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _slices(solid: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte strings of the given lengths that follow each other in ``solid``."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(solid))])


def count_text(texts: list[bytes]) -> np.ndarray:
    """The ``COUNTS`` of each text, a row per text; all texts are worked on as one array."""
    docs = len(texts)
    chars = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])

    def per_doc(owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owner, weights, minlength=docs).astype(np.int64)

    solid = ~IS_BLANK[chars]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    first, lengths = edges[::2], edges[1::2] - edges[::2]
    owner = np.searchsorted(starts, first, "right") - 1
    points = np.append(0, np.cumsum((chars & 0xC0) != 0x80))
    word_chars = per_doc(owner, points[first + lengths] - points[first])
    symbols = per_doc(np.searchsorted(starts, np.flatnonzero(IS_SYMBOL[chars]), "right") - 1)

    ends = np.flatnonzero(chars == 10)
    line_starts = np.append(0, ends[:-1] + 1)
    filled = np.append(0, np.cumsum(solid))
    lines = _codes(_slices(chars[chars != 10], ends - line_starts))
    worded = filled[ends] > filled[line_starts]
    line_owner = np.searchsorted(starts, line_starts, "right")[worded] - 1
    distinct = np.unique(line_owner * (len(lines) + 1) + lines[worded]) // (len(lines) + 1)
    n_lines = per_doc(line_owner)

    repeated = np.zeros(len(first) + 1, np.int64)
    if len(first) >= WINDOW_WORDS:
        runs, step = _codes(_slices(chars[solid], lengths)), 1
        while step < WINDOW_WORDS:  # runs of 2, 4, then 8 words, each numbered from two halves
            runs = _codes(pa.array(runs[:-step] * (len(first) + 1) + runs[step:]))
            step *= 2
        whole = np.flatnonzero(owner[:len(runs)] == owner[WINDOW_WORDS - 1:])
        runs = _codes(pa.array(owner[whole] * (len(first) + 1) + runs[whole]))
        found = whole[np.bincount(runs)[runs] > 1] if len(runs) else whole
        repeated[found] += 1
        np.subtract.at(repeated, found + WINDOW_WORDS, 1)
    return np.stack([per_doc(owner), word_chars, symbols, n_lines, n_lines - per_doc(distinct),
                     per_doc(owner[np.cumsum(repeated[:-1]) > 0])], axis=1)


def text_counts(text: Column) -> Column:
    """A struct of the ``COUNTS`` of a whole text; null counts as empty.

    ``n_words`` words between white space, ``word_chars`` code points in them, ``n_symbols`` marks such as ``#`` or
    ``|``, ``n_lines`` lines that hold a word, ``n_dup_lines`` of them equal to an earlier one, ``n_repeat_words``
    words inside runs of eight words that the text holds twice or more.
    """
    kind = pa.struct([(name, pa.int64()) for name in COUNTS])

    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ">")
    def count(texts: pa.Array) -> pa.Array:
        found = [count_text(encoded(texts[a:b])) for a, b in text_slices(texts)]
        table = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *found])
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], fields=list(kind))

    return count(F.coalesce(text, F.lit("")))


def _chi_square(x: float, freedom: int) -> float:
    """Share of a chi-square distribution up to ``x``, by the series of the incomplete gamma function."""
    a, z = freedom / 2, x / 2
    term = total = math.exp(a * math.log(z) - z - math.lgamma(a + 1)) if z > 0 else 0.0
    n = a
    while term > 1e-16 * total:
        n += 1
        term *= z / n
        total += term
    return total


def spread_correction(share: float, size: int) -> float:
    """How much wider a normal cloud in ``size`` dimensions is than the innermost ``share`` of its points."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi_square(mid, size) < share else (low, mid)
    return share / _chi_square(low, size + 2)


def _inverse(spread: Column) -> Column:
    """Inverse of a flattened covariance matrix, then the logarithm of its determinant."""

    @F.arrow_udf("array<double>")
    def invert(spreads: pa.Array) -> pa.Array:
        out = []
        for flat in spreads.to_pylist():
            matrix = np.array(flat).reshape(math.isqrt(len(flat)), -1)
            out.append([*np.linalg.inv(matrix).ravel(), np.linalg.slogdet(matrix)[1]])
        return pa.array(out, pa.list_(pa.float64()))

    return invert(spread)


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of the vector ``x`` from ``centre``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return F.greatest(F.lit(0.0), reduce(add, (off[i] * off[j] * F.col("inverse")[i * size + j]
                                               for i in range(size) for j in range(size))))


def robust_estimates(vectors: DataFrame, groups: list[str], least_spread: list[float], share: float = 0.75,
                     most_steps: int = 30) -> DataFrame:
    """Centre and inverse covariance of the densest ``share`` of each group's vectors.

    ``vectors`` holds the columns ``groups`` and ``x``, an array of doubles. Two starts are followed, one from the
    medians and quartile ranges and one from all vectors alike. Each step keeps the vectors nearest by the present
    estimate and estimates anew, until no estimate moves; of both ends the smaller determinant counts. The squares
    of ``least_spread`` are added to the variances, so that a statistic which hardly varies has no zero spread.
    Returns ``groups``, ``centre`` and ``inverse``; null is a group of its own.
    """
    size = len(least_spread)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    wider = spread_correction(share, size)
    floor = [s * s for s in least_spread]

    def same(left: str, right: str, names: list[str]) -> Column:
        return reduce(lambda a, b: a & b, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in names))

    quartiles = vectors.groupBy(*groups).agg(*[
        F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(size)])
    spread = F.array(*[F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + floor[i] if i == j else F.lit(0.0)
                       for i in range(size) for j in range(size)])
    nothing = F.array(*[F.lit(0.0)] * (size * size + 1))  # puts all vectors at one distance
    now = cut_lineage(quartiles.select(
        *groups, F.array(*[F.col(f"q{i}")[1] for i in range(size)]).alias("centre"),
        F.posexplode(F.array(_inverse(spread), nothing)).alias("start", "inverse")))

    for _ in range(most_steps):
        off = [(F.col("x")[i] - F.col("centre")[i]) for i in range(size)]
        rings = (vectors.alias("v").join(now.alias("n"), same("v", "n", groups))
                 .groupBy(*[F.col(f"n.{c}") for c in groups], "start", "centre", "inverse",
                          F.floor(F.log1p(_distance(size)) * RINGS_PER_STEP).alias("ring"))
                 .agg(F.count("*").alias("n"), *[F.sum(off[i]).alias(f"s{i}") for i in range(size)],
                      *[F.sum(off[i] * off[j]).alias(f"p{i}_{j}") for i, j in pairs]))
        whole = Window.partitionBy(*groups, "start")
        inner = whole.orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
        left = F.ceil(share * F.sum("n").over(whole)) - F.coalesce(F.sum("n").over(inner), F.lit(0))
        taken = rings.withColumn("part", F.least(F.lit(1.0), F.greatest(F.lit(0.0), left / F.col("n"))))
        sums = taken.groupBy(*groups, "start", "centre", "inverse").agg(
            F.sum(F.col("part") * F.col("n")).alias("n"),
            *[F.sum(F.col("part") * F.col(c)).alias(c) for c in [f"s{i}" for i in range(size)] + [f"p{i}_{j}" for i, j in pairs]])
        mean = [F.col(f"s{i}") / F.col("n") for i in range(size)]
        spread = F.array(*[
            (F.col(f"p{min(i, j)}_{max(i, j)}") / F.col("n") - mean[i] * mean[j]) * wider + (floor[i] if i == j else 0.0)
            for i in range(size) for j in range(size)])
        moved = reduce(F.greatest, [F.abs(m) / s for m, s in zip(mean, least_spread)])
        now = cut_lineage(sums.select(
            *groups, "start", F.array(*[F.col("centre")[i] + mean[i] for i in range(size)]).alias("centre"),
            _inverse(spread).alias("inverse"), moved.alias("moved"), F.col("inverse")[size * size].alias("before")))
        still = F.expr(f"moved > 0.001 OR abs(inverse[{size * size}] - before) > 0.001")
        if now.where(still).isEmpty():
            break
    best = now.groupBy(*groups).agg(F.min_by(F.struct("centre", "inverse"), F.struct(F.col("inverse")[size * size], "start")).alias("b"))
    return best.select(*groups, "b.centre", "b.inverse")


def judge_quality(docs: DataFrame, least_words: int = 20, most_repeated: int = 30, most_distance: float = 5.0) -> DataFrame:
    """The text counts of every document and whether it is kept.

    ``docs`` holds ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. A document fails the
    fixed limits (``base_failed``) with fewer than ``least_words`` words or more than ``most_repeated`` percent of
    them in repeated runs. Of the others, those farther than ``most_distance`` from the robust centre of their
    language and source are not ``kept``. Null languages and sources are values like any other; a null text is empty.
    Returns a row per row of ``docs``: ``doc_id``, the ``COUNTS``, ``base_failed``, ``distance`` (null if it failed
    the limits) and ``kept``.
    """
    groups = ["lang", "source"]
    counted = docs.select("doc_id", *groups, text_counts(F.col("text")).alias("c")).select("doc_id", *groups, "c.*")
    failed = F.expr(f"n_words < {int(least_words)} OR 100 * n_repeat_words > {int(most_repeated)} * n_words")
    counted = counted.withColumn("base_failed", failed)
    vector = F.when(~F.col("base_failed"), F.array(*[F.expr(s) for s in STATISTICS]))
    counted = cut_lineage(counted.withColumn("x", vector))
    estimates = robust_estimates(counted.where("x IS NOT NULL").select(*groups, "x"), groups, list(STATISTICS.values()))
    known = estimates.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "centre", "inverse")
    judged = counted.join(known, F.expr("lang <=> of_lang AND source <=> of_source"), "left")
    distance = F.when(~F.col("base_failed"), F.sqrt(_distance(len(STATISTICS))))
    return judged.select("doc_id", *COUNTS, "base_failed", distance.alias("distance")).withColumn(
        "kept", F.coalesce(F.col("distance") <= most_distance, F.lit(False)))
