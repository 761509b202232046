"""Text counts and robust outliers on made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from lodestone.llm.quality import COUNTS, count_text, judge_quality, spread_correction

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    words, seen, dup, lines = WORD.findall(text), set(), 0, 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += 1
            dup += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(8)}
    return [len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), lines, dup, len(covered)]


def test_counts_equal_direct_ones():
    rng = random.Random(3)
    pieces = ["a", "bé", "#x", "|", "Straße", " ", "\n", "\t", "\n\n", "\x1c", "日本"]
    texts = ["", "\n", " ", "one", "a b c d e f g h a b c d e f g h", *("".join(
        rng.choice(pieces) + rng.choice([" ", " ", "\n"]) for _ in range(rng.randrange(200))) for _ in range(60))]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(20)] + ["x y z\n" * 9]
    assert count_text([t.encode() for t in texts]).tolist() == [direct(t) for t in texts]


def test_normal_spread_is_recovered():
    points = np.random.default_rng(1).normal(size=(200_000, 4))
    near = (points ** 2).sum(axis=1)
    inner = points[near <= np.quantile(near, 0.75)]
    assert abs(spread_correction(0.75, 4) * inner.var() - 1) < 0.02


def test_outliers_of_each_language_are_rejected(spark):
    """Made-up prose in two 'languages' with words of unlike length; a text of one is an outlier in the other."""
    rng = random.Random(5)

    def prose(letters, n=120):
        return " ".join("".join(rng.choices("abcdefgh", k=max(1, int(rng.gauss(letters, 1))))) for _ in range(n))

    rows = [(i, prose(4), "x", "s", 0) for i in range(60)] + [(100 + i, prose(9), None, "s", 0) for i in range(60)]
    junk = [(200, prose(9), "x", "s", 0), (201, prose(4), None, "s", 0), (202, prose(4).replace(" ", "## "), "x", "s", 0)]
    failed = [(300, None, "x", None, 0), (301, "", None, None, 0), (302, "a b c", "x", "s", 0), (303, prose(4, 20) * 3, "x", "s", 0)]
    table = spark.createDataFrame([*rows, rows[0], *junk, *failed], "doc_id long, text string, lang string, source string, n_words int")
    got = judge_quality(table).collect()
    assert len(got) == len(rows) + 1 + len(junk) + len(failed)
    assert {r.doc_id for r in got if r.base_failed} == {300, 301, 302, 303}
    assert {r.doc_id for r in got if not r.kept} == {200, 201, 202, 300, 301, 302, 303}
    assert got[0].__fields__[1:7] == list(COUNTS)
    assert not judge_quality(table.where("false")).count()
