"""Repair of conversations: find faulty turns and make the roles follow the pattern of a chat, at the least cost.

A repaired conversation reads: perhaps one system turn, then user and assistant in turn, ending with an assistant;
or it is empty. Turns may be kept, given another role, deleted, and inserted without text.

Each turn becomes one letter that tells its role and fault, so a conversation becomes a short word, its signature.
The cheapest way to go on from some turn depends only on the letters still to come and on the place in the pattern.
Signatures are therefore read from the end: those that end alike share the nodes of their common ending in an acyclic
automaton, and each node is solved once for every place in the pattern, whatever the number of conversations that
pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.numbering import join_in_order, number_rows, turn_order
from lodestone.session import cut_lineage

DELETE, INSERT, KEEP, REROLE, STOP = "D", "I", "K", "R", "."
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
MUST_GO = "-"
BLANKS = " \t\n\x0b\f\r"

#: Places in the pattern: nothing yet, after the system turn, after a user, after an assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
WANTED = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}


class Repair(NamedTuple):
    """``audits`` holds a row per conversation, ``turns`` the repaired turns."""

    audits: DataFrame
    turns: DataFrame


@lru_cache(maxsize=100_000)
def _solve(letter: str, later: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Cost to go and first edit for each place, before a turn ``letter`` whose successor costs ``later``.

    An empty ``letter`` stands for the end. Of edits that cost the same the first in the alphabet is taken.
    """
    best = []
    for place in range(4):
        if not letter:
            best.append((0, STOP) if place in (START, AFTER_ASSISTANT) else (1 << 60, STOP))
            continue
        options = [(COST[DELETE] + later[place], DELETE)]
        if letter != MUST_GO:
            extra = TRUNCATED_COST if letter.isupper() else 0
            options.append((extra + COST[REROLE] + later[NEXT[place, WANTED[place]]], REROLE))
            if (place, letter.lower()) in NEXT:
                options.append((extra + COST[KEEP] + later[NEXT[place, letter.lower()]], KEEP))
        best.append(min(options))
    for _ in range(3):  # insertions lead to another place before the same turn
        for place in range(4):
            best[place] = min(best[place], (COST[INSERT] + best[NEXT[place, WANTED[place]]][0], INSERT))
    return tuple(c for c, _ in best), "".join(e for _, e in best)


def _follow(signature: str, edits: list[str]) -> tuple[str, list[dict]]:
    """The edits of a signature in order, and the turns they leave: number, if any, new role, if any."""
    place, at, audit, turns = START, 0, [], []
    while (edit := edits[len(signature) - at][place]) != STOP:
        audit.append(edit)
        if edit != DELETE:
            role = signature[at].lower() if edit == KEEP else WANTED[place]
            turns.append({"turn": None if edit == INSERT else at, "role": None if edit == KEEP else ROLES[role]})
            place = NEXT[place, role]
        at += edit != INSERT
    return "".join(audit), turns


def solve_signatures(signatures: Iterator[str]) -> Iterator[tuple[str, int, str, list[dict]]]:
    """Cost, audit and turns of each signature, where they come sorted by their reversed letters.

    The path from the end to the present turn is kept; a signature goes on from the node where it leaves the last
    one, so no shared ending is solved twice.
    """
    last, costs, edits = "", [_solve("", ())[0]], [_solve("", ())[1]]
    for signature in signatures:
        backwards = signature[::-1]
        shared = len(commonprefix([last, backwards]))
        del costs[shared + 1:], edits[shared + 1:]
        for letter in backwards[shared:]:
            least = min(costs[-1])  # equal differences between places meet in the cache
            found, edit = _solve(letter, tuple(c - least for c in costs[-1]))
            costs.append(tuple(c + least for c in found))
            edits.append(edit)
        last = backwards
        yield signature, costs[-1][START], *_follow(signature, edits)


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())]))
    schema = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("plan", turns)])
    held, letters = [], 0
    for solved in solve_signatures(s for b in batches for s in b["signature"].to_pylist()):
        held.append(dict(zip(schema.names, solved)))
        letters += len(solved[0])
        if letters > 100_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, letters = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def repair(conversations: DataFrame) -> Repair:
    """Find the faults of all conversations and repair them at the least cost.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken
    by number, null first, and of one number by role and text. Null roles and texts count as empty; rows without a
    ``conv_id`` belong to no conversation and are left out. Each turn has one fault at most: ``blank`` (no text but
    white space), ``duplicate`` (role and text came earlier) or ``truncated`` (the text ends without one of ``.!?``).
    Blank and duplicate turns must go. Deleting costs 2, another role 1, an inserted turn 5, keeping a truncated turn
    5. Roles are told by their first letter.

    ``audits``: ``conv_id``, ``n_turns``, ``gaps`` (turn numbers missing between the first and the last), the counts
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (neighbours that do not follow the pattern), ``cost`` and
    ``audit``, the letters of the edits in order: Delete, Insert, Keep, Rerole. Of edits that cost the same those
    first in the alphabet are taken. ``turns``: ``conv_id``, ``position`` from 0, ``role``, ``text``.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = number_rows(rows, turn_order(), "place")

    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    narrow = placed.select("conv_id", "turn", "place", "role", F.md5("text").alias("digest"), end.alias("end"))
    again = (narrow.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("original"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    fault = F.expr("CASE WHEN end = '' THEN 'blank' WHEN place > original THEN 'duplicate' "
                   "WHEN NOT end IN ('.', '!', '?') THEN 'truncated' ELSE '' END")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    judged = narrow.join(again, ["conv_id", "role", "digest"], "left").select(
        "conv_id", "turn", "place", fault.alias("fault"), initial.alias("initial"))
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
    words = join_in_order(judged.select(
        "conv_id", "place", "initial", letter.alias("signature"), F.lit(1).alias("n_turns"),
        *[(F.col("fault") == f).cast("long").alias(f"n_{f}") for f in ("blank", "duplicate", "truncated")]),
        ["initial", "signature"])
    numbers = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    words = cut_lineage(words.join(numbers, "conv_id"))

    backwards = F.reverse("signature")
    solved = cut_lineage(
        words.select("signature").distinct().repartitionByRange(F.substring(backwards, 1, 1000))
        .sortWithinPartitions(backwards).mapInArrow(
            _solve_batches, "signature string, cost long, audit string, plan array<struct<turn: int, role: string>>"))
    repaired = words.join(solved, "signature")
    follows = F.regexp_count("initial", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    audits = repaired.select(
        "conv_id", "n_turns", "gaps", *[F.col(f"n_{f}").alias(f) for f in ("blank", "duplicate", "truncated")],
        (F.col("n_turns") - 1 - follows).cast("long").alias("illegal"), "cost", "audit")

    planned = repaired.select("conv_id", "first", F.posexplode("plan").alias("position", "new"))
    kept = planned.where("new.turn IS NOT NULL").withColumn("place", F.expr("first + new.turn")).join(
        placed.select("place", F.col("role").alias("old_role"), "text"), "place")
    inserted = planned.where("new.turn IS NULL").select("conv_id", "position", "new.role", F.lit("").alias("text"))
    turns = kept.select("conv_id", "position", F.coalesce("new.role", "old_role").alias("role"), "text").unionByName(inserted)
    return Repair(audits, turns)
