"""Repairing the structure of conversations: which turns to keep, rename, delete or insert.

Spark orders the turns and finds their faults.  The turns' codes, without texts, then stream through one
cheapest-path search for each conversation (see :mod:`cohortkit.llm.turn_trellis`), which passes edits
on as soon as they are final.  What comes last can decide how a conversation starts, so a conversation
is read by one task; it holds about 100 bytes for each turn whose edit is still open, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.llm.batches import SLICE_ROWS, share_package
from cohortkit.llm.turn_trellis import Costs, Repair
from cohortkit.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL = ("su", "ua", "au")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place``: places rise through each conversation, by turn (NULL first),
    role and text.  NULL roles and texts count as empty."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return stored(rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
                  .withColumn("place", F.monotonically_increasing_id()), "turns")


def with_faults(ordered: DataFrame) -> DataFrame:
    """Each turn's first fault: ``blank``, ``duplicate`` (role and text came before in the conversation),
    ``truncated`` (the text doesn't end a sentence) or NULL.  Texts are left out."""
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    codes = ordered.select("conv_id", "place", "role", F.sha2("text", 256).alias("digest"), (end == "").alias("blank"),
                           (~F.substring(end, -1, 1).isin(*SENTENCE_ENDS)).alias("truncated"))
    same = ["conv_id", "role", "digest"]
    repeated = (codes.where("not blank").groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select(F.struct(*same).alias("same"), "first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("truncated"), "truncated"))
    return codes.join(repeated, F.struct(*same) == F.col("same"), "left").select("conv_id", "place", "role", fault.alias("fault"))


def repair(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The cheapest edits that make each conversation empty or an optional system turn followed by
    pairs of a user's and an assistant's turn.

    Returns one row per turn and inserted turn, numbered by ``step`` in each conversation: ``conv_id``,
    ``step``, ``edit`` (K keep, R rerole, D delete, I insert), ``cost``, ``fault``, ``turn``, ``old_role``, ``role``
    (after the repair; NULL if deleted) and ``text``.  Blank and repeated turns are always deleted.

    Inserted turns have empty texts, and NULL ``turn`` and ``old_role``.  Turns with equal numbers are
    ordered by role and text.  Turns without ``conv_id`` form one conversation.  Roles count by their
    first letter.  Other columns are not read."""
    share_package(turns)
    ordered = ordered_turns(turns)
    codes = with_faults(ordered)
    schema = StructType.fromDDL("conv_id long, step long, place long, fault string, edit string, cost long, new_role string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, out, open_repair, conversation, step = to_arrow_schema(schema), [], None, None, 0

        def put(edits) -> None:
            nonlocal step
            for e in edits:
                out.append((conversation, step, *(e.turn or (None, None)), e.kind, e.cost, e.role))
                step += 1

        def made() -> Iterator[pa.RecordBatch]:
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
                out.clear()

        for batch in batches:
            for conv_id, place, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if open_repair is None or conv_id != conversation:
                    if open_repair:
                        put(open_repair.finish())
                    open_repair, conversation, step = Repair(costs), conv_id, 0
                put(open_repair.add((place, fault), role, fault))
            yield from made()
        if open_repair:
            put(open_repair.finish())
        yield from made()

    edits = (codes.repartition("conv_id").sortWithinPartitions("conv_id", "place")
             .select("conv_id", "place", F.substring("role", 1, 1), "fault").mapInArrow(run, schema))
    role = F.when(F.col("edit") != "D", F.coalesce("new_role", "role"))
    return (edits.join(ordered.select("place", "turn", "role", "text"), "place", "left")
            .select("conv_id", "step", "edit", "cost", "fault", "turn", F.col("role").alias("old_role"), role.alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def report(repaired: DataFrame) -> DataFrame:
    """What :func:`repair` found and did, one row per conversation.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    (neighbours, before the repair, whose roles may not follow each other), ``cost``, ``audit`` (the edits in
    order) and ``repaired_sha256`` of the repaired turns, each as ``role:text`` on a line."""
    share_package(repaired)
    schema = StructType.fromDDL("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                "audit string, repaired_sha256 string")

    class Conversation:
        def __init__(self, conv_id: int | None):
            self.conv_id, self.turns, self.first, self.last, self.before = conv_id, 0, None, None, None
            self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            self.illegal = self.cost = 0
            self.audit, self.digest, self.empty = [], hashlib.sha256(), True

        def add(self, edit, cost, fault, turn, old_role, role, text) -> None:
            self.cost += cost
            self.audit.append(edit)
            if edit != "I":
                if fault:
                    self.faults[fault] += 1
                if self.before is not None:
                    self.illegal += self.before + old_role[:1] not in LEGAL
                self.before = old_role[:1]
                if turn is not None and turn != self.last:
                    self.turns, self.last = self.turns + 1, turn
                    self.first = turn if self.first is None else self.first
            if role is not None:
                self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
                self.empty = False

        def row(self) -> tuple:
            gaps = self.last - self.first + 1 - self.turns if self.turns else 0
            return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, current, done = to_arrow_schema(schema), None, []
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                for conv_id, *edit in zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns)):
                    if current is None or conv_id != current.conv_id:
                        done += [current.row()] if current else []
                        current = Conversation(conv_id)
                    current.add(*edit)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
                done = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(current.row(), arrow)], schema=arrow)

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step")
            .select("conv_id", "edit", "cost", "fault", "turn", "old_role", "role", "text").mapInArrow(run, schema))
