"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns by turns, ending with the assistant.  Every turn is kept, given another
role or deleted, and empty turns may be inserted; the cheapest such edits are
found by dynamic programming over the costs that lie ahead of a turn in each of
four states.

Turns are sorted over all partitions, so a long conversation is cut into
chunks, one a partition.  Each chunk first works back from a guessed cost
vector at its end.  Chunks whose neighbour then turns out to start otherwise
are worked again, until all vectors are right but for a constant, which changes
no decision.  This is the rank convergence of Maleki et al., "Parallelizing
Dynamic Programming through Rank Convergence" (PPoPP 2014).
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekeep.llm.staging import whole_groups
from tunekeep.operators.staging import staged
from tunekeep.session import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States: no turn yet, after a system turn, after a user turn, after an assistant turn.
# A turn that is inserted or given a role takes the only role that can follow.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# Costs ahead at the end of a conversation: what has yet to be inserted.
END = (0, 2 * INSERT, INSERT, 0)
GUESS = (0, 0, 0, 0)
# Stands for the id of rows without one while they are sorted and grouped.
NO_ID = -2**63


def options(ahead: tuple, kind: str) -> list[tuple[str, list]]:
    """The edits of a turn but for insertion: their letters, and for each state the cost and next state.

    ``ahead`` are the costs after the turn.  ``kind`` is its role's initial, in
    upper case if it is truncated, or ``-`` if it must go.
    """
    out = [("D", [(DELETE + ahead[q], q) for q in range(4)])]
    if kind != "-":
        extra = TRUNCATED if kind.isupper() else 0
        kept = KEPT.get(kind.lower(), {})
        out.append(("K", [(extra + ahead[kept[q]], kept[q]) if q in kept else None for q in range(4)]))
        out.append(("R", [(extra + REROLE + ahead[NEXT[q]], NEXT[q]) for q in range(4)]))
    return out


def costs_before(ahead: tuple, kind: str) -> tuple:
    """Costs before a turn, from those after it; turns may be inserted first."""
    least = [min(way[q][0] for _, way in options(ahead, kind) if way[q]) for q in range(4)]
    once = [min(least[q], INSERT + least[NEXT[q]]) for q in range(4)]
    return tuple(min(least[q], INSERT + once[NEXT[q]]) for q in range(4))


def from_zero(costs: tuple) -> tuple:
    return tuple(c - min(costs) for c in costs)


class Tracer:
    """Cheapest edits of a run of turns; remembers each decision, of which there are few."""

    def __init__(self):
        self.before: dict = {}
        self.chosen: dict = {}

    def back(self, kinds: str, ahead: tuple) -> list[tuple]:
        """Costs before every turn and after the last, each but for a constant."""
        out = [from_zero(ahead)]
        for kind in reversed(kinds):
            step = out[-1], kind
            if step not in self.before:
                self.before[step] = from_zero(costs_before(*step))
            out.append(self.before[step])
        return out[::-1]

    def choice(self, ahead: tuple, kind: str, state: int) -> tuple[str, int]:
        """The cheapest edit that comes first in the alphabet, and the state after it."""
        step = ahead, kind, state
        if step not in self.chosen:
            costs = costs_before(ahead, kind)
            ways = [(way[state][0], letter, way[state][1]) for letter, way in options(ahead, kind) if way[state]]
            ways.append((INSERT + costs[NEXT[state]], "I", NEXT[state]))
            self.chosen[step] = min(ways)[1:]
        return self.chosen[step]

    def edits(self, kinds: str, ahead: tuple, state: int, last: bool) -> tuple[list[tuple[str, int, int]], int]:
        """Edits as letter, turn and state after it; and the state in the end.  ``last``: the conversation ends here."""
        costs, out = self.back(kinds, ahead), []
        for at, kind in enumerate(kinds):
            letter = "I"
            while letter == "I":
                letter, state = self.choice(costs[at + 1], kind, state)
                out.append((letter, at, state))
        while last and state in (1, 2):
            state = NEXT[state]
            out.append(("I", -1, state))
        return out, state


def sorted_turns(turns: DataFrame) -> DataFrame:
    """All turns in order over the partitions (``chunk``), with the first ``fault`` of each.

    The sorted rows are checkpointed, so that a task which runs again finds the
    same chunks.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    turn = F.col("turn").cast("long")
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), turn.alias("turn"),
                        F.coalesce(turn, F.lit(NO_ID)).alias("at"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("said", F.unhex(F.sha2(F.concat_ws("\n", "role", "text"), 256)))
    repeated = staged(rows.groupBy("conv_id", "said").agg(F.min("at").alias("first"), F.count("*").alias("n"))
                      .filter("n > 1").drop("n"), "repeated-turns")
    shown = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(shown == "", "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated"))
    order = ["conv_id", "at", "role", "text"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.join(repeated, ["conv_id", "said"], "left").select(*order, "turn", fault.alias("fault"))
            .repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .withColumn("chunk", F.spark_partition_id().cast("long"))).checkpoint()


def with_copies(table: pa.Table) -> tuple[pa.Table, list[str]]:
    """``table`` with rows equal to the one before marked as duplicates, and the kind of each row."""
    if len(table) > 1:
        same = None
        for name in ("conv_id", "at", "role", "text"):
            column = table.column(name)
            equal = pc.equal(column.slice(1).combine_chunks(), column.slice(0, len(column) - 1).combine_chunks())
            same = equal if same is None else pc.and_(same, equal)
        same = pa.concat_arrays([pa.array([False]), same])
        fault = table.column("fault").combine_chunks()
        copy = pc.and_(same, pc.fill_null(pc.not_equal(fault, "blank"), True))
        table = table.set_column(table.column_names.index("fault"), "fault", pc.if_else(copy, "duplicate", fault))
    kinds = []
    for role, fault in zip(table.column("role").to_pylist(), table.column("fault").to_pylist()):
        initial = role[:1] if role[:1] in KEPT else "x"
        kinds.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    return table, kinds


def conversations_of(table: pa.Table):
    """Bounds of the runs of equal ``conv_id`` in a sorted table."""
    ids = table.column("conv_id").to_pylist()
    start = 0
    for at in range(1, len(ids) + 1):
        if at == len(ids) or ids[at] != ids[start]:
            yield ids[start], start, at
            start = at


def cut_conversations(rows: DataFrame) -> dict[int, list[int]]:
    """The chunks of each conversation that lies in several; there are fewer of these than partitions."""
    chunks: dict[int, list[int]] = {}
    for row in rows.groupBy("chunk").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high")).orderBy("chunk").collect():
        for conversation in {row.low, row.high}:
            chunks.setdefault(conversation, []).append(row.chunk)
    return {conversation: own for conversation, own in chunks.items() if len(own) > 1}


def meeting_points(rows: DataFrame, cut: dict[int, list[int]]) -> dict[tuple[int, int], tuple[tuple, int]]:
    """For each chunk of the ``cut`` conversations: the costs ahead at its end and the state at its start."""
    if not cut:
        return {}

    def kinds(batches):
        for table in whole_groups(batches, "conv_id"):
            chunk = table.column("chunk")[0].as_py()
            _, own = with_copies(table)
            for conversation, low, high in conversations_of(table):
                yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "chunk": chunk, "kinds": "".join(own[low:high])}])

    chunks = staged(rows.filter(F.col("conv_id").isin(list(cut))).mapInArrow(kinds, "conv_id long, chunk long, kinds string"), "chunks")
    ahead = {(c, own[-1]): END for c, own in cut.items()} | {(c, chunk): GUESS for c, own in cut.items() for chunk in own[:-1]}
    starts, exits, stale = {}, {}, set(ahead)
    while stale:
        ends = {key: ahead[key] for key in stale}

        def work(batches, ends=ends):
            tracer = Tracer()
            for batch in batches:
                for row in batch.to_pylist():
                    key = row["conv_id"], row["chunk"]
                    if key in ends:
                        yield pa.RecordBatch.from_pylist([{
                            "conv_id": key[0], "chunk": key[1], "start": tracer.back(row["kinds"], ends[key])[0],
                            "exits": [tracer.edits(row["kinds"], ends[key], state, False)[1] for state in range(4)]}])

        for row in chunks.mapInArrow(work, "conv_id long, chunk long, start array<long>, exits array<long>").collect():
            starts[row.conv_id, row.chunk], exits[row.conv_id, row.chunk] = tuple(row.start), row.exits
        stale = set()
        for c, own in cut.items():
            for chunk, following in zip(own, own[1:]):
                if ahead[c, chunk] != starts[c, following]:
                    ahead[c, chunk] = starts[c, following]
                    stale.add((c, chunk))
    points = {}
    for c, own in cut.items():
        state = 0
        for chunk in own:
            points[c, chunk] = ahead[c, chunk], state
            state = exits[c, chunk][state]
    return points


REPAIRED = ("conv_id long, chunk long, place long, turn long, given_role string, fault string, "
            "edit string, role string, text string")


def apply_edits(rows: DataFrame, points: dict, last: dict[int, int]) -> DataFrame:
    """Every turn with its ``edit`` and new ``role``, and the inserted turns, in order within each partition."""
    def edited(batches):
        tracer = Tracer()
        for table in whole_groups(batches, "conv_id"):
            chunk = table.column("chunk")[0].as_py()
            table, kinds = with_copies(table)
            ids, places, sources, letters, roles = [], [], [], [], []
            for conversation, low, high in conversations_of(table):
                ahead, state = points.get((conversation, chunk), (END, 0))
                edits, _ = tracer.edits(kinds[low:high], ahead, state, last.get(conversation, chunk) == chunk)
                for place, (letter, at, after) in enumerate(edits):
                    ids.append(conversation)
                    places.append(place)
                    letters.append(letter)
                    sources.append(None if letter == "I" else low + at)
                    roles.append(ROLES[after] if letter in "IR" else None)
            taken = table.select(["turn", "role", "fault", "text"]).take(pa.array(sources, pa.int64()))
            given = taken.column("role")
            yield from pa.table({
                "conv_id": pa.array(ids, pa.int64()), "chunk": pa.array([chunk] * len(ids), pa.int64()),
                "place": pa.array(places, pa.int64()), "turn": taken.column("turn"), "given_role": given,
                "fault": taken.column("fault"), "edit": pa.array(letters, pa.string()),
                "role": pc.coalesce(pa.chunked_array([pa.array(roles, pa.string())]), given),
                "text": pc.fill_null(taken.column("text"), "")}).to_batches(max_chunksize=10_000)

    return rows.mapInArrow(edited, REPAIRED)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edited turns of whole conversations, and of those cut into chunks.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn`` (nulls first), ties by role and text.
    Null roles and texts count as empty; rows without ``conv_id`` are one
    conversation.  A turn's ``fault`` is the first that holds: ``blank``,
    ``duplicate`` (role and text were seen before) or ``truncated`` (it ends
    without one of ``.!?``).  ``edit`` is K (kept), R (new role), D (deleted) or
    I (inserted); ``role`` and ``text`` are those after it.  Among equally cheap
    edits, the sequence that comes first in the alphabet is taken.  Rows of a
    conversation are in order of ``chunk`` and ``place``.
    """
    rows = sorted_turns(turns)
    cut = cut_conversations(rows)
    points = meeting_points(rows, cut)
    last = {conversation: own[-1] for conversation, own in cut.items()}
    is_cut = F.col("conv_id").isin(list(cut)) if cut else F.lit(False)
    return apply_edits(rows.filter(~is_cut), points, last), apply_edits(rows.filter(is_cut), points, last)


class Report:
    """What is known of one conversation while its edited turns pass by."""

    def __init__(self, conversation: int):
        self.id = conversation
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first_turn = self.last_turn = self.last_role = None
        self.audit: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, turn: int | None, given: str | None, fault: str | None, edit: str, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if fault == "truncated" and edit != "D":
                self.cost += TRUNCATED
            if self.last_role is not None and self.last_role[:1] + given[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_role = given
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
                self.turns += 1
        if edit != "D":
            self.digest.update((("\n" if self.begun else "") + f"{role}:{text}").encode())
            self.begun = True

    def row(self) -> dict:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"conv_id": None if self.id == NO_ID else self.id, "gaps": gaps, **self.faults, "illegal": self.illegal,
                "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def reports(edited: DataFrame) -> DataFrame:
    """One row per conversation, from edited turns that lie in order in one partition each."""
    def told(batches):
        report = None
        for batch in batches:
            done = []
            names = ("conv_id", "turn", "given_role", "fault", "edit", "role", "text")
            for conversation, *row in zip(*(batch.column(name).to_pylist() for name in names)):
                if report is None or report.id != conversation:
                    if report:
                        done.append(report.row())
                    report = Report(conversation)
                report.add(*row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if report:
            yield pa.RecordBatch.from_pylist([report.row()], schema=arrow)

    arrow = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                       for name, kind in (field.split() for field in REPORT.split(", "))])
    return edited.mapInArrow(told, REPORT)


def repair_reports(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits (``audit``), their cost and a digest of the result for each conversation.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring roles that
    may not follow each other, both before the repair.  A conversation that was
    cut into chunks is gathered for its digest only, and read as a stream.
    """
    whole, cut = repair_conversations(turns)
    gathered = cut.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "place")
    return reports(whole).unionByName(reports(gathered))
