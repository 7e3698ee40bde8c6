"""Repair of conversations whose turns are missing, repeated, cut off or given
to the wrong speaker, by weighted interval parsing.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in pairs.  Its grammar has a symbol for each two places in that
pattern: the symbol (p, q) derives the turns that lead from place p to place q.
In Chomsky normal form its rules are

    (p, q) -> (p, r) (r, q)          two neighbouring spans
    (p, q) -> one turn, kept, given another role or deleted

and, closed under insertion, a turn's rule may first insert missing turns.  Every
span has a cell per symbol with its cheapest repair, and of equally cheap ones
the first in ASCII order of its audit.  The audit has a letter per edit: K keep,
R other role, D delete, I insert.

Spans are combined bottom-up by length.  Whatever the place at which a span is
cut, its parts derive the same symbols, so one cut per span is enough and spans
double in length at each level.  Since inserted turns belong to the turn after
them, no audit of a span begins another one of the same span, and the first
audit of the whole is made of the first audits of its parts.

Blocks of at most 1,024 turns are parsed apart, and a conversation's blocks are
then combined, so a conversation that holds a large share of all turns is spread
over the tasks.  Only its edits come together in one row, never its texts.

Defined cases: a null role or text counts as one space; turns without a number
come first; turns of equal number are ordered by role and text; turns without a
conv_id form one conversation; an empty table gives empty results."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.text import staged
from railyard.session import ship_package

# Places in the pattern: at the start, after the system turn, after a user turn
# and after an assistant turn.  Each leads to the next by a role's initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
# What can be inserted at each place, and what a turn's role can become.
INSERTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
BLOCK_TURNS = 1024
WHITE_SPACE = " \t\n\v\f\r"
CELL = "struct<start:int,end:int,cost:long,audit:string>"
REPAIR = "struct<cost:long,audit:string,illegal:long,edits:array<struct<edit:string,role:string,position:long>>>"

Cells = dict[tuple[int, int], tuple[int, str]]


def _better(cells: Cells, symbol: tuple[int, int], found: tuple[int, str]) -> None:
    if symbol not in cells or found < cells[symbol]:
        cells[symbol] = found


@lru_cache(maxsize=256)
def turn_cells(code: str) -> Cells:
    """The cells of one turn, given by its role's initial and its fault: b blank,
    d duplicate, t truncated, or a dash."""
    role, fault = code
    cells: Cells = {}
    for start in NEXT:
        place, cost, audit = start, 0, ""
        for _ in range(3):  # more insertions only come back to the same places
            _better(cells, (start, place), (cost + DELETE_COST, audit + "D"))
            if fault not in "bd":
                kept = cost + TRUNCATED_COST * (fault == "t")
                for initial, after in NEXT[place].items():
                    if initial == role:
                        _better(cells, (start, after), (kept, audit + "K"))
                    if initial in ROLES:
                        _better(cells, (start, after), (kept + ROLE_COST, audit + "R"))
            place, cost, audit = NEXT[place][INSERTED[place]], cost + INSERT_COST, audit + "I"
    return cells


def combine(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together."""
    cells: Cells = {}
    for (start, cut), (cost, audit) in left.items():
        for end in NEXT:
            if (cut, end) in right:
                more, rest = right[cut, end]
                _better(cells, (start, end), (cost + more, audit + rest))
    return cells


def span_cells(spans: list[Cells]) -> Cells:
    """The cells of neighbouring spans together, combined by length."""
    while len(spans) > 1:
        pairs = [combine(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return spans[0]


@lru_cache(maxsize=50_000)
def parse(codes: str) -> Cells:
    """The cells of a span of turns, each given by two letters."""
    return span_cells([turn_cells(codes[i : i + 2]) for i in range(0, len(codes), 2)])


def _finish(cells: Cells) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    found = []
    for (start, place), (cost, audit) in cells.items():
        if start == START:
            while place not in ENDS:
                place, cost, audit = NEXT[place][INSERTED[place]], cost + INSERT_COST, audit + "I"
            found.append((cost, audit))
    return min(found)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns in order: conv_id, turn, role, text and position, which ascends
    within a conversation and counts up by one within a block."""
    plain = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # The beginning of the text splits up turns that share a number or have none.
    placed = plain.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(40)))
    placed = placed.sortWithinPartitions("conv_id", "turn", "role", "text")
    return staged(placed.withColumn("position", F.monotonically_increasing_id()), "turns")


def judge_turns(ordered: DataFrame) -> DataFrame:
    """Speaker and first fault of every turn, without the texts: conv_id, turn,
    position, block, initial, and fault (b blank, d duplicate, t truncated, or a
    dash)."""
    said = F.sha2(F.concat_ws(":", F.char_length("role").cast("string"), "role", "text"), 256)
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    seen = Window.partitionBy("conv_id", "said").orderBy("position")
    fault = F.when(F.col("last") == "", "b").when(F.row_number().over(seen) > 1, "d").when(~F.col("last").isin(".", "!", "?"), "t")
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    block = F.floor(F.col("position") / BLOCK_TURNS)
    short = ordered.select("conv_id", "turn", "position", block.alias("block"), initial.alias("initial"), said.alias("said"), last.alias("last"))
    return staged(short.withColumn("fault", fault).fillna("-", "fault").drop("said", "last"), "faults")


def repair_blocks(blocks: list[dict]) -> dict:
    """The cheapest repair of a conversation from its blocks' first positions,
    codes (two letters per turn) and cells."""
    cells = [{(c["start"], c["end"]): (c["cost"], c["audit"]) for c in b["cells"]} for b in blocks]
    cost, audit = _finish(span_cells(cells))
    roles = "".join(b["codes"] for b in blocks)[::2]
    positions = chain.from_iterable(range(b["first"], b["first"] + len(b["codes"]) // 2) for b in blocks)
    turns, place, edits = zip(roles, positions), START, []
    for edit in audit:
        initial, position = (None, None) if edit == "I" else next(turns)
        if edit != "D":
            initial = initial if edit == "K" else INSERTED[place]
            place = NEXT[place][initial]
            edits.append({"edit": edit, "role": None if edit == "K" else ROLES[initial], "position": position})
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
    return {"cost": cost, "audit": audit, "illegal": illegal, "edits": edits}


def conversation_report(judged: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation: conv_id, gaps (turn
    numbers that are missing), blank, duplicate, truncated, illegal (neighbouring
    turns whose speakers can't follow each other), cost, audit, and edits, which
    hold per turn of the repaired conversation its edit, its new role (null if
    kept) and the position of the turn it comes from (null if inserted)."""
    ship_package(judged.sparkSession)

    @F.pandas_udf(f"array<{CELL}>")
    def cells(codes: pd.Series) -> pd.Series:
        return codes.map(lambda c: [dict(zip(("start", "end", "cost", "audit"), (*k, *v))) for k, v in parse(c).items()])

    @F.pandas_udf(REPAIR)
    def repair(blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([repair_blocks(b) for b in blocks], columns=["cost", "audit", "illegal", "edits"])

    turn = F.struct("position", F.concat("initial", "fault").alias("code"))
    blocks = judged.groupBy("conv_id", "block").agg(
        F.min("position").alias("first"), F.array_join(F.sort_array(F.collect_list(turn))["code"], "").alias("codes")
    )
    parsed = blocks.select("conv_id", F.struct("first", "codes", cells("codes").alias("cells")).alias("parsed"))
    repaired = parsed.groupBy("conv_id").agg(F.array_sort(F.collect_list("parsed"), _by_first).alias("blocks")).select("conv_id", repair("blocks").alias("r"))
    faults = {"blank": "b", "duplicate": "d", "truncated": "t"}
    numbers = judged.groupBy("conv_id", "turn").agg(*(F.count_if(F.col("fault") == f).alias(name) for name, f in faults.items()))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    counted = numbers.groupBy("conv_id").agg(gaps, *(F.sum(name).alias(name) for name in faults))
    both = counted.alias("c").join(repaired.alias("r"), F.col("c.conv_id").eqNullSafe(F.col("r.conv_id")))
    return both.select("c.conv_id", "gaps", *faults, "r.r.illegal", "r.r.cost", "r.r.audit", "r.r.edits")


def _by_first(a: Column, b: Column) -> Column:
    return F.when(a["first"] < b["first"], -1).when(a["first"] > b["first"], 1).otherwise(0)


def repaired_turns(ordered: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (counted from 0), edit, role and
    text.  Inserted turns have an empty text."""
    edits = report.select("conv_id", F.posexplode("edits").alias("turn", "e")).select("conv_id", "turn", "e.*")
    said = ordered.select("position", F.col("role").alias("said_as"), "text")
    kept = edits.where("position is not null").join(said, "position")
    return kept.select("conv_id", "turn", "edit", F.coalesce("role", "said_as").alias("role"), "text").union(
        edits.where("position is null").select("conv_id", "turn", "edit", "role", F.lit("").alias("text"))
    )
