"""Conversations repaired to a legal order of roles and rendered for training.

Method: minimum-cost role repair. A legal conversation may open with a system
turn and then alternates between user and assistant, user first. Dynamic
programming over that automaton finds the cheapest way to make a conversation
legal by merging turns into the one before, changing roles or inserting empty
turns.

Long conversations are split into blocks of turns. A block is first summarised by
its cheapest cost between any two states; the summaries of a conversation are
chained to fix the state at each border, and every block is then repaired alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.llm.rows import map_rows
from towerlens.sources.sinks import cut_lineage

# States of the automaton are the role of the turn before; "" is the start.
STATES = ("", "system", "user", "assistant")
FOLLOWS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}

# Stands for a missing turn number, after all others.
NO_NUMBER = 2**40

MERGE, INSERT, RELABEL, NAME_ROLE = 1, 2, 3, 1
NEVER = 10**12

# Turns that form one block at most.
BLOCK_TURNS = 512
# Characters of a text that help to deal out turns; the driver samples them.
DEALT_CHARACTERS = 1000

# Turn marks of the rendered text; look-alikes inside a turn are broken up.
OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def _moves() -> dict[str | None, list[tuple[int, int, int, str, str | None]]]:
    """Per given role (None: any other) all moves ``cost, from state, to state, action, inserted role``."""
    table = {}
    for given in (*STATES[1:], None):
        moves = []
        for old in STATES:
            for new in STATES[1:]:
                relabel = 0 if new == given else NAME_ROLE if given is None else RELABEL
                if new in FOLLOWS[old]:
                    moves.append((relabel, old, new, "keep" if new == given else "relabel", None))
                if new == old:
                    moves.append((relabel + MERGE, old, new, "merge", None))
                moves += [(relabel + INSERT, old, new, "insert", x) for x in FOLLOWS[old] if new in FOLLOWS[x]]
        table[given] = [(c, STATES.index(a), STATES.index(b), action, x) for c, a, b, action, x in sorted(moves, key=lambda m: m[0])]
    return table


MOVES = _moves()


def _forward(roles: list[str | None], costs: list[int]) -> tuple[list[int], list[list[tuple | None]]]:
    """Cheapest cost per state after the turns, and the move that led to each state at each turn."""
    taken = []
    for role in roles:
        after, moves = [NEVER] * len(STATES), [None] * len(STATES)
        for move in MOVES[role if role in STATES[1:] else None]:
            cost = costs[move[1]] + move[0]
            if cost < after[move[2]]:
                after[move[2]], moves[move[2]] = cost, move
        costs = after
        taken.append(moves)
    return costs, taken


def _from(state: int) -> list[int]:
    return [0 if s == state else NEVER for s in range(len(STATES))]


def repair_roles(roles: list[str | None], entry: int = 0, leave: int | None = None) -> list[tuple[str, str, str | None]]:
    """``role, action, inserted role`` per turn of the cheapest legal conversation between two states."""
    costs, taken = _forward(roles, _from(entry))
    state = costs.index(min(costs)) if leave is None else leave
    repaired = []
    for moves in reversed(taken):
        _, before, after, action, inserted = moves[state]
        repaired.append((STATES[after], action, inserted))
        state = before
    return repaired[::-1]


def turns_in_blocks(turns: DataFrame) -> DataFrame:
    """Distinct turns in order, as ``conv_id, block, place, number, role, text``.

    ``place`` ascends in the order of conversation, number, role and text. Blocks
    are cut by rows, so none grows with a conversation or with a turn number.
    """
    rows = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_NUMBER)).alias("number"),
        F.lower(F.trim("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    dealt = rows.repartitionByRange("conv_id", "number", "role", F.substring("text", 1, DEALT_CHARACTERS))
    ordered = dealt.sortWithinPartitions("conv_id", "number", "role", "text")
    placed = cut_lineage(ordered.withColumn("place", F.monotonically_increasing_id()))
    return placed.select("conv_id", F.expr(f"place div {BLOCK_TURNS}").alias("block"), "place", "number", "role", "text")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Repaired and rendered turns of every conversation.

    Takes ``conv_id, turn, role, text``. Returns ``conv_id, place, turn, role,
    new_role, action, inserted, rendered``; the ``rendered`` parts of a
    conversation, joined by ascending ``place``, are its text for training.

    Repeated rows count once. Turns that share a number follow each other by
    role, then text; turns without a number come last. Roles are compared
    in lower case, and other or missing ones get the role that fits best. A null
    text is an empty turn. Rows without ``conv_id`` form one conversation.
    """
    rows = turns_in_blocks(turns)

    def summarise(stream: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, block), group in groupby(stream, key=lambda row: row[:2]):
            roles = [row[2] for row in group]
            yield conv_id, block, [_forward(roles, _from(state))[0] for state in range(len(STATES))]

    def chain(stream: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, blocks in stream:
            costs, choices = _from(0), []
            for block in blocks:
                options = [[costs[a] + block["costs"][a][b] for a in range(len(STATES))] for b in range(len(STATES))]
                costs = [min(NEVER, *option) for option in options]
                choices.append([option.index(min(option)) for option in options])
            state = costs.index(min(costs))
            for block, choice in zip(reversed(blocks), reversed(choices)):
                yield conv_id, block["block"], choice[state], state, block is blocks[-1]
                state = choice[state]

    def render(stream: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, block, entry, leave, last), group in groupby(stream, key=lambda row: row[:5]):
            members = [row[5:] for row in group]
            repaired = repair_roles([role for _, _, role, _ in members], entry, leave)
            for i, ((place, number, role, text), (new_role, action, inserted)) in enumerate(zip(members, repaired)):
                first = entry == 0 and i == 0
                opened = [inserted, new_role] if inserted else [new_role] * (action != "merge")
                marks = "".join(CLOSE + OPEN.format(role=r) for r in opened)
                start = marks[len(CLOSE) :] if first else marks or "\n\n"
                end = CLOSE if last and i == len(members) - 1 else ""
                turn = None if number == NO_NUMBER else number
                yield conv_id, place, turn, role, new_role, action, inserted, start + text.replace("<|", "< |") + end

    kind = dict(turns.dtypes)["conv_id"]
    summaries = map_rows(
        rows.select("conv_id", "block", "role"),  # stored in order, with every block in one partition
        summarise,
        f"conv_id {kind}, block long, costs array<array<long>>",
    )
    chains = summaries.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
    borders = map_rows(chains, chain, f"border_id {kind}, border long, entry int, leave int, last boolean")
    both = rows.join(borders, F.col("conv_id").eqNullSafe(F.col("border_id")) & (F.col("block") == F.col("border")))
    dealt = both.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place")
    return map_rows(
        dealt.select("conv_id", "block", "entry", "leave", "last", "place", "number", "role", "text"),
        render,
        f"conv_id {kind}, place long, turn long, role string, new_role string, action string, inserted string, rendered string",
    )
