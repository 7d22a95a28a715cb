"""Conversation repair: the cheapest edits that give every chat a regular order of turns.

A regular conversation is empty, or an optional system turn followed by user
and assistant turns in alternation, ending with the assistant.  Blank and
repeated turns must go; the other edits change a role, add an empty turn or
delete a turn, each at a price.

The cheapest edits follow from a table of costs: for each turn, what the rest
of the conversation costs from each place in the pattern.  Up to a constant only
a handful of such cost vectors exist, so what a block of three turns does to each
of them is computed once for all possible blocks (the method of Four
Russians).  A conversation is then read from its end, one lookup a block.  Going forward
again, each block is expanded from the vector behind it, which tells at every turn all
edits that are still cheapest, and so settles ties.

Conversations may be of any length.  They are cut into chunks whose effect on all cost
vectors is worked out in parallel; only these effects are put in sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.llm.common import prepare_workers
from millrace.runtime import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
CHUNK_BITS = 12  # a chunk has up to 4,096 turns
BLOCK = 3  # turns a lookup

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn is free
# Places in the pattern: at the start, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)  # the turn due at each place, a system turn aside
CLOSING = ("", "II", "I", "")  # turns to add where a conversation ends at each place

# One letter a turn: its role (system, user, assistant, other), as it is, truncated, or to be deleted.
TURN_CODES = "suaxSUAX1230"
NO_TURN = 9  # fills up the last block
ROLE_OF_CODE = dict(zip(TURN_CODES, "suax" * 3))


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` the repaired conversations."""

    report: DataFrame
    turns: DataFrame


class Tables(NamedTuple):
    """What each block does, by the cost vector behind it: numbers of vectors and places, and edits."""

    before: np.ndarray  # [vector, block]: the cost vector in front of the block
    place: np.ndarray  # [vector, block, place in front]: the place behind the block
    edits: list  # [vector][block][place in front]: the edits in the block


def _uses(place: int, symbol: int) -> list[tuple[str, int, int]]:
    """Edits that use up a turn: ``(letter, cost, place after it)``."""
    uses = [("D", DELETE, place)]
    if symbol < 8:
        role, extra = symbol % 4, TRUNCATED * (symbol >= 4)
        turn = (SYSTEM, USER, ASSISTANT, None)[role]
        if turn == DUE[place] or (turn == SYSTEM and place == START):
            uses.append(("K", extra, turn))
        uses.append(("R", REROLE + extra, DUE[place]))
    return uses


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[DUE[place]]) for place, cost in enumerate(costs)]
    return costs


def _costs_before(after: tuple, symbol: int) -> list[float]:
    return _with_inserts([min(cost + after[to] for _, cost, to in _uses(place, symbol)) for place in range(4)])


def _expand(place: int, symbol: int, after: tuple) -> tuple[str, int]:
    """The alphabetically least of the cheapest edits up to and including one turn."""
    costs, edits = _costs_before(after, symbol), ""
    while True:
        steps = [(letter, to, cost + after[to]) for letter, cost, to in _uses(place, symbol)]
        steps.append(("I", DUE[place], INSERT + costs[DUE[place]]))
        letter, to = min((letter, to) for letter, to, total in steps if total == costs[place])
        edits, place = edits + letter, to
        if letter != "I":
            return edits, place


@lru_cache(maxsize=1)
def block_tables() -> Tables:
    """The tables for all blocks; vector 0 is the one at the end of a conversation."""
    never = float("inf")
    vectors = [tuple(_with_inserts([0, never, never, 0]))]
    single: dict[tuple[int, int], tuple[int, list]] = {}
    for number, after in enumerate(vectors):  # grows as new vectors turn up
        for symbol in range(9):
            costs = _costs_before(after, symbol)
            vector = tuple(cost - min(costs) for cost in costs)
            if vector not in vectors:
                vectors.append(vector)
            single[number, symbol] = vectors.index(vector), [_expand(q, symbol, after) for q in range(4)]
        single[number, NO_TURN] = number, [("", q) for q in range(4)]

    blocks = list(product(range(10), repeat=BLOCK))
    before = np.zeros((len(vectors), len(blocks)), dtype=np.int64)
    place = np.zeros((len(vectors), len(blocks), 4), dtype=np.int64)
    edits: list = [[None] * len(blocks) for _ in vectors]
    for behind in range(len(vectors)):
        for b, block in enumerate(blocks):
            vector, ways = behind, []
            for symbol in reversed(block):
                vector, way = single[vector, symbol]
                ways.insert(0, way)
            before[behind, b] = vector
            edits[behind][b] = []
            for start in range(4):
                text, at = "", start
                for way in ways:
                    more, at = way[at]
                    text += more
                place[behind, b, start] = at
                edits[behind][b].append(text)
    return Tables(before, place, edits)


_SYMBOL = {code: str(min(i, 8)) for i, code in enumerate(TURN_CODES)}


def _blocks(codes: str) -> list[int]:
    digits = "".join(_SYMBOL[c] for c in codes)
    digits += str(NO_TURN) * (-len(digits) % BLOCK)
    return [int(digits[i:i + BLOCK]) for i in range(0, len(digits), BLOCK)]


def chunk_effect(codes: str) -> tuple[list[int], list[int]]:
    """For every cost vector behind a chunk: the vector in front, and the place reached from each place."""
    tables, blocks = block_tables(), _blocks(codes)
    vectors = np.arange(len(tables.before))
    behind = []
    for block in reversed(blocks):
        behind.append(vectors)
        vectors = tables.before[vectors, block]
    places = np.tile(np.arange(4), (len(vectors), 1))
    for block in blocks:
        places = tables.place[behind.pop()[:, None], block, places]
    return vectors.tolist(), places.ravel().tolist()


def chunk_edits(codes: str, vector: int, place: int, last: bool) -> str:
    """The cheapest edits of a chunk, given the cost vector behind it and the place in front."""
    tables, blocks = block_tables(), _blocks(codes)
    behind = []
    for block in reversed(blocks):
        behind.append(vector)
        vector = int(tables.before[vector, block])
    edits = []
    for block in blocks:
        vector = behind.pop()
        edits.append(tables.edits[vector][block][place])
        place = int(tables.place[vector, block, place])
    return "".join(edits) + (CLOSING[place] if last else "")


def _link_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
    """Hand cost vectors back and places forward through the chunks of one long conversation."""
    chunks = chunks.sort_values("chunk").reset_index(drop=True)
    vector, vectors = 0, []
    for effect in reversed(chunks["vectors"].tolist()):
        vectors.insert(0, vector)
        vector = effect[vector]
    place, places = START, []
    for effect, vector in zip(chunks["places"], vectors):
        places.append(place)
        place = effect[4 * vector + place]
    return chunks.drop(columns=["vectors", "places"]).assign(
        vector=vectors, place=places, last=chunks.index == len(chunks) - 1,
        previous=chunks["codes"].str[-1].shift(fill_value=""))


def _known(turns: DataFrame) -> DataFrame:
    """Only the columns needed, nulls as empty text, with a short key for each text."""
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    return known.withColumn("text_key", F.unhex(F.md5(F.col("text").cast("binary"))))


ORDER = ["conv_id", "turn", "role", "text_key"]


def _coded_turns(turns: DataFrame) -> DataFrame:
    """Turns without their texts: their order as ``row`` numbers, their ``fault``, and a ``code``."""
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    placed = materialize(
        turns.select(*ORDER, end.alias("end")).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
        .withColumn("row", F.monotonically_increasing_id()), "turns")
    # The first use of each text by a role; joined by row number, so a much repeated turn is no hot key.
    first = placed.groupBy("conv_id", "role", "text_key").agg(F.min("row").alias("row")).select(
        "row", F.lit(True).alias("first"))
    fault = (F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when(fault.isNull(), role).when(fault == "truncated", F.upper(role))
            .otherwise(F.translate(role, "suax", "1230")))
    return materialize(placed.join(first, "row", "left").select(
        *ORDER, "row", fault.alias("fault"), code.alias("code")), "coded_turns")


def _chunks(coded: DataFrame) -> DataFrame:
    """Codes of up to 4,096 successive turns of a conversation as one text, with the first turn's order."""
    turn = F.struct("row", "turn", "role", "text_key", "code")
    chunks = coded.groupBy("conv_id", F.shiftright("row", CHUNK_BITS).alias("chunk")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    first = F.col("turns")[0]
    return materialize(chunks.select(
        "conv_id", "chunk", *[first[name].alias(name) for name in ("turn", "role", "text_key")],
        F.array_join(F.transform("turns", lambda each: each["code"]), "").alias("codes"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("chunks")), "turn_chunks")


def _plans(chunks: DataFrame) -> DataFrame:
    """The cheapest ``edits`` of every chunk with their ``cost``, and its ``illegal`` neighbours."""
    @F.pandas_udf("struct<vectors: array<int>, places: array<int>>")
    def effect(codes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([chunk_effect(c) for c in codes], columns=["vectors", "places"])

    @F.pandas_udf("struct<edits: string, illegal: long, cost: long>")
    def plan(codes: pd.Series, vector: pd.Series, place: pd.Series, last: pd.Series,
             previous: pd.Series) -> pd.DataFrame:
        rows = []
        for code, vector_behind, start, ends, before in zip(codes, vector, place, last, previous):
            edits = chunk_edits(code, vector_behind, start, ends)
            roles = [ROLE_OF_CODE[c] for c in before + code]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            cut = sum(c in "SUAX" and e != "D" for c, e in zip(code, edits.replace("I", "")))
            rows.append((edits, illegal, DELETE * edits.count("D") + INSERT * edits.count("I")
                         + REROLE * edits.count("R") + TRUNCATED * cut))
        return pd.DataFrame(rows, columns=["edits", "illegal", "cost"])

    columns = ["conv_id", "chunk", "turn", "role", "text_key", "codes"]
    long = chunks.where("chunks > 1").select(*columns, effect("codes").alias("effect")).select(*columns, "effect.*")
    kinds = ", ".join(f"{name} {chunks.schema[name].dataType.simpleString()}" for name in columns)
    linked = long.groupBy("conv_id").applyInPandas(
        _link_chunks, f"{kinds}, vector int, place int, last boolean, previous string")
    whole = chunks.where("chunks = 1").select(
        *columns, F.lit(0).alias("vector"), F.lit(START).alias("place"), F.lit(True).alias("last"),
        F.lit("").alias("previous"))
    return materialize(whole.unionByName(linked).withColumn(
        "plan", plan("codes", "vector", "place", "last", "previous")).select(*ORDER, "chunk", "plan.*"),
        "turn_plans")


def _report(coded: DataFrame, plans: DataFrame) -> DataFrame:
    def faults(name: str) -> Column:
        return F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name)

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    turns = coded.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"),
                                         faults("blank"), faults("duplicate"), faults("truncated"))
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "edits")))
    edits = plans.groupBy(F.col("conv_id").alias("planned")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(in_order, lambda part: part["edits"]), "").alias("audit"))
    return turns.join(edits, F.col("conv_id").eqNullSafe(F.col("planned"))).drop("planned")


def _apply_edits(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Walk through the turns and edits of whole conversations, in order; return the repaired turns."""
    conversation: tuple = ()
    edits, at, position, place = "", 0, 0, START
    out: list[tuple] = []

    def add(edit: str, turn, role: str, text: str) -> None:
        nonlocal position, place
        position += 1
        place = SYSTEM if edit == "K" and role[0] == "s" else DUE[place]
        if edit != "K":
            role = "user" if place == USER else "assistant"
        out.append((*conversation, position, edit, turn, role, text))

    def insert() -> None:
        nonlocal at
        while edits[at:at + 1] == "I":
            at += 1
            add("I", None, "", "")

    def flush() -> Iterator[pa.RecordBatch]:
        if out:
            columns = [pa.array(values, field.type) for values, field in zip(zip(*out), schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
            out.clear()

    for batch in batches:
        for conv_id, turn, role, text, more in zip(*(column.to_pylist() for column in batch.columns)):
            if conversation != (conv_id,):
                insert()
                conversation, edits, at, position, place = (conv_id,), "", 0, 0, START
            if more is not None:
                edits, at = edits[at:] + more, 0
                continue
            insert()
            if edits[at] != "D":
                add(edits[at], turn, role, text)
            at += 1
        yield from flush()
    insert()
    yield from flush()


def _repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Bring the turns and edits of each conversation together, in order, and apply the edits.

    Texts are shuffled once and pass through as a stream: a task holds one Arrow
    batch of them, however long a conversation is.
    """
    nothing = F.lit(None).cast("string")
    mixed = turns.select(*ORDER, "text", nothing.alias("edits")).unionByName(
        plans.select(*ORDER, nothing.alias("text"), "edits"))
    # The edits of a chunk come just before its first turn.
    mixed = mixed.repartition("conv_id").sortWithinPartitions(*ORDER, F.col("edits").isNull())
    conv, turn = turns.schema["conv_id"].dataType, turns.schema["turn"].dataType
    result = T.StructType().add("conv_id", conv).add("position", "long").add("edit", "string").add(
        "turn", turn).add("role", "string").add("text", "string")
    schema = to_arrow_schema(result)
    return mixed.select("conv_id", "turn", "role", "text", "edits").mapInArrow(
        lambda batches: _apply_edits(batches, schema), result)


def repair_conversations(turns: DataFrame) -> Repair:
    """Find and apply the cheapest repair of each conversation in ``conv_id, turn, role, text``.

    Turns count in the order of ``turn``, nulls first, then by role and text.  A turn's fault is the first that
    holds: ``blank`` (only white space), ``duplicate`` (same role and text as an earlier turn of the
    conversation), ``truncated`` (does not end in ``. ! ?``).  Keeping a turn is
    free, an empty turn more or another role costs 2, deleting costs 3, and each
    truncated turn that stays 1.  Of equally cheap repairs the one
    whose edits, as letters (Delete, Insert, Keep, Rerole), come first in the alphabet is taken.

    ``report``: ``conv_id``; ``gaps`` in the turn numbers; the number of ``blank``, ``duplicate`` and ``truncated``
    turns; ``illegal`` pairs of neighbours; the ``cost``; and the edits as letters (``audit``).
    ``turns``: the repaired conversations as ``conv_id, position, edit, turn, role, text``; the
    rows of a conversation lie in one partition, in order.

    Null roles and texts count as empty, rows without a ``conv_id`` as one conversation.
    Repeated rows are duplicates.  An empty table gives empty results, and other columns are
    ignored.  ``turns`` is read more than once, so pass a stored table.
    """
    prepare_workers(turns.sparkSession)
    known = _known(turns)
    coded = _coded_turns(known)
    plans = _plans(_chunks(coded))
    return Repair(_report(coded, plans), _repaired_turns(known, plans))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines.

    Takes the ``turns`` of a repair as they come, without another shuffle.
    """
    result = T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())])
    schema = to_arrow_schema(result)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation: tuple = ()
        digest = hashlib.sha256()

        def finished() -> list[tuple]:
            return [(*conversation, digest.hexdigest())] if conversation else []

        def rows(done: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array([row[i] for row in done], field.type) for i, field in enumerate(schema)]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                line = f"{role}:{text}"
                if conversation != (conv_id,):
                    done += finished()
                    conversation, digest = (conv_id,), hashlib.sha256()
                else:
                    line = "\n" + line
                digest.update(line.encode())
            yield rows(done)
        yield rows(finished())

    return turns.select("conv_id", "role", "text").mapInArrow(digests, result)
