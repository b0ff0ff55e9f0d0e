"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message and then pairs of a user's and an
assistant's message. Each message is kept (K), given the role that fits (R) or deleted (D), and
empty messages are inserted (I) where one is missing. Of equally cheap repairs the one whose
letters come first in the alphabet is taken.

Both rules are one whole number, a repair's weight: its high digits are the cost, and below
them each message has a field of its own for its letters, padded with zeros at the end. Adding
up an edit's weight therefore keeps costs and letters apart, and the least weight on any path
through the messages is the repair.

Long conversations are cut into stretches. Tasks find the least weight across each stretch
from every state to every other; these are then joined, so no task reads a whole conversation.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.session import materialize, new_run_dir

KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 2, 2, 3, 1
LETTERS = "\0DIKR"
LETTER_BITS, FIELD_BITS = 3, 9
# Messages in a stretch: two to this power.
STRETCH_BITS = 9

# What may follow at the start and after a message of the system, the user and the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {"u": "user", "a": "assistant"}


def _field(letters: str) -> int:
    return sum(LETTERS.index(x) << LETTER_BITS * (2 - i) for i, x in enumerate(letters))


def _insertions(state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, letters and next state of no, one and two inserted messages; three would go in a circle."""
    for n in range(3):
        yield n * INSERT, n * "I", state
        state = AFTER[EXPECTED[state]]


@functools.cache
def _edits(role: str, fault: str) -> list[tuple[int, int, int, int]]:
    """State before and after, cost and field of the best edit of a message, with insertions before it."""
    best = {}
    for before in range(4):
        for cost, letters, state in _insertions(before):
            ways = [(cost + DELETE, letters + "D", state)]
            if fault not in "bd":
                cost += TRUNCATED * (fault == "t")
                ways.append((cost + REROLE, letters + "R", AFTER[EXPECTED[state]]))
                if role == EXPECTED[state] or role == "s" and state == START:
                    ways.append((cost + KEEP, letters + "K", AFTER[role]))
            for cost_after, edit, after in ways:
                best[before, after] = min(best.get((before, after), (99, "")), (cost_after, edit))
    return [(*states, cost, _field(edit)) for states, (cost, edit) in best.items()]


# A stretch's length and, by state before and after it, the least weight (None: no way).
Ways = tuple[int, list[int | None]]


def cross(roles: str, faults: str) -> Ways:
    """The ways across a stretch of messages, given as one letter each for role and fault."""
    n, ways = len(roles), []
    for start in range(4):
        least = {start: 0}
        for place, message in enumerate(zip(roles, faults), 1):
            reached = {}
            for before, after, cost, field in _edits(*message):
                if before in least:
                    weight = least[before] + (cost << FIELD_BITS * n) + (field << FIELD_BITS * (n - place))
                    reached[after] = min(reached.get(after, weight), weight)
            least = reached
        ways += [least.get(end) for end in range(4)]
    return n, ways


def join(first: Ways, second: Ways) -> Ways:
    """The ways across two stretches in a row."""
    (n, before), (m, after) = first, second
    # The second cost moves up, to make room for the first stretch's fields.
    moved = [None if w is None else w + ((w >> FIELD_BITS * m) << FIELD_BITS * (n + m)) - ((w >> FIELD_BITS * m) << FIELD_BITS * m) for w in after]
    ways = [min(((before[4 * a + x] << FIELD_BITS * m) + moved[4 * x + b] for x in range(4)
                 if before[4 * a + x] is not None and moved[4 * x + b] is not None), default=None) for a in range(4) for b in range(4)]
    return n + m, ways


def _ending() -> Ways:
    """One last field with what must be inserted at the end; it leads to one state, the assistant's."""
    ways = [None] * 16
    for state in range(4):
        for cost, letters, end in _insertions(state):
            if end in (START, ASSISTANT) and ways[4 * state + ASSISTANT] is None:
                ways[4 * state + ASSISTANT] = (cost << FIELD_BITS) + _field(letters)
    return 1, ways


def decide(stretches: list[Ways]) -> tuple[int, list[str]]:
    """Cost and letters of the best repair: for each message its own behind those inserted before it, then the end's."""
    stretches = [*stretches, _ending()]
    while len(stretches) > 1:  # in pairs, so that long numbers are added few times
        stretches = [functools.reduce(join, stretches[i:i + 2]) for i in range(0, len(stretches), 2)]
    n, ways = stretches[0]
    weight = ways[4 * START + ASSISTANT]
    bits = f"{weight & (1 << FIELD_BITS * n) - 1:0{FIELD_BITS * n}b}"
    letters = "".join(LETTERS[int(bits[i:i + LETTER_BITS], 2)] for i in range(0, len(bits), LETTER_BITS))
    return weight >> FIELD_BITS * n, [letters[i:i + 3].rstrip("\0") for i in range(0, len(letters), 3)]


def follow(roles: str, edits: list[str]) -> list[str]:
    """The roles that each message leaves: small letters for inserted messages, a capital for its own."""
    state, left = START, []
    for role, edit in zip(roles + " ", edits):
        out = ""
        for letter in edit:
            if letter != "D":
                new = role if letter == "K" else EXPECTED[state]
                out += new if letter == "I" else new.upper()
                state = AFTER[new]
        left.append(out)
    return left


def _cross_column(roles: pd.Series, faults: pd.Series) -> pd.Series:
    pack = lambda w: None if w is None else w.to_bytes(w.bit_length() // 8 + 1, "big")
    return pd.Series([[pack(w) for w in cross(r, f)[1]] for r, f in zip(roles, faults)])


DECISION = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, left array<string>"


def _decide_column(roles: pd.Series, faults: pd.Series, ways: pd.Series) -> pd.DataFrame:
    rows = []
    for r, f, w in zip(roles, faults, ways):
        cost, edits = decide([(len(part), [None if x is None else int.from_bytes(x, "big") for x in across]) for part, across in zip(r, w)])
        r, f = "".join(r), "".join(f)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(r, r[1:]))
        left = follow(r, edits)
        left[-2:] = ["".join(left[-2:])]  # the last message also leaves what is inserted behind it
        rows.append((f.count("b"), f.count("d"), f.count("t"), illegal, cost, "".join(edits), left))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "left"])


def _fault(text: str, repeated: Column) -> Column:
    end = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    return F.when(end == "", "b").when(repeated, "d").when(~end.isin(".", "!", "?"), "t").otherwise("-")


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on conversations and their repaired messages, from ``messages(conv_id, turn, role, text)``.

    Messages are taken by turn, null first, then by role and text; a null role or text counts as
    a space, and null is a conversation like any other. Other columns are not read.

    Reports have a row for each ``conv_id``: ``gaps`` (turns missing between the first and the
    last), messages that are ``blank``, else ``duplicate`` of an earlier one, else ``truncated``
    (they don't end in ``.``, ``!`` or ``?``), neighbours whose roles are ``illegal``, and the
    repair's ``cost`` and letters (``audit``). A conversation's letters meet in one row, its
    texts never do.

    Repaired messages have ``conv_id, place, part, role, text``; ``place`` and ``part`` order them.
    """
    folder = new_run_dir(messages.sparkSession, "repair_conversations")
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    order = ["conv_id", "turn", "role", "text"]
    # In order over all partitions, so a very long conversation is spread over several.
    ordered = messages.select("conv_id", "turn", space("role"), space("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    conversation = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("null"))
    placed = materialize(ordered.select("*", F.monotonically_increasing_id().alias("place"), conversation.alias("conversation")), f"{folder}/messages")
    placed = placed.withColumns({"stretch": F.shiftright("place", STRETCH_BITS), "same": F.sha2("text", 256)})

    group = ["conversation", "role", "same"]
    repeated = placed.groupBy(*group).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    initial = F.left("role", F.lit(1))
    known = placed.join(repeated, group, "left").select(
        "conversation", "stretch", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        _fault("text", F.coalesce(F.col("place") > F.col("first"), F.lit(False))).alias("fault"))
    stretches = known.groupBy("conversation", "stretch").agg(F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("m"))
    stretches = stretches.select("conversation", F.col("m")[0]["place"].alias("start"), F.array_join("m.initial", "").alias("roles"), F.array_join("m.fault", "").alias("faults"))
    crossed = stretches.withColumn("ways", F.pandas_udf(_cross_column, "array<binary>")("roles", "faults"))
    whole = crossed.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("start", "roles", "faults", "ways"))).alias("s"))
    decided = materialize(whole.select("conversation", F.col("s.start").alias("starts"), F.transform("s.roles", F.length).alias("sizes"),
                                       F.pandas_udf(_decide_column, DECISION)("s.roles", "s.faults", "s.ways").alias("d")).select("conversation", "starts", "sizes", "d.*"), f"{folder}/decided")

    turns = placed.groupBy("conversation").agg(F.first("conv_id").alias("conv_id"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    reports = turns.join(decided, "conversation").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    before = lambda i: F.aggregate(F.slice("sizes", 1, i), F.lit(0), lambda a, n: a + n)
    pieces = decided.select("conversation", "left", "sizes", F.posexplode("starts").alias("i", "start")).select(
        "conversation", "start", F.shiftright("start", STRETCH_BITS).alias("stretch"), F.slice("left", before(F.col("i")) + 1, F.col("sizes")[F.col("i")]).alias("left"))
    own = placed.join(pieces, ["conversation", "stretch"])
    left = own.select("conv_id", "place", "role", "text", F.posexplode(F.split(F.element_at("left", (F.col("place") - F.col("start") + 1).cast("int")), "")).alias("part", "new")).where("new != ''")
    is_own = F.upper("new") == F.col("new")
    new_role = F.create_map(*[F.lit(x) for pair in NAMES.items() for x in pair])[F.lower("new")]
    return reports, left.select("conv_id", "place", "part", F.when(is_own & (F.left("role", F.lit(1)) == F.lower("new")), F.col("role")).otherwise(new_role).alias("role"),
                                F.when(is_own, F.col("text")).otherwise("").alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256): the digest of each conversation's ``role:text`` lines, joined by newlines.

    Lines pass through one at a time, so a long conversation takes no more memory.
    """
    conv_id = repaired.schema["conv_id"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = found = None
        for batch in batches:
            ids, digests = [], []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                if found is None or conv != current:
                    if found is not None:
                        ids.append(current)
                        digests.append(found.hexdigest())
                    current, found = conv, hashlib.sha256(line.as_py())
                else:
                    found.update(b"\n" + line.as_py())
            yield pa.record_batch([pa.array(ids, batch.column(0).type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if found is not None:
            yield pa.record_batch([pa.array([current], batch.column(0).type), pa.array([found.hexdigest()])], ["conv_id", "sha256"])

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(digest, type(repaired.schema)([conv_id]).add("sha256", "string"))
