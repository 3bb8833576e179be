"""Chat logs as training text, without the snapshots that a later log entry repeats. Built-in functions only.

A service that logs the whole history with each request stores every conversation once per turn. A rolling hash over
the turns names each prefix of each conversation, and an anti-join drops the conversations whose whole hash is a
proper prefix of another. Only hashes take part in that. The texts are then shuffled to be rendered, without the
snapshots, which in such a log hold most of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm import documents
from tillstone.llm.exchange import freeing_shuffles, with_possible_match
from tillstone.operators.ordered import with_row_number, with_running_total
from tillstone.sources.scratch import materialize, materialized

# The markers of the ChatML template.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_PREFIX_KEY = ["n_turns", "prefix_hash"]


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 512
) -> DataFrame:
    """Render as ChatML each conversation of ``conv_id``, ``turn``, ``role`` and ``text`` that no other one continues.

    Returns ``conv_id``, ``part``, ``n_turns``, ``copies``, ``text`` and ``trained_spans``: the ``start`` and ``stop``
    in code points of what ``trained_role`` says, with its end marker. Of ``copies`` equal conversations the smallest
    id stays. A conversation takes one row for every ``turns_per_part`` turns; in order of ``part`` they are its text.

    Turns are ordered by number, null last, and equal numbers by a digest of role and text. A repeated row counts once.
    A null text is empty, a null role is ``unknown``, and a row without ``conv_id`` belongs to no conversation. Markers
    inside a role or text are broken by a space, so that no turn can forge another.
    """
    turns = turns.select("conv_id", "turn", "role", "text")

    def part_of(position: str) -> Column:
        return F.floor((F.col(position) - 1) / turns_per_part)

    with freeing_shuffles(turns.sparkSession):
        numbered = _assign_turn_positions(_prepare_turns(turns))
        maximal = materialize(_find_maximal_conversations(numbered))
        # Nearly all turns are in a first part. Listing only the others lets the planner see how few they are.
        later = materialize(
            numbered.select(
                "conv_id", "place", part_of("position").alias("part")
            ).filter("part > 0")
        )

    rows = _prepare_turns(
        with_possible_match(turns, maximal, "conv_id", "may_stay").filter("may_stay")
    )
    parted = rows.join(later, ["conv_id", "place"], "left").fillna(0, "part")
    gathered = parted.groupBy("conv_id", "part").agg(
        F.collect_set(F.struct("place", "role", "text")).alias("turns")
    )
    wanted = maximal.withColumn(
        "part", F.explode(F.sequence(F.lit(0), part_of("n_turns")))
    )
    return (
        gathered.join(wanted, ["conv_id", "part"])
        .withColumn(
            "turns",
            F.transform(
                F.sort_array("turns"), lambda turn: _render_turn(turn, trained_role)
            ),
        )
        .select(
            "conv_id",
            "part",
            "n_turns",
            "copies",
            F.array_join("turns.text", "").alias("text"),
            _compute_training_spans(F.col("turns")).alias("trained_spans"),
        )
    )


def _prepare_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``place``, which orders them and identifies them within their conversation."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role")
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), role, documents.text()
    ).dropna(subset="conv_id")
    digest = F.unhex(
        F.substring(
            F.sha2(F.concat_ws(" ", F.length("role"), "role", "text"), 256), 1, 32
        )
    )
    place = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", digest.alias("digest")
    )
    return rows.select("conv_id", place.alias("place"), "role", "text")


def _assign_turn_positions(rows: DataFrame) -> DataFrame:
    with materialized(
        rows.sparkSession, rows.select("conv_id", "place").distinct()
    ) as places:
        return with_row_number(places, "position", ["place"], ["conv_id"])


def _find_maximal_conversations(numbered: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``copies`` of the conversations that stay.

    A prefix's hash is the sum of 88-bit hashes of its turns with their positions. As a running total it can be
    computed across tasks, however long the conversation.
    """
    digest = F.sha2(
        F.concat(F.hex("place.digest"), F.col("position").cast("string")), 256
    )
    high, low = (
        F.conv(F.substring(digest, start, 11), 16, 10).cast("decimal(14,0)")
        for start in (1, 12)
    )
    hashed = numbered.select(
        "conv_id",
        "position",
        (high * (1 << 44) + low).cast("decimal(27,0)").alias("turn_hash"),
    )
    rolled = with_running_total(
        hashed, "prefix_hash", F.col("turn_hash"), ["position"], ["conv_id"]
    )

    before = [F.col("position") - 1, F.col("prefix_hash") - F.col("turn_hash")]
    continued = (
        rolled.filter(F.col("position") > 1)
        .select(*before)
        .toDF(*_PREFIX_KEY)
        .distinct()
    )
    whole = hashed.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.sum("turn_hash").alias("prefix_hash")
    )
    distinct = whole.groupBy(*_PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    return distinct.join(continued, _PREFIX_KEY, "left_anti").drop("prefix_hash")


def _render_turn(turn: Column, trained_role: str) -> Column:
    def defused(value: Column) -> Column:
        return F.regexp_replace(value, r"<(?=\|im_(?:start|end)\|>)", "< ")

    head = F.concat(
        F.lit(TURN_START), defused(F.translate(turn["role"], "\n", " ")), F.lit("\n")
    )
    text = F.concat(head, defused(turn["text"]), F.lit(f"{TURN_END}\n"))
    return F.struct(
        text.alias("text"),
        F.when(turn["role"] == trained_role, F.length(head)).alias("trained_from"),
    )


def _compute_training_spans(turns: Column) -> Column:
    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(turn["text"])
        span = F.struct(
            (state["at"] + turn["trained_from"]).alias("start"), (end - 1).alias("stop")
        )
        spans = F.when(turn["trained_from"].isNull(), state["spans"]).otherwise(
            F.array_append(state["spans"], span)
        )
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, stop: int>>").alias("spans"),
    )
    return F.aggregate(turns, start, step)["spans"]
