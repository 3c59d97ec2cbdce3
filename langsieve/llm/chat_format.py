r"""Chat conversations as one training string each, with a loss mask.

A conversation becomes

    <|im_start|>ROLE\nTEXT<|im_end|>\n<|im_start|>ROLE\nTEXT<|im_end|>\n...

Adjacent turns of one role share a block, their texts parted by ``<|im_sep|>``.
A text that itself holds such markers cannot break the template: every ``<|``
in it, with any backslashes between the two characters, gets one more
backslash, which reading takes away again. Roles are URL-encoded.

Everything runs as built-in Spark SQL expressions. A conversation is one row,
so its formatted text must fit in a row (2 GB in Spark).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, SEPARATOR = "<|im_start|>", "<|im_end|>", "<|im_sep|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Add a backslash between ``<`` and ``|`` wherever they could be read as a marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conv_id with ``formatted`` and its parts under and outside the loss.

    ``turns`` has conv_id, turn, role and text. Turns are sorted by number
    (null first), ties by role and text; repeated rows are turns of their own.
    Null texts and roles count as empty, and rows with a null conv_id form one
    conversation. ``segments`` lists (text, loss) pairs that add up to
    ``formatted``; loss is true for exactly the texts of ``trained_role``.
    """
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    # Where a run of one role starts; each run is aggregated into one block.
    positions = F.sequence(F.lit(0), F.size("turns") - 1)
    starts = F.filter(
        positions, lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", F.greatest(i - 1, F.lit(0)))["role"])
    )
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns")))
    blocks = F.transform(
        F.arrays_zip("starts", "ends"),
        lambda run: F.struct(
            F.get("turns", run["starts"])["role"].alias("role"),
            F.transform(F.slice("turns", run["starts"] + 1, run["ends"] - run["starts"]), lambda t: escape(t["text"])).alias("texts"),
        ),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block_segments(block: Column) -> Column:
        head = F.concat(F.lit(OPEN), F.url_encode(block["role"]), F.lit("\n"))
        body = F.transform(
            block["texts"],
            lambda text, i: F.array(
                segment(F.when(i == 0, head).otherwise(F.lit(SEPARATOR)), F.lit(False)),
                segment(text, block["role"] == trained_role),
            ),
        )
        return F.concat(F.flatten(body), F.array(segment(F.lit(CLOSE + "\n"), F.lit(False))))

    return (
        collected.withColumn("starts", starts)
        .withColumn("ends", ends)
        .select("conv_id", F.flatten(F.transform(blocks, block_segments)).alias("segments"))
        .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, F.length(formatted) + 1)

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - len(CLOSE) - 2)
        return F.transform(
            F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns_of))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, loss text and their SHA-256 digests.

    The turn digest covers role, newline, text and newline per turn.
    """
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("trained")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
