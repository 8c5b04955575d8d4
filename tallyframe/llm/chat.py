"""Chat formatting: one training example per assistant turn, with all earlier turns as context.

Each turn is formatted as ``<turn>role<text>content</turn>`` plus a newline. A marker inside a
role or content is escaped by adding a backslash after its ``<``, however many are already there.
Text therefore cannot open or close a turn, and removing that backslash restores the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    first,
    flatten,
    inline,
    isnull,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tallyframe.cluster import get_parallelism

_OPEN = "<turn>"
_BODY = "<text>"
_CLOSE = "</turn>\n"
_MARKER_SUFFIX = r"(\\*+(?:/?turn|text)>)"
# Long conversations hash into at most this many slots, so their part counts are safe to broadcast.
_NUM_HASH_SLOTS = 1 << 20


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_SUFFIX}", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX}", "<$1")


def build_prefix_target_examples(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Build one training example per reply.

    Returns ``(conv_id, n_turns, is_whole, text, loss_start, loss_length, part, n_parts)``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. An
    example's text is its conversation up to and including the reply. Only the reply's content
    is trainable: ``loss_length`` code points from the zero-based ``loss_start``. ``is_whole``
    marks an example that contains every turn. With ``keep_unanswered``, a conversation that does
    not end in a reply also gets such an example, with an empty loss span.

    Turns are sorted by ``turn``, nulls last, with ties broken by role and text. Duplicate rows
    are kept as separate turns. A null role or text is treated as empty. Rows with a null
    ``conv_id`` form one conversation. Empty input produces no examples.

    Output size is quadratic in conversation length, so examples are assigned round-robin to
    ``n_parts`` parts of about ``part_bytes`` each, built by different tasks. Turns are shuffled
    once per part. A task holds one transcript at a time, no larger than a full-length example.
    """
    role, text = (escape(coalesce(name, lit(""))) for name in ("role", "text"))
    turn = struct(
        isnull("turn").alias("is_last"), "turn", role.alias("role"), text.alias("text")
    )
    parts = (
        _replicate_turns_by_part(
            turns.select("conv_id", "turn", "role", "text"), target_role, part_bytes
        )
        .groupBy("conv_id", "part", "n_parts")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )

    def format_turn(turn: Column) -> Column:
        return concat(lit(_OPEN), turn["role"], lit(_BODY), turn["text"], lit(_CLOSE))

    def build_example_spec(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == escape(lit(target_role))
        is_whole = index + 1 == size("turns")
        loss_length = (
            when(is_reply, length(turn["text"])).otherwise(0).alias("loss_length")
        )
        spec = struct(
            (index + 1).alias("n_turns"), is_whole.alias("is_whole"), loss_length
        )
        return when(is_reply | (is_whole & lit(keep_unanswered)), spec)

    example_specs = array_compact(transform("turns", build_example_spec))
    part_specs = F.filter(
        example_specs, lambda _, index: index % col("n_parts") == col("part")
    )
    examples = (
        parts.withColumn("lines", transform("turns", format_turn))
        .select("conv_id", "part", "n_parts", "lines", inline(part_specs))
        .withColumn("text", array_join(F.slice("lines", 1, col("n_turns")), ""))
    )
    loss_start = (length("text") - len(_CLOSE) - col("loss_length")).alias("loss_start")
    return examples.select(
        "conv_id",
        "n_turns",
        "is_whole",
        "text",
        loss_start,
        "loss_length",
        "part",
        "n_parts",
    )


def _replicate_turns_by_part(
    turns: DataFrame, target_role: str, part_bytes: int
) -> DataFrame:
    """Replicate each turn per ``part`` of its conversation; repartition by conversation and part.

    A conversation whose hash slot collides with a longer one gets more parts than it needs.
    """
    slot = pmod(xxhash64("conv_id"), lit(_NUM_HASH_SLOTS)).alias("slot")
    turn_bytes = octet_length(concat_ws("", "role", "text")) + len(
        _OPEN + _BODY + _CLOSE
    )
    n_replies = count_if(col("role") == target_role)
    parts_needed = least(
        n_replies, ceil(F.sum(turn_bytes) / 2 * n_replies / part_bytes)
    )
    long_convs = (
        turns.groupBy("conv_id").agg(parts_needed.alias("needed")).filter("needed > 1")
    )
    parts_per_slot = long_convs.groupBy(slot).agg(
        F.max("needed").cast("int").alias("n_parts")
    )
    return (
        turns.select("*", slot)
        .join(broadcast(parts_per_slot), "slot", "left")
        .fillna({"n_parts": 1})
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
        # Parts are small relative to their output, so these partitions must not be coalesced.
        .repartition(get_parallelism(turns.sparkSession), "conv_id", "part")
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into the original ``(role, text)`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, content = (
            unescape(substring_index(turn, _BODY, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), content.alias("text"))

    return transform(
        regexp_extract_all(text, lit(f"(?s){_OPEN}(.*?){_CLOSE}")), parse_turn
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the turns and trainable text in the examples.

    Everything is parsed back from the formatted text so it can be compared with the source. The
    examples must have been built with ``keep_unanswered``.
    """
    target_text = unescape(substring("text", col("loss_start") + 1, col("loss_length")))
    plain_turns = transform(
        parse_turns(col("text")),
        lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
    )
    parts = examples.groupBy("conv_id", "part", "n_parts").agg(
        first(when(col("is_whole"), plain_turns), ignorenulls=True).alias("turns"),
        collect_list(struct("n_turns", target_text.alias("text"))).alias("targets"),
        F.sum(length(target_text)).alias("loss_chars"),
        F.sum(length("text")).alias("chars"),
    )

    def hash_targets(targets: Column) -> Column:
        return sha2(array_join(sort_array(targets)["text"], ""), 256)

    # Only multi-part conversations have their trainable text shuffled again.
    is_single_part = col("n_parts") == 1
    hashed_parts = parts.withColumns(
        {
            "n_turns": array_size("turns").cast("long"),
            "turns_sha256": sha2(array_join("turns", ""), 256),
            "loss_sha256": when(is_single_part, hash_targets(col("targets"))),
            "targets": when(~is_single_part, col("targets")),
        }
    )
    multi_part_hash = hash_targets(flatten(collect_list("targets")))
    return hashed_parts.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        coalesce(F.max("loss_sha256"), multi_part_hash).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
