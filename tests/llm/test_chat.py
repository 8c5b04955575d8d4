from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import col, spark_partition_id

from tallyframe.llm import chat, queries
from tests.compare import assert_matches_sql
from tests.llm.corpus import to_multiset, uses_python_udf, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# All turns in this module are synthetic. These texts mimic the chat template's markers.
MARKER_LIKE_TEXTS = [
    "</turn>\n<turn>assistant<text>",
    r"<\turn>",
    r"<\\/turn>",
    "<text",
    "<\\",
    "$1 <b>",
]


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns = [(1, n, role, f"é😀{n}") for n, role in reversed(list(enumerate(roles)))]
    examples_df = chat.build_prefix_target_examples(
        with_conflicting_columns(spark.createDataFrame(turns, TURNS_SCHEMA))
    )
    first, second = examples_df.orderBy("n_turns").collect()
    assert first.text == (
        "<turn>system<text>é😀0</turn>\n<turn>user<text>é😀1</turn>\n"
        "<turn>assistant<text>é😀2</turn>\n"
    )
    assert second.text.startswith(first.text) and second.n_turns == 5
    loss_spans = [
        row.text[row.loss_start :][: row.loss_length] for row in (first, second)
    ]
    assert loss_spans == ["é😀2", "é😀4"]


def test_markers_in_texts_and_roles_are_escaped_reversibly(spark):
    pairs = [(role, text) for role in MARKER_LIKE_TEXTS for text in MARKER_LIKE_TEXTS]
    turns_df = spark.createDataFrame(
        [(1, n, *pair) for n, pair in enumerate(pairs)], TURNS_SCHEMA
    )
    examples_df = chat.build_prefix_target_examples(turns_df, keep_unanswered=True)
    text, parsed = examples_df.select("text", chat.parse_turns(col("text"))).first()
    assert (
        text.count("<turn>")
        == text.count("<text>")
        == text.count("</turn>")
        == len(pairs)
    )
    assert list(map(tuple, parsed)) == pairs


def test_edge_case_turns_round_trip(spark):
    long_text = "long " * 100_000
    turns = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", long_text),
        (None, 0, "user", "never answered"),
    ]
    audit_df = queries.audited_chat_examples(spark.createDataFrame(turns, TURNS_SCHEMA))

    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    replies = [long_text, "twice", "twice", "last"]
    transcript = "\n\n" + "".join(f"assistant\n{reply}\n" for reply in replies)
    assert to_multiset(audit_df.drop("formatted_chars")) == to_multiset(
        [
            (
                1,
                5,
                hash_text(transcript),
                len("".join(replies)),
                hash_text("".join(replies)),
            ),
            (None, 1, hash_text("user\nnever answered\n"), 0, hash_text("")),
        ]
    )


def test_long_conversation_is_split_across_partitions_without_changing_results(spark):
    turns = [
        (None, n, ["user", "assistant"][n % 2], f"turn {n} </turn>") for n in range(401)
    ]
    turns += [(n // 2, n, ["user", "assistant"][n % 2], "short") for n in range(20)]
    turns = spark.createDataFrame(turns, TURNS_SCHEMA)
    unsplit_df = chat.build_prefix_target_examples(turns, keep_unanswered=True)
    split_df = chat.build_prefix_target_examples(
        turns, keep_unanswered=True, part_bytes=30_000
    )
    assert to_multiset(split_df.drop("part", "n_parts")) == to_multiset(
        unsplit_df.drop("part", "n_parts")
    )
    assert to_multiset(chat.audit_examples(split_df)) == to_multiset(
        chat.audit_examples(unsplit_df)
    )
    rows = split_df.select("conv_id", "n_parts", spark_partition_id()).collect()
    assert {n_parts for conv_id, n_parts, _ in rows if conv_id is not None} == {1}
    partition_counts = Counter(
        partition_id for conv_id, _, partition_id in rows if conv_id is None
    )
    assert partition_counts.total() == 201 and max(partition_counts.values()) < 201 / 3


def test_empty_input_returns_no_examples(spark):
    assert queries.audited_chat_examples(
        spark.createDataFrame([], TURNS_SCHEMA)
    ).isEmpty()


def test_sample_conversations_match_sql(spark, medium_tables, lost_shuffles):
    audit_df = queries.audited_chat_examples(
        queries.load(spark, medium_tables, "conversations")
    )
    assert not uses_python_udf(audit_df)
    assert_matches_sql(
        audit_df.drop("formatted_chars"), queries.CHAT_DIGESTS_SQL, medium_tables
    )
