import os

from tallyframe.operators.words import initial_histogram, tokenize
from tallyframe.sinks.commits import AppendTable
from tallyframe.sources.lines import read_lines, read_numbered_lines, read_line_stream
from tallyframe.streaming.batches import start
from tests.helpers import to_multiset, create_df, override_spark_conf, write_files


def test_reads_subdirectories_only_when_recursive(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.txt": "one\rline\n\n", "deep/er/b.txt": "two"}
    )
    assert to_multiset(read_lines(spark, input_dir).select("line")) == to_multiset(
        [("one\rline",), ("",)]
    )
    assert (
        read_lines(spark, [input_dir, f"{input_dir}/a.txt"], recursive=True).count()
        == 5
    )


def test_lines_are_numbered_across_splits(spark, tmp_path):
    files = {
        "in/big a+b.txt": [f"line {n}" for n in range(3000)],
        "in/big/b.txt": ["x", "", "x"],
    }
    write_files(tmp_path, {name: "\n".join(lines) for name, lines in files.items()})
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        numbered_lines = read_numbered_lines(spark, f"{tmp_path}/in", recursive=True)
    assert to_multiset(numbered_lines) == to_multiset(
        (name.removeprefix("in/"), line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    )


def test_file_matched_by_two_paths_is_numbered_twice(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "x\ny"})
    numbered_lines = read_numbered_lines(spark, [input_dir, f"{input_dir}/a.csv"])
    assert to_multiset(numbered_lines) == to_multiset(
        [("a.csv", 1, "x"), ("a.csv", 2, "y")] * 2
    )


def test_empty_files_have_no_numbered_lines(spark, tmp_path):
    assert (
        read_numbered_lines(spark, write_files(tmp_path, {"a.txt": ""})).collect() == []
    )


def test_stream_reads_each_file_once_regardless_of_age(spark, tmp_path):
    sink = AppendTable(spark, f"{tmp_path}/seen", "line string")

    def process_available_files():
        stream = read_line_stream(
            spark, [f"{tmp_path}/x", f"{tmp_path}/y"], files_per_batch=1
        )
        start(stream, sink.append, f"{tmp_path}/checkpoint", None).awaitTermination()

    write_files(tmp_path, {"x/1.txt": "a", "x/sub/2.txt": "b", "y/1.txt": "a"})
    process_available_files()
    write_files(tmp_path, {"y/old.txt": "c"})
    os.utime(tmp_path / "y/old.txt", (1e9, 1e9))
    process_available_files()
    assert sorted(row.line for row in sink.read().collect()) == ["a", "a", "b", "c"]
    assert sink.versions() == [0, 1, 2]


def test_tokenize_preserves_order_and_duplicates(spark):
    lines = create_df(spark, [("hello world hello you",)], "line string")
    assert tokenize(lines).collect() == [
        (0, "hello"),
        (1, "world"),
        (2, "hello"),
        (3, "you"),
    ]
    assert dict(initial_histogram(lines).collect()) == {"h": 2, "w": 1, "y": 1}


def test_tokenize_splits_on_only_five_delimiters(spark):
    lines = create_df(
        spark,
        [(" a\tb\x0bc d\xa0e\f😀x \r\nŽofie ",), (None,), (" \t ",)],
        "line string",
    )
    words = [row.token for row in tokenize(lines).collect()]
    assert words == ["a", "b\x0bc", "d\xa0e", "😀x", "Žofie"]
    assert dict(initial_histogram(lines).collect()) == dict.fromkeys("abd😀Ž", 1)
