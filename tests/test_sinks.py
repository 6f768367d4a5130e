"""Test stored tables, report files and the checkpoint directory."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.support.compare import collect_sorted_tuples
from tieout.files import TaskFolder
from tieout.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path
from tieout.sinks import stored_table
from tieout.sinks.report_files import write_reports
from tieout.sinks.stored_table import StoredTable


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"select string(k) k, int(v) v from values {values} as t(k, v)"
    )


@pytest.mark.parametrize("partition_by", [[], ["k"]])
def test_replace_upserts_and_deletes_by_key(spark, rows, out_dir, partition_by):
    table = StoredTable(spark, out_dir, ["k"], partition_by)
    table.replace(rows("('a', 1), ('a', 2), ('b', 3), ('c', 4), (null, 5)"))
    snapshot = table.read()
    table.replace(rows("('a', 6), ('d', 7), (null, 8)"), keys=rows("('b', 0)"))
    table.remove(rows("('d', 0)"))
    table.append(rows("('a', 9), ('b', 10)"), batch=0)
    expected = [("a", 6), ("a", 9), ("b", 10), ("c", 4), (None, 8)]
    assert collect_sorted_tuples(StoredTable(spark, out_dir).read()) == expected
    assert snapshot.count() == 5 and collect_sorted_tuples(snapshot)[0] == ("a", 1)

    StoredTable(spark, out_dir).compact()
    assert collect_sorted_tuples(table.read()) == expected
    assert all("write=000000005" in file for file in table.read().inputFiles())


def test_failed_write_leaves_table_unchanged(spark, rows, out_dir):
    table = StoredTable(spark, out_dir, ["k"])
    table.replace(rows("('a', 1)"), through="April")
    failing_keys = spark.range(1).selectExpr(
        "string(raise_error('stopped by the test')) as k"
    )
    with pytest.raises(PySparkException, match="stopped by the test"):
        table.replace(rows("('a', 2)"), failing_keys, through="May")
    assert collect_sorted_tuples(table.read()) == [("a", 1)] and table.progress() == {
        "through": "April"
    }
    table.replace(rows("('b', 3)"))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 3)]


def test_append_is_idempotent_per_batch_id(spark, rows, out_dir):
    table = StoredTable(spark, out_dir)
    for batch_id in (0, 0, 1, 0):
        table.append(rows(f"('a', {batch_id})"), batch=batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 0), ("a", 1)]


def test_table_key_cannot_be_changed(spark, rows, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out_dir).read()
    StoredTable(spark, out_dir, ["k"]).replace(rows("('a', 1)"))
    for other_key in (["v"], []):
        with pytest.raises(ValueError, match="another key"):
            StoredTable(spark, out_dir, other_key).replace(rows("('a', 1)"))


def test_auto_compaction_limits_directory_count(spark, rows, out_dir, monkeypatch):
    monkeypatch.setattr(stored_table, "_FOLDERS_PER_MERGE", 2)
    table = StoredTable(spark, out_dir, ["k"])
    expected = {"0": 0, "1": 0, "gone": 0, "stays": 0}
    table.replace(rows(", ".join(map(str, expected.items()))))
    table.remove(rows(f"('gone', {expected.pop('gone')})"))
    for batch_id in range(2, 10):
        expected[str(batch_id % 3)] = batch_id
        table.replace(rows(f"({batch_id % 3}, {batch_id})"), batch=batch_id)
        directories = {
            Path(file).parent for file in table.read().inputFiles() if "/rows/" in file
        }
        assert len(directories) == 1 + batch_id.bit_count()
    assert collect_sorted_tuples(table.read()) == sorted(
        expected.items()
    ) and table.has_batch(9)


def test_appended_batches_are_compacted_into_nine_directories(spark, rows, out_dir):
    table = StoredTable(spark, out_dir)
    for batch_id in range(51):
        table.append(rows(f"('a', {batch_id})"), batch=batch_id)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 9
    assert collect_sorted_tuples(table.read()) == [
        ("a", batch_id) for batch_id in range(51)
    ]


def test_multipart_report_is_written_atomically_as_one_file(spark, out_dir):
    def write_report(line_count: int, line_expr: str = "string(id)") -> None:
        lines_df = spark.range(1, line_count + 1, numPartitions=3).selectExpr(
            "'../a b' as shop", "id as line_no", f"{line_expr} as line"
        )
        scopes_df = spark.sql("select '../a b' as shop")
        write_reports(lines_df, scopes_df, out_dir, "long", lines_per_part=3)

    def read_report() -> str:
        [file] = Path(out_dir, "long").iterdir()
        assert file.name == "shop=..%2Fa+b.txt"
        return file.read_text()

    for line_count in (7, 3, 6):
        write_report(line_count)
        assert read_report() == "".join(
            f"{line_no}\n" for line_no in range(1, line_count + 1)
        )

    def fail_on_third_part(folder, path):
        if path.endswith("/3"):
            raise ConnectionError("stopped by the test")
        return original_replacing(folder, path)

    original_replacing = TaskFolder.replacing
    previous_report = read_report()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TaskFolder, "replacing", fail_on_third_part)
        with pytest.raises(PySparkException, match="stopped by the test"):
            write_report(8, "'new'")
    assert read_report() == previous_report


def test_report_lines_are_grouped_by_scope_across_arrow_batches(
    spark, out_dir, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    scopes_df = spark.range(20).toDF("shop")
    lines_df = scopes_df.selectExpr(
        "shop", "explode(sequence(0, shop)) as line_no"
    ).where("line_no > 0")
    scope_subset_df = scopes_df.where("shop < 10")
    write_reports(
        lines_df.selectExpr("*", "string(line_no) as line"),
        scope_subset_df,
        out_dir,
        "count",
    )
    for shop in range(20):
        text = Path(out_dir, f"count/shop={shop}.txt").read_text()
        assert text.split() == [str(line_no) for line_no in range(1, shop + 1)]


def test_reports_are_complete_after_task_retry(spark, out_dir, monkeypatch):
    original_replacing = TaskFolder.replacing

    @contextmanager
    def fail_on_first_attempt(folder, path):
        with original_replacing(folder, path) as file:
            if TaskContext.get().attemptNumber() == 0 and path.endswith("=7.txt"):
                file.write(b"half a li")
                raise ConnectionError("stopped by the test")
            yield file

    monkeypatch.setattr(TaskFolder, "replacing", fail_on_first_attempt)
    scopes_df = spark.range(40).toDF("shop")
    lines_df = scopes_df.selectExpr("shop", "1 as line_no", "'whole' as line")
    write_reports(lines_df, scopes_df, out_dir, "retried")
    assert [file.read_text() for file in Path(out_dir).glob("retried/*.txt")] == [
        "whole\n"
    ] * 40
    assert [file.read_text() for file in Path(out_dir).glob("retried/.*")] == [
        "half a li"
    ]


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({CHECKPOINT_SETTING: tmp_path})
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
