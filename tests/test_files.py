"""Tests for text input, CSV output, publishing, keyed tables and scratch space."""

import csv
import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starcast.plans import loading, scores
from starcast.session import session_settings
from starcast.sources import scratch
from starcast.sources.filesystem import Location
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.outputs import publish_table
from tests.support import collect_sorted_rows, write_tables


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(F.raise_error("stopped on purpose").isNull())


def test_rejected_lines_are_written_to_separate_status_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", rating_lines=[("a,b,c",), ("u,b,4",), ("u,b,?",)]
    )
    loading.load_rating_csv(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/status=ok"), "seq", "stars"
    ) == [(2, 4.0)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/status=bad_stars")
    assert collect_sorted_rows(rejected_df, "seq", "raw_line") == [(3, "u,b,?")]


def test_export_is_sorted_across_files_and_overwrites_previous_export(
    spark, tmp_path, small_dir
):
    output_dir = tmp_path / "export"
    previous_data_dir = write_tables(
        tmp_path / "earlier", past_scores=[("retired", "u", "b", 1.0)]
    )
    scores.export_sorted_scores(spark, previous_data_dir, str(output_dir))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_df = scores.export_sorted_scores(spark, small_dir, str(output_dir))
    assert sorted(path.name for path in output_dir.glob("scorer=*")) == [
        "scorer=cf",
        "scorer=model",
    ]

    part_files = sorted(output_dir.glob("scorer=cf/*.csv"))
    rows_per_file = [
        list(csv.reader(part_file.read_text().splitlines())) for part_file in part_files
    ]
    assert len(rows_per_file) > 1
    assert all(
        rows[0] == ["user_id", "business_id", "prediction"] for rows in rows_per_file
    )
    pairs = [tuple(row[:2]) for rows in rows_per_file for row in rows[1:]]
    assert pairs == sorted(pairs)
    numbered_rows = collect_sorted_rows(
        exported_df.filter("scorer = 'cf'"), "line_no", "user_id", "business_id"
    )
    assert numbered_rows == [
        (line_no, *pair) for line_no, pair in enumerate(pairs, start=1)
    ]


def test_evaluation_reads_columns_by_position_and_skips_headers(spark, tmp_path):
    truth_lines = [
        "who,what,rating",
        *(f"u{i},b,5" for i in range(6)),
        "who,what,rating",
        "u0,b",
    ]
    prediction_lines = [
        f"u{i},b,{prediction}" for i, prediction in enumerate([5, 4.5, 4, 3, 2, 1, 3])
    ]
    (tmp_path / "truth.csv").write_text("\n".join(truth_lines))
    (tmp_path / "scores.csv").write_text(
        "\r\n".join(["who,what,x", *prediction_lines, "who,what,x"])
    )
    report_df = scores.evaluate_files(
        spark, f"{tmp_path}/truth.csv", f"{tmp_path}/scores.csv"
    )
    assert collect_sorted_rows(
        report_df, "bucket", "n_errors", "n_matched", F.round("rmse", 6)
    ) == [(bucket, count, 6, 2.245366) for bucket, count in enumerate([2, 1, 1, 1, 1])]


def test_evaluation_keeps_padded_lines_and_headerless_part_files(spark, tmp_path):
    files = {
        "truth/a": "who,what,stars\nu1,b,5\n  u2,b,5\t\n",
        "truth/b": "u3,b,5\n",
        "scores/a": "who,what,guess\nu1,b,5\n",
        "scores/b": "u2,b,5\nu3,b,2\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    row = scores.evaluate_files(
        spark, f"{tmp_path}/truth", f"{tmp_path}/scores"
    ).first()
    assert (row.n_matched, row.rmse) == (3, pytest.approx(3**0.5))


def test_failed_first_run_publishes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_table(make_failing_df(spark.range(9)), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_publish_interrupted_between_moves_restores_previous_output(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "out")
    original_move = Location.move_to
    publish_table(spark.range(3), path)

    def exit_on_staged_move(source, target):
        if source.parent.name == "_staged":
            raise SystemExit
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", exit_on_staged_move)
    with pytest.raises(SystemExit):
        publish_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 3


def test_drop_materialized_deletes_only_scratch_tables(spark, tmp_path):
    df = spark.range(4)
    tables = scratch.materialize(df, "own"), publish_table(df, tmp_path / "theirs")
    files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
    scratch.drop_materialized(*tables)
    assert [file.exists() for file in files] == [False, True]


def test_failed_run_preserves_published_output(spark, tmp_path):
    path = str(tmp_path / "out")
    publish_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_table(make_failing_df(spark.range(9)), path)
    assert spark.read.parquet(path).count() == 3
    assert publish_table(spark.range(5), path).count() == 5
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert list(backup_dir.glob("part-*"))


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_publish_never_overwrites_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_keyed_table_upserts_and_deletes_match_dict_across_compaction(spark, tmp_path):
    def make_updates_df(keys, value):
        return spark.range(keys.start, keys.stop).withColumn(
            "value", F.lit(value).cast("string")
        )

    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=3)
    expected = {}
    assert not table.exists()
    batches = [
        (range(6), "a", 9),
        (range(4, 8), None, 0),
        (range(1), "c", 5),
        (range(7, 9), "d", 4),
    ]
    for keys, value, deleted_key in [*batches, (range(5, 6), "e", 1)]:
        table.upsert(
            make_updates_df(keys, value),
            removed=spark.range(deleted_key, deleted_key + 1),
        )
        expected.update(dict.fromkeys(keys, value))
        expected.pop(deleted_key, None)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len(table.unused_folders()) == len(batches)

    with pytest.raises(Exception, match="stopped on purpose"):
        table.upsert(make_failing_df(make_updates_df(range(20), "never")))
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with scratch.scratch_scope(spark):
                files = scratch.materialize(spark.range(4), "numbers").inputFiles()
                assert all(
                    tmp_path in Path(urlparse(file).path).parents for file in files
                )
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
