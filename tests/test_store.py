"""Tests for the versioned store and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.making import create_df
from tillhouse.sources import store as store_module
from tillhouse.sources.scratch import (
    distilled,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from tillhouse.sources.store import Append, Create, Replace, Store, Upsert


def test_commit_is_atomic(spark, tmp_path):
    root = tmp_path / "a store"
    Store(spark, root).commit(
        Replace("a", spark.range(1)), Replace("b", spark.range(1))
    )
    failing_df = spark.range(2).selectExpr("bigint(raise_error('stopped')) AS id")
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        Store(spark, root).commit(
            Replace("a", spark.range(5)), Replace("b", failing_df)
        )
    assert collect_sorted_rows(Store(spark, root).read("a")) == [(0,)]


def test_reader_is_isolated_from_staged_writes_and_later_commits(spark, tmp_path):
    writer = Store(spark, tmp_path)
    writer.commit(Replace("a", spark.range(1)))
    writer.stage(Append("a", spark.range(1, 2)))
    reader = Store(spark, tmp_path)
    writer.commit()
    assert collect_sorted_rows(reader.read("a")) == [(0,)]
    reader.refresh()
    assert collect_sorted_rows(reader.read("a")) == [(0,), (1,)]


def test_rejects_concurrent_writer_and_mismatched_job_type(spark, tmp_path):
    first_writer = Store(spark, tmp_path, "shop")
    second_writer = Store(spark, tmp_path, "shop")
    first_writer.commit(Create("a", "id BIGINT"))
    with pytest.raises(FileExistsError):
        second_writer.commit(Create("b", "id BIGINT"))
    with pytest.raises(ValueError, match="output of 'shop'"):
        Store(spark, tmp_path, "reports")


def test_merging_and_compaction_preserve_upserts_and_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    store, rng = Store(spark, tmp_path), Random(2)
    expected = dict.fromkeys(range(6), -1)
    store.commit(
        Replace("keyed", create_df(spark, "id INT, value INT", expected.items()))
    )
    for step in range(7):
        rows = [(key, step, rng.random() < 0.4) for key in rng.sample(range(9), 3)]
        updates_df = create_df(spark, "id INT, value INT, deleted BOOLEAN", rows)
        store.commit(
            Upsert("keyed", updates_df, ["id"]),
            Append("log", spark.range(step, step + 1)),
        )
        for key, value, deleted in rows:
            expected[key] = None if deleted else value

    def assert_contents(num_folders: int) -> None:
        reopened = Store(spark, tmp_path)
        assert dict(collect_sorted_rows(reopened.read("keyed"))) == {
            k: v for k, v in expected.items() if v is not None
        }
        keys_df = create_df(spark, "id INT", [(key,) for key in range(4)])
        assert collect_sorted_rows(
            reopened.read("keyed", keys_df)
        ) == collect_sorted_rows(reopened.read("keyed").filter("id < 4"))
        assert collect_sorted_rows(reopened.read("log")) == [
            (step,) for step in range(7)
        ]
        assert len(reopened.folders("log")) == num_folders

    assert_contents(num_folders=3)
    store.compact()
    assert_contents(num_folders=1)


def test_widens_integer_types_and_rejects_other_schema_changes(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(Replace("a", create_df(spark, "n SMALLINT", [(1,)])))
    store.commit(Append("a", create_df(spark, "n INT", [(70_000,)])))
    assert collect_sorted_rows(store.read("a")) == [(1,), (70_000,)]
    with pytest.raises(ValueError, match="is int, not string"):
        store.commit(Append("a", create_df(spark, "n STRING", [("1",)])))
    with pytest.raises(ValueError, match="lack the column 'n'"):
        store.commit(Append("a", spark.range(1)))
    with pytest.raises(ValueError, match=r"has no columns \['id'\]"):
        store.commit(Append("a", spark.range(1).selectExpr("id", "1 AS n")))


def test_date_range_read_prunes_month_partitions(spark, tmp_path):
    days = [(date(2023, 4, 30),), (date(2023, 5, 1),), (date(2023, 5, 2),)]
    store = Store(spark, tmp_path)
    store.commit(Replace("a", create_df(spark, "day DATE", days), monthly_by="day"))
    (april_file,) = Path(store.folders("a")[0]).glob("month=202304/*.parquet")
    april_file.write_text("not Parquet, so reading it would fail")
    assert (
        collect_sorted_rows(
            store.read("a", between=(date(2023, 5, 2), date(2023, 6, 9)))
        )
        == days[2:]
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def input_file_exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        inner_df = materialize(spark.range(1))
        assert spark.conf.get("spark.checkpoint.dir") in inner_df.inputFiles()[0]
    assert input_file_exists(outer_df) and not input_file_exists(inner_df)


def test_distilled_removes_intermediate_files_and_preserves_config(spark):
    def compute_total():
        intermediate_dfs.append(materialize(spark.range(5)))
        return distilled(spark, lambda: intermediate_dfs[0].repartition(2)).agg(
            F.sum("id")
        )

    intermediate_dfs = []
    original_conf = spark.conf.getAll
    assert collect_sorted_rows(distilled(spark, compute_total)) == [(10,)]
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()
    assert spark.conf.getAll == original_conf


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_join_with_upserted_table_can_be_reused_in_new_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, tmp_path)
    df = session.range(100).selectExpr("id", "id AS value")
    store.commit(Replace("a", df))
    for _ in range(2):
        store.commit(Upsert("a", df.filter("id < 5"), ["id"]))

    matched_df = (
        session.range(50).repartition(3).join(store.read("a"), "id", "left_semi")
    )
    union_df = matched_df.filter(
        F.col("id") > matched_df.agg(F.min("id")).scalar()
    ).union(matched_df)
    assert len(union_df.collect()) == 99
