"""Tests for versioned output, persistent tables and scratch storage."""

import pytest
from pyspark.errors import PySparkException

from quayline import OutputFolder, Tables
from quayline.operators.scratch import new_scratch_folder, materialize, scratch_scope
from quayline.sinks.publishing import publish
from tests.compare import assert_same_rows


def test_failed_commit_publishes_no_tables(spark, tmp_path):
    out = OutputFolder(spark, tmp_path)
    out.commit(header=spark.range(1), lines=spark.range(2))
    with pytest.raises(PySparkException):
        out.commit(
            header=spark.range(5), lines=spark.range(1).selectExpr("id div 0 AS id")
        )
    assert (out.read("header").count(), out.read("lines").count()) == (1, 2)
    out.commit(header=spark.range(3), lines=out.read("lines"))
    assert (out.read("header").count(), out.read("lines").count()) == (3, 2)
    with pytest.raises(FileNotFoundError):
        out.read("head")


def test_committed_version_is_readable_as_job_source(spark, sample, tmp_path):
    out = OutputFolder(spark, tmp_path)
    cruises_df = Tables(spark, sample).cruise
    out.commit(cruise=cruises_df)
    assert_same_rows(Tables(spark, tmp_path / out.current()).cruise, cruises_df)


def test_publish_is_idempotent_and_readable_with_plain_spark(spark, tmp_path):
    def publish_and_list_files(rows):
        publish(
            spark,
            tmp_path,
            first=spark.range(2),
            second=spark.createDataFrame(rows, "a int, b int"),
        )
        current_version = spark.read.text(f"{tmp_path}/CURRENT").first()[0]
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{current_version}/second.parquet"), rows
        )
        return set(tmp_path.rglob("*"))

    files = publish_and_list_files([(1, None), (2, 2)])
    assert publish_and_list_files([(2, 2), (1, None)]) == files
    assert publish_and_list_files([(2, 2), (None, 1)]) > files


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_df = materialize(session.range(3))
    paths_before = set(tmp_path.iterdir())
    with scratch_scope(session):
        assert materialize(session.range(5)).count() == 5
        assert len(set(tmp_path.iterdir())) == 2
    assert set(tmp_path.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(type(session.conf), "get", lambda *_: None)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(session, "scratch")
