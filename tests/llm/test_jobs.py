import zlib

import pytest

from quayline.cli import main
from quayline.llm import jobs
from quayline.llm.__main__ import CATALOG
from quayline.llm.corpus import read_table
from tests.llm.corpora import make_docs_df, edge_case_rows


@pytest.mark.parametrize(
    "job, table, key",
    [
        ("chat_texts", "conversations", "conv_id"),
        ("document_fingerprints", "documents", "doc_id"),
    ],
)
def test_job_runs_from_cli(spark, sample, tmp_path, job, table, key):
    main([job, sample, f"--result={tmp_path}/result"], CATALOG)
    output_df = spark.read.parquet(f"{tmp_path}/result").select(key)
    assert sorted(output_df.collect()) == sorted(
        set(read_table(spark, sample, table).select(key).collect())
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"], CATALOG)
    assert CATALOG.keys() <= set(capsys.readouterr().out.split())


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    for doc_id, held_out in (
        make_docs_df(spark, edge_case_rows())
        .select("doc_id", jobs.held_out(4))
        .collect()
    ):
        assert held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        )
