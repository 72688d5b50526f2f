import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from routeloom.llm import cli


def test_job_applies_options_and_does_not_overwrite_output(spark, corpus_dir, tmp_path):
    command = ["shard_documents", corpus_dir, str(tmp_path / "report"), "--shards", "3"]
    cli.main(command)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    report = pq.read_table(tmp_path / "report")
    assert set(report["shard"].to_pylist()) == {0, 1, 2}
    assert len(report) == len(pq.read_table(f"{corpus_dir}/documents.parquet"))


def test_help_lists_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "secrets_report Where each document holds secrets" in help_text
    assert all(job.__name__ in help_text for job in cli.JOBS)
