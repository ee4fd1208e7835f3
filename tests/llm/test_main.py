"""Tests for the corpus jobs CLI."""

from __future__ import annotations

from parcelflow.llm.__main__ import main
from tests.llm.support import write_corpus
from tests.support import collect_by_key


def test_job_writes_result(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, pages=[(1, "http://a.net/es/")])
    output_path = str(tmp_path / "verdicts")
    main(["url_verdicts", "--input", data_dir, "--result", output_path])
    assert collect_by_key(spark.read.parquet(output_path), "page_id", "verdict") == {
        1: "block"
    }
