"""Tests for the report CLI, using a synthetic corpus with deliberately invalid UTF-8."""

import pytest

from dockclock.llm.__main__ import main
from tests.support import column


def test_writes_report(spark, tmp_path):
    query = "VALUES (1L, string(X'61FF62')), (2L, 'A\ufffdb'), (3L, 'other') AS docs (doc_id, text)"
    spark.sql(query).write.parquet(f"{tmp_path}/documents.parquet")
    main(["simhash_groups", "--data", str(tmp_path), "--out", f"{tmp_path}/groups"])
    groups = column(
        spark.read.parquet(f"{tmp_path}/groups"), "component_id", by="doc_id"
    )
    assert groups == {1: 1, 2: 1, 3: 3}


def test_model_based_report_requires_examples_option(capsys):
    with pytest.raises(SystemExit):
        main(["secret_report", "--data", "data", "--out", "out"])
    assert "needs --examples" in capsys.readouterr().err
