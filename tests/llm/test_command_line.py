import pytest

from stopwise.llm.__main__ import JOBS, main
from stopwise.sources.tables import read_published
from tests.llm.support import documents


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_job_prints_and_publishes_result(spark, tmp_path, capsys):
    documents(spark, [(1, "a"), (2, "b"), (3, "a")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["exact_copies", str(tmp_path), "--out", f"{tmp_path}/out"])
    assert "keep_id" in capsys.readouterr().out
    result = read_published(spark, f"{tmp_path}/out/results/exact_copies")
    assert dict(result["doc_id", "keep_id"].collect()) == {1: 3, 2: 2, 3: 3}


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="table documents not found"):
        main(["near_copies", str(tmp_path)])
