import pytest

from stopwise import cli
from stopwise.jobs import JOBS
from stopwise.sources.tables import read_published


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_prints_and_publishes_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(["class_pareto", tiny_dir, "--out", str(tmp_path)])
    assert "cum_share" in capsys.readouterr().out
    assert read_published(spark, f"{tmp_path}/results/class_pareto").count() > 5
