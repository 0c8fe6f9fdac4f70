import pytest

from earshot import cli
from earshot.jobs import discover_jobs
from earshot.sources.store import Store


def test_job_runs_with_options_and_saves_result(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["top_terms", sample_dir, "--n", "3", "--save", str(tmp_path)]) == 0
    assert "mean_weight" in capsys.readouterr().out
    assert Store(spark, tmp_path).read("top_terms").count() == 3


def test_invalid_input_exits_with_error_message_instead_of_traceback(
    spark, tmp_path, capsys
):
    assert cli.main(["known_entities", str(tmp_path)]) == 2
    assert "Cannot read" in capsys.readouterr().err


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in discover_jobs())
    for name in discover_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out
