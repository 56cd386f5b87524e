"""End-to-end tests for the CLI commands."""

import pytest

from stackquarry.cli import FILE_JOBS, main
from stackquarry.registry import get_all_queries
from stackquarry.sources.tables import read_table


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= {
        *get_all_queries(),
        *(job.__name__ for job in FILE_JOBS),
    }


@pytest.mark.usefixtures("spark")
def test_stream_table_is_readable_only_after_stream_runs(awkward_dir, tmp_path, capsys):
    with pytest.raises(FileNotFoundError):
        main(["read_stream_table", str(tmp_path)])
    main(
        [
            "stream_testing_adoption",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    assert "AWS CDK" not in capsys.readouterr().out
    main(["read_stream_table", str(tmp_path)])
    assert "AWS CDK" in capsys.readouterr().out
