from pathlib import Path

import pytest

from footfall.catalog import all_jobs
from footfall.cli import build_parser, run
from tests.made_up import make_bot_events, with_sequential_ids, write_tables


@pytest.mark.parametrize("name", all_jobs())
def test_every_job_is_documented_in_help_and_readme(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert all_jobs()[name].__doc__.partition("\n")[0] in capsys.readouterr().out
    assert f"`{name}`" in (Path(__file__).parents[1] / "README.md").read_text("utf-8")


def test_help_lists_all_jobs():
    assert all_jobs().keys() <= set(build_parser().format_help().split())


@pytest.mark.parametrize("options", [[], ["--run-date", "2025-06-31"]])
def test_refresh_requires_valid_run_date(options, capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["week_refresh", "--data", "anywhere", *options])
    assert "--run-date" in capsys.readouterr().err


def test_run_passes_options_to_job_and_writes_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, weblog=with_sequential_ids(make_bot_events("10.0.0.9", 3, 2))
    )
    output_dir = tmp_path / "bots"
    options = [
        *"--min-page-views 3 --min-purchases 2 --format csv --option sep=;".split(),
        "--output",
        str(output_dir),
    ]
    run(
        spark,
        build_parser().parse_args(["bot_ips_by_day", "--data", data_dir, *options]),
    )
    [part_file] = output_dir.glob("part-*")
    assert part_file.read_text().split() == [
        "agg_date;ip;page_view_count;purchase_count",
        "2025-06-27;10.0.0.9;3;2",
    ]
