from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockpot.cli.commands import COMMANDS
from stockpot.cli.main import main, parse_arguments
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    feed_line,
    json_line,
    record,
    write_tables,
)

REPO_ROOT = Path(__file__).parents[1]
TOFU = {"ingredients": "Tofu", "cook_time": "PT45M"}


def test_option_precedence_is_cli_then_settings_file_then_defaults():
    settings_file = str(REPO_ROOT / "settings.example.toml")
    options, settings = parse_arguments(
        ["run", "--settings", settings_file, "--keyword=ham", "--run-date=2019-12-01"]
    )
    assert (options.keyword, options.run_date) == ("ham", date(2019, 12, 1))
    assert (options.root, options.max_corrupted_percent) == ("hdfs:///data/recipes", 25)
    assert settings.spark["spark.sql.shuffle.partitions"] == 8000


@pytest.mark.parametrize(
    "text",
    ["[options]\nkeywrod = 'x'", "[sparc]", "[spark]\nspark.master = 'yarn'", "root ="],
)
def test_rejects_invalid_settings_file(tmp_path, capsys, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit):
        parse_arguments(
            ["run", "--root", "anywhere", "--settings", str(tmp_path / "settings.toml")]
        )
    assert "settings.toml" in capsys.readouterr().err


def test_help_and_readme_list_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in COMMANDS if name not in help_text or f"`{name}`" not in readme
    ] == []


@pytest.mark.usefixtures("spark")
def test_run_command_prints_report(tmp_path, capsys):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "recipes.json").write_text(json_line(**TOFU))
    main(["run", "--root", str(tmp_path), "--keyword", "tofu"])
    assert "medium|45.0" in capsys.readouterr().out.replace(" ", "")


def test_batch_job_writes_output(spark, tmp_path):
    data_dir = write_tables(tmp_path, recipe_archive=[record(1, **TOFU), record(2)])
    output_dir = str(tmp_path / "share")
    main(
        [
            "ingredient_share",
            "--data-dir",
            data_dir,
            "--keyword",
            "TOFU",
            "--output",
            output_dir,
        ]
    )
    assert_same_rows(spark.read.parquet(output_dir), [(2, 1, 50)])


def test_streaming_job_reads_input_paths(spark, tmp_path):
    lines_dir, archive_path, job_dir, output_dir = (
        tmp_path / name for name in ("lines", "archive.parquet", "job", "statuses")
    )
    lines_dir.mkdir()
    pq.write_table(
        make_arrow_table("feed_lines", [feed_line(7, json_line(url="a", **TOFU))]),
        lines_dir / "1.parquet",
    )
    pq.write_table(
        make_arrow_table("recipe_archive", [record(1, url="a")]), archive_path
    )
    input_args = [f"--lines={lines_dir}", f"--archive={archive_path}"]
    main(
        [
            "compare_with_archive",
            *input_args,
            f"--folder={job_dir}",
            f"--output={output_dir}",
        ]
    )
    assert_same_rows(spark.read.parquet(str(output_dir)), [(7, "a", "changed", 1, 45)])
