from __future__ import annotations

from pathlib import Path

import pytest

from rentloom.cli import find_jobs, main
from tests.helpers import read_csv_lines, read_rows


def test_list_shows_jobs_with_descriptions(capsys):
    main(["list"])
    jobs = dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    assert jobs["rent_by_zone"].startswith("Median rent")
    assert "stream_score_listings" in jobs and "prepare" not in jobs


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert [name for name in find_jobs() if f"`{name}`" not in job_docs] == []


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "rent_by_planet", "--data", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_run_writes_report_to_output_dir(spark, market_dir, tmp_path, capsys):
    main(["run", "kitchen_totals", "--data", market_dir, "--output", str(tmp_path)])
    assert "kitchen_nook" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "kitchen_totals")).count() == 12


def test_trains_on_and_scores_external_feature_files(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        "w,contract_Long,y\n" + "1,True,900\n1,False,2500\n" * 40
    )
    (tmp_path / "test.csv").write_text(
        "contract_Long,contract_long\nFalse,True\nTrue,False\n"
    )
    args = ["--output", str(tmp_path)]
    trees_path = str(tmp_path / "best_model/trees")
    main(
        [
            "train-files",
            "--features",
            str(tmp_path / "train.csv"),
            "--round-limit",
            "25",
            *args,
        ]
    )
    main(
        [
            "price-files",
            "--features",
            str(tmp_path / "test.csv"),
            "--trees",
            trees_path,
            *args,
        ]
    )
    high, low = (
        float(line)
        for lines in read_csv_lines(tmp_path / "prices")
        for line in lines[1:]
    )
    assert 900 <= low < 1200 and 2100 < high <= 2500


def test_pipeline_stages_run_individually(spark, market_dir, tmp_path):
    output_args = ["--output", str(tmp_path)]
    main(["prepare", "--data", market_dir, *output_args])
    main(["train", "--round-limit", "3", *output_args])
    main(["price", *output_args])
    n_prices = sum(len(lines) - 1 for lines in read_csv_lines(tmp_path / "prices"))
    assert n_prices == len(read_rows(market_dir, "test_raw"))
