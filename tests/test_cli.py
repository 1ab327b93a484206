import pandas as pd
import pytest

from rankcast import cli
from rankcast.plans.registry import discover_jobs
from tests.helpers import read_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setattr(cli, "release_scratch", lambda session: None)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_run_writes_side_outputs_and_result(tiny, tmp_path):
    cli.main(
        [
            "run",
            "modal_site_by_country",
            "--input",
            tiny,
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    result = pd.concat(
        pd.read_csv(part_file) for part_file in tmp_path.glob("result/*.csv")
    )
    assert len(result) == len(pd.read_parquet(tmp_path / "usual_sites")) > 0


def test_workflow_stops_after_requested_stage(tiny, tmp_path, capsys):
    path_args = ["--input", tiny, "--output", str(tmp_path)]
    cli.main(
        ["workflow", *path_args, "--run-name", "trial", "--stop-after", "cleaning"]
    )
    assert [stage.name for stage in (tmp_path / "trial").iterdir()] == ["cleaning"]
    assert "train_cleaned" in capsys.readouterr().out


def test_trains_on_selected_features_and_ranks_with_saved_model(tiny, tmp_path):
    (tmp_path / "features.json").write_text('["price_usd", "click_prob"]')
    train_args = [
        "--ranker",
        "forest",
        "--features",
        f"{tmp_path}/features.json",
        "--set",
        "trees=3",
    ]
    cli.main(["train", "--input", tiny, "--output", f"{tmp_path}/model", *train_args])
    cli.main(
        [
            "rank",
            "--input",
            tiny,
            "--output",
            f"{tmp_path}/ranked",
            "--model",
            f"{tmp_path}/model",
        ]
    )
    assert len(pd.read_parquet(tmp_path / "model/model/trees")) == 3
    assert len(pd.read_parquet(tmp_path / "ranked/ranking")) == len(
        read_table(tiny, "score_impressions")
    )
