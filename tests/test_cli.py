"""Tests that the CLI exposes every plan and its settings."""

import pytest

from tuneprep import cli
from tuneprep.plans import generation, training
from tuneprep.settings import Sampling


@pytest.mark.parametrize(
    "command", [[], *([name] for name in cli.discover_plans())], ids=" ".join
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: tuneprep" in capsys.readouterr().out


def test_options_populate_settings_objects():
    args = cli.build_parser().parse_args(
        ["evaluate_model", "tables", "--top-k", "5", "--n-examples", "9"]
    )
    assert cli.build_plan_kwargs(generation.evaluate_model, vars(args)) == {
        "data_dir": "tables",
        "output": None,
        "model": None,
        "sampling": Sampling(top_k=5),
        "n_examples": 9,
        "system_prompt": None,
        "template": None,
        "adapter_dir": None,
        "training_set": None,
    }


def test_required_arguments_are_parsed_with_correct_types():
    args = cli.build_parser().parse_args(
        ["resume_packed_epoch", "prepared", "25", "--checkpoint-every", "10"]
    )
    kwargs = cli.build_plan_kwargs(training.resume_packed_epoch, vars(args))
    assert (kwargs["stopped_in"], kwargs["schedule"].checkpoint_every) == (25, 10)


def test_save_option_writes_plan_output(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "rows_at",
            awkward_dir,
            "--positions",
            "1",
            "2",
            "--save",
            str(tmp_path / "rows"),
        ]
    )
    assert {
        row.position for row in spark.read.parquet(str(tmp_path / "rows")).collect()
    } == {1, 2}
