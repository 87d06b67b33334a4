"""Test that the corpus plans are exposed as standard CLI commands."""

import pytest

from tuneprep import cli
from tuneprep.llm import plans
from tuneprep.llm.minhash import MinHashConfig


@pytest.mark.parametrize("name", cli.discover_plans([plans]))
def test_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"], [plans])
    assert (
        "crawl_dir" if name == "crawl_derivatives" else "data_dir"
    ) in capsys.readouterr().out


def test_options_populate_config():
    args = cli.build_parser([plans]).parse_args(
        ["near_duplicate_classes", "in", "--threshold", "1", "--no-fold-case"]
    )
    plan_kwargs = cli.build_plan_kwargs(plans.near_duplicate_classes, vars(args))
    assert plan_kwargs == {
        "data_dir": "in",
        "resemblance": MinHashConfig(threshold=1, fold_case=False),
    }
