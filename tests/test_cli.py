"""Tests for the command-line interface."""

import pytest
from tillhouse.cli import main


@pytest.fixture
def run(lake):
    def run_command(name, *args):
        return main([name, lake.root.uri, *map(str, args), "--prefix", lake.prefix])

    return run_command


def test_missing_table_logs_error_and_exits_nonzero(run, caplog):
    assert run("dashboard") == 1
    assert "gold.denormalized_sales has not been loaded" in caplog.text


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Sales and revenue by payment mode." in capsys.readouterr().out
