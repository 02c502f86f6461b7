"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from tests.making import (
    make_category,
    make_order_line,
    make_order,
    make_product,
    write_tables,
)
from tillhouse import Store, cli, jobs


def test_report_accepts_arguments_and_prints_rows(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        categories=[make_category(1, "Game console")],
        products=[make_product(7)],
    )
    cli.main(["category_by_price", data_dir, "--set", "category=Game console"])
    assert "Item 7" in capsys.readouterr().out


def test_job_writes_tables_and_saves_result(spark, tmp_path):
    stale_order = make_order(1, status="new order", order_date=date(2023, 6, 5))
    data_dir = write_tables(
        tmp_path / "data", orders=[stale_order], orderlines=[make_order_line(1, 1)]
    )
    options = ["--set", "ordered_before=2023-06-06", "--set", "first_seq=40"]
    cli.main(
        [
            "delete_where",
            data_dir,
            f"{tmp_path}/out",
            *options,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, 1, 1, "deleted")
    ]
    assert collect_sorted_rows(
        Store(spark, tmp_path / "out").read("shop_changes"), "seq"
    ) == [(40,)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())
