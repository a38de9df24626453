"""Tests for building and updating a full store, using synthetic downloads."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from asknown import (
    backfill_members,
    build_store,
    daily_update,
    downloaded_inputs,
    open_lookup,
)
from asknown.cli import main
from asknown.plans.panel import read_daily_panel, write_daily_panel
from asknown.storage.scratch import materialize
from asknown.storage.tables import list_stored_quarters
from tests.comparison import assert_same_rows
from tests.examples import collect_sorted, day

RUN_DATE = day("2023-10-02")
ASSETS = {("Assets", 0): 1.0}
SUB = "adsh\tcik\tname\tform\tperiod\tfiled\tprevrpt\nf\t1\tAsh\t10-K\t20221231\t20230201\t0\n"
NUM = "adsh\ttag\tddate\tqtrs\tuom\tvalue\nf\tAssets\t20221231\t0\tUSD\t5\n"


def inject_failure(inputs, condition):
    failing_value = expr(f"if({condition}, raise_error('unreadable'), value)")
    numbers_df = materialize(inputs["filing_nums"])
    return inputs.replacing(filing_nums=numbers_df.withColumn("value", failing_value))


def write_landing_files(root, files):
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text)


def test_store_built_from_downloaded_files_returns_snapshot(spark, store, tmp_path):
    table_html = (
        "<tr><th>Date<th>Added ticker<th>Removed ticker<tr><td>May 4, 2020<td>ASH"
    )
    downloads = {
        "filings/2023q1/sub.txt": SUB,
        "filings/2023q1/num.txt": NUM,
        "filings/2023q2/sub.txt": SUB,
        "changes_page": f"<table class=wikitable>{table_html}</table>",
        "company_list": '{"0": {"cik_str": 1, "ticker": "ASH", "title": "Ash"}}',
        "prices/notes.txt": "",
    }
    write_landing_files(tmp_path, downloads)
    bars = {"date": [pd.Timestamp("2023-03-01")], "Close": [2.0], "ticker": ["ASH"]}
    pd.DataFrame(bars).to_parquet(tmp_path / "prices/ASH_ohlcv.parquet")
    input_names = ("prices", "filings", "changes_page", "company_list")
    paths = {name: str(tmp_path / name) for name in input_names}

    build_store(store, downloaded_inputs(spark, **paths), RUN_DATE)

    assert list_stored_quarters(store.open()) == {"2023q1"}
    members_df = open_lookup(store.open(), strict=True).universe(RUN_DATE)
    assert collect_sorted(members_df, "ticker", "close", "total_assets") == [
        ("ASH", 2.0, 5.0)
    ]
    with pytest.raises(ValueError, match="change table"):
        downloaded_inputs(spark, **paths | {"changes_page": paths["company_list"]})


def test_read_daily_panel_prunes_by_date_range(store, messy):
    with store.update() as draft:
        write_daily_panel(draft, messy.strict_lookup())
    week_df = read_daily_panel(store.open(), day("2022-12-28"), day("2023-01-02"))
    full_df = read_daily_panel(store.open())
    assert_same_rows(
        week_df, full_df.where("as_of_date BETWEEN '2022-12-28' AND '2023-01-02'")
    )
    assert len(week_df.inputFiles()) == 2


def test_cli_builds_updates_and_queries_store(
    spark, messy, messy_dir, tmp_path, capsys
):
    store_path = str(tmp_path / "store")
    output_path = str(tmp_path / "output")
    input_args = ["--raw", str(messy_dir), "--run-date", "2024-12-31"]
    with pytest.raises(SystemExit, match="no store"):
        main(["summary", store_path])

    main(["build", store_path, *input_args, "--partition-prices-by", "month"])
    main(["update", store_path, *input_args])
    main(["universe", store_path, "2022-12-31", "--strict", "--output", output_path])
    main(["sql", store_path, "SELECT adsh FROM fundamentals"])

    assert_same_rows(
        spark.read.parquet(output_path),
        messy.strict_lookup().universe(day("2022-12-31")),
    )
    assert len(capsys.readouterr().out.splitlines()) == 1 + messy.facts.count() > 200
