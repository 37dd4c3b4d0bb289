"""The command-line jobs on small landing files built by the test (made-up rows)."""

from __future__ import annotations

import os

from clicklake.__main__ import main
from clicklake.schemas import RAW_COLUMNS
from clicklake.sources.versions import read_version

HEADER = ",".join(RAW_COLUMNS)
SWAPPED = HEADER.replace("category_code,brand", "brand,category_code")


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_compare_job_prints_the_comparison(spark, tmp_path, capsys):
    log = str(tmp_path / "log.csv")
    _write(log, [
        "timestamp,job,label,step,duration_sec",
        "2024-10-01 10:00:00,j,baseline,TOTAL,10.0",
        "2024-10-01 11:00:00,j,optimized,TOTAL,7.5",
    ])
    assert main(["compare", "--run-log", log]) == 0
    out = capsys.readouterr().out
    assert "25.0" in out and "TOTAL" in out


def test_lake_job_with_no_valid_rows_writes_empty_tables(spark, tmp_path, capsys):
    landing = str(tmp_path / "landing")
    _write(f"{landing}/2024-10-03/c.csv", [HEADER, "not-a-date,view,1,9,a.b,acme,5.00,7,s1"])
    lake = str(tmp_path / "lake")
    assert main(["lake", "--landing", landing, "--lake", lake]) == 0
    from clicklake.plans.silver import read_silver

    assert read_silver(spark, f"{lake}/silver/events").count() == 0
    assert "silver_events" in capsys.readouterr().out


def test_layer_commands_one_by_one(spark, tmp_path, capsys):
    landing = str(tmp_path / "landing")
    _write(f"{landing}/2024-10-05/d.csv", [
        HEADER,
        "2024-10-05 08:00:00 UTC,view,3,9,a.b,acme,2.00,9,s9",
        "2024-10-05 08:10:00 UTC,purchase,3,9,a.b,acme,2.00,9,s9",
    ])
    bronze, silver, gold = (str(tmp_path / n) for n in ("bronze", "silver", "gold"))
    assert main(["bronze", "--landing", landing, "--bronze", bronze]) == 0
    assert "bronze_events\t2" in capsys.readouterr().out
    assert main(["silver", "--bronze", bronze, "--silver", silver,
                 "--run-log", str(tmp_path / "log")]) == 0
    assert main(["gold", "--silver", silver, "--gold", gold, "--no-register"]) == 0
    out = capsys.readouterr().out
    assert "gold_funnel" in out and "gold_top_products" in out


def test_landings_are_added_day_by_day_and_unreadable_rows_set_aside(spark, tmp_path, capsys):
    silver, state, gold, bronze = (str(tmp_path / n) for n in ("silver", "state", "gold", "bronze"))
    for day, user in (("2024-10-05", "9"), ("2024-10-06", "nobody")):
        _write(f"{tmp_path}/{day}/a.csv", [HEADER, f"{day} 08:00:00 UTC,view,3,9,a.b,acme,2.00,{user},s9"])
        assert main(["landing", "--landing", f"{tmp_path}/{day}", "--day", day, "--silver", silver,
                     "--state", state, "--gold", gold]) == 0
    out = capsys.readouterr().out
    assert "silver_days_rewritten\t1" in out and "silver_days_rewritten\t0" in out and out.count("\ngold_funnel\t") == 2
    assert main(["bronze", "--landing", f"{tmp_path}/2024-10-06", "--bronze", bronze]) == 0
    assert main(["quarantine", "--bronze", bronze, "--out", str(tmp_path / "aside")]) == 0
    assert "read\t1\nkept\t0\nset_aside\t1" in capsys.readouterr().out
