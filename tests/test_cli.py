"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.support import golden
from tests.support import workbooks as files
from tests.support.tables import write_tables
from tieout.cli import main
from tieout.jobs import JOBS


def compare(
    work_dir, check_type: str, portal: bytes, local: bytes, local_name: str, *options
) -> int:
    (work_dir / "gov.xlsx").write_bytes(portal)
    (work_dir / local_name).write_bytes(local)
    return main(
        [
            "compare",
            check_type,
            str(work_dir / "gov.xlsx"),
            str(work_dir / local_name),
            *options,
        ]
    )


def test_compare_prints_report_for_two_files(spark, tmp_path, capsys):
    portal = files.build_portal_sales_workbook(golden.FILED_SALES)
    assert (
        compare(
            tmp_path,
            "sales",
            portal,
            files.build_sales_csv(golden.BOOKED_SALES),
            "my.csv",
        )
        == 0
    )
    assert capsys.readouterr().out == golden.SALES_REPORT


def test_compare_prints_validation_error_for_invalid_file(spark, tmp_path, capsys):
    local = files.build_register_workbook([{"gstin": "A", "igst": "nil"}])
    assert (
        compare(
            tmp_path, "purchase", files.build_portal_workbook([]), local, "local.xlsx"
        )
        == 1
    )
    message = "purchase_local: igst 'nil' cannot be read in row 1 of sheet Purchases"
    assert message in capsys.readouterr().err


def test_job_applies_rule_options_and_result_can_be_exported(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "data", **golden.TABLES)
    assert (
        main(["supplier_exception_counts", data_dir, out_dir, "--tolerance", "70"]) == 0
    )
    assert (
        main(
            ["export", f"{out_dir}/supplier_exception_counts", str(tmp_path / "plain")]
        )
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "plain")["gstin"].to_pylist()) == [
        "D",
        "F",
        "H",
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_rejects_invalid_rule_options(capsys):
    with pytest.raises(SystemExit):
        main(["reconcile_purchases", "in", "out", "--rounding-step", "0"])
    assert "rounding_step must be 1 or more" in capsys.readouterr().err
