"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import daybook
from daybook.catalogue import discover_jobs
from daybook.cli import main
from tests.support import make_request, to_tuples, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        {"clinic_run", "stream_slot_booking"}
        <= set(discover_jobs())
        <= set(help_text.split())
    )


def test_options_are_passed_to_job(spark, tmp_path, output):
    source = write_tables(
        tmp_path / "source",
        products=[{"product_id": 1, "stock_qty": 5}],
        requests=[make_request(1, "place_order", product_id=1, quantity=5)],
    )
    options = [
        "--deductions",
        "2",
        "--no-audit-updates",
        "--result",
        str(tmp_path / "result"),
    ]

    main(["place_orders", "--source", source, "--output", output, *options])

    assert to_tuples(spark.read.parquet(str(tmp_path / "result")), "stock_after") == [
        (-5,)
    ]


def test_local_run_needs_no_config_and_removes_temp_directory(small_sample, tmp_path):
    """Run with no shared directory configured and the package importable only by the driver."""
    import_root = str(Path(daybook.__file__).parents[1])
    script = f"import sys; sys.path.insert(0, {import_root!r}); from daybook.cli import main; main()"
    arguments = ["deduct_stock", "--source", small_sample, "--master", "local[2]"]
    env_overrides = {
        "SPARK_CONF_DIR": str(tmp_path),
        "TMPDIR": str(tmp_path),
        "PYTHONPATH": "",
    }

    result = subprocess.run(
        [sys.executable, "-c", script, *arguments],
        cwd=tmp_path,
        env=os.environ | env_overrides,
        capture_output=True,
        text=True,
        timeout=300,
    )

    assert "stock_after" in result.stdout, result.stderr
    assert f"{tmp_path}/daybook-" in result.stderr and not list(
        tmp_path.glob("daybook-*")
    )
