"""Command line: jobs by name, dry runs, refusal of unknown names and existing output paths."""

from __future__ import annotations

import pytest

from clickback.__main__ import main


def test_job_and_dry_run_write_results(spark, data_root, scratch):
    sf_dir = f"{data_root}/sf0.001"
    assert main(["job", "failure_counts", "--warehouse", sf_dir, "--out", f"{scratch}/failures"]) == 0
    assert spark.read.parquet(f"{scratch}/failures").count() > 0
    assert main(["dry-run", "--warehouse", sf_dir, "--out", f"{scratch}/dry"]) == 0
    assert spark.read.parquet(f"{scratch}/dry").count() == 10


def test_unknown_or_non_job_names_are_refused(data_root):
    for name in ("no_such_job", "open_run", "pending_pairs"):
        with pytest.raises(SystemExit):
            main(["job", name, "--warehouse", f"{data_root}/sf0.001"])


def test_existing_output_is_not_overwritten(data_root, scratch):
    sf_dir = f"{data_root}/sf0.001"
    main(["job", "failure_counts", "--warehouse", sf_dir, "--out", f"{scratch}/out"])
    with pytest.raises(Exception):
        main(["job", "failure_counts", "--warehouse", sf_dir, "--out", f"{scratch}/out"])
