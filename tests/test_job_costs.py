"""Tests for job resource usage: rows scanned, rows shuffled and peak execution memory."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

from tests.job_costs import CSV_LINES, CUBE_ORDERS
from tests.task_loads import read_query_metrics


@pytest.fixture(scope="module")
def costs(tmp_path_factory, sample_dir):
    work_dir = tmp_path_factory.mktemp("costs")
    command = [sys.executable, "-m", "tests.job_costs", sample_dir, work_dir]
    subprocess.run(command, check=True, cwd=Path(__file__).parents[1], timeout=600)
    return read_query_metrics(work_dir)


@pytest.mark.parametrize("measure", ["scanned", "shuffled"])
def test_mart_refresh_costs_less_than_full_build(costs, measure):
    assert 0 < costs["refresh"][measure] < costs["build"][measure]


@pytest.mark.parametrize("measure", ["scanned", "shuffled"])
def test_mart_audit_adds_no_scan_or_shuffle_overhead(costs, measure):
    assert costs["audited_build"][measure] == pytest.approx(
        costs["build"][measure], rel=0.01
    )


def test_csv_line_numbering_shuffles_only_counts(costs):
    assert costs["line_numbers"]["scanned"] >= CSV_LINES
    assert 0 < costs["line_numbers"]["shuffled"] < CSV_LINES / 100


def test_cube_does_not_duplicate_orders_in_memory_per_rollup(costs):
    assert 0 < costs["cube"]["memory"] / CUBE_ORDERS < 2_000
