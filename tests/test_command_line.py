"""Jobs and parameters given on the command line."""

from __future__ import annotations

import pytest

from vitrine.__main__ import parse


def test_parameters_reach_jobs_that_take_them():
    args, given = parse(["catalog_run", "/tables", "--n-clusters", "4", "--k", "7"])
    assert (args.job, args.tables_dir, given) == ("catalog_run", "/tables", {"n_clusters": 4, "k": 7})
    assert parse(["price_history", "/tables"])[1] == {}


@pytest.mark.parametrize("line", ["scan_variants /t --k 3", "select_top_k /t --k 0", "unknown /t"])
def test_unfit_lines_are_refused(line):
    with pytest.raises(SystemExit):
        parse(line.split())
