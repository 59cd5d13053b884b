"""Test that every job returns its documented schema and no unexpected rows on empty input."""

import re
from pathlib import Path

import pytest

from askonce.catalog import jobs

JOBS = jobs()
FIXED_ROW_COUNTS = {"key_policy_savings": 4}

JOBS_DOC = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
DOCUMENTED_COLUMNS = dict(
    re.findall(r"### (\w+).*?Returns: `(.*?)`", JOBS_DOC, re.DOTALL)
)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input(side_by_side, empty_dir, name):
    def check(spark, name):
        result_df = JOBS[name](spark, empty_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == DOCUMENTED_COLUMNS[name]
        assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)

    side_by_side(check)
