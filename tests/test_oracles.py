"""Each job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from formfold import jobs
from formfold.oracles import ORACLE_FILES, oracle_sql
from tests.conftest import rows_of, table_dir
from tests.duck import run

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
def test_job_matches_sql(spark, data_root, name, scale):
    folder = table_dir(data_root, scale)
    got = getattr(jobs, name)(spark, folder)
    cols, expected = run(folder, oracle_sql(name))
    assert got.columns == cols
    assert rows_of(got.collect()) == rows_of(expected)
