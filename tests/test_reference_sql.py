"""Jobs compared with their reference SQL, run by DuckDB on the same tables."""

import pytest
from compare import duck, same

from cliplake.plans import folder_jobs as FJ
from cliplake.plans import sql as reference_sql

NAMES = reference_sql.names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    cols, rows = duck(folder, reference_sql.load(name))
    got, exp = same(getattr(FJ, name)(spark, folder), cols, rows)
    assert len(got) == len(exp)
    assert got == exp
