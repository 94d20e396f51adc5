"""Every job that has reference SQL returns exactly the rows the SQL states,
on the small scale, the mid scale and the odd-rows tables."""
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from wellhouse.plans import configs, declines, production, reference_sql, reference_sql_names, surveys, wells

JOBS = {}
for module in (wells, production, declines, surveys, configs):
    for name in reference_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    base = data_root() / scale
    df = JOBS[name](spark, str(base))
    assert_same_rows(df, reference_sql(name), base)


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_names()) == set(JOBS)
