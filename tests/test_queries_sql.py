"""Every job with reference SQL returns exactly the SQL's rows (DuckDB) on the
smallest data set and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from parcelframe.plans import analysis, exchange, extract, prepare, profiling, records
from tests.compare import assert_same_rows

MODULES = (extract, profiling, prepare, analysis, exchange, records)


def _pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((mod, name))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", PAIRS, ids=[n for _, n in PAIRS])
def test_job_matches_reference_sql(spark, data, mod, name):
    source = os.path.join(os.environ["TEST_DATA_DIR"], data)
    df = getattr(mod, name)(spark, source)
    assert_same_rows(df, source, getattr(mod, name.upper() + "_SQL"))


def test_every_reference_sql_is_exercised():
    assert len(PAIRS) >= 60
