"""Every job with oracle SQL matches DuckDB on the sf0.01 tables and on the odd tables."""

import inspect

import pytest

from pathcast.plans import catalog, classify, forecast, reads, series, workload
from tests.compare import check
from tests.conftest import data_dir

MODULES = (workload, reads, series, forecast, catalog, classify)


def _cases():
    for module in MODULES:
        for name, value in vars(module).items():
            if not name.endswith("_SQL") or not isinstance(value, str):
                continue
            fn = getattr(module, name[: -len("_SQL")].lower(), None)
            if fn is not None and inspect.isfunction(fn):
                yield pytest.param(fn, value, id=fn.__name__)


CASES = list(_cases())


@pytest.mark.parametrize("fn,sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle(spark, fn, sql, scale):
    source = data_dir(scale)
    check(fn(spark, source), sql, source)
