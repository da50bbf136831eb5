"""Every job with an expected-result SQL statement matches it on the small and the odd tables."""

import importlib
import pkgutil

import pytest

import meterflow.plans as plans
from tests.support import assert_same_rows


def _pairs():
    found = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"meterflow.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and hasattr(module, attr[: -len("_SQL")].lower()):
                job = getattr(module, attr[: -len("_SQL")].lower())
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=f"{info.name}.{job.__name__}"))
    return found


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("job,sql", PAIRS)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_expected_sql(spark, data_dir, job, sql, scale):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, tables), tables, sql)
