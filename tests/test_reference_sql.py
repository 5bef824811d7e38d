"""Every job that has reference SQL returns the same multiset of rows as that SQL."""

from __future__ import annotations

import pytest

from twinledger import catalog
from twinledger.sql import available, reference_sql
from tests.oracle import assert_same_multiset


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, medium_dir, name):
    job = getattr(catalog, name)
    assert_same_multiset(job(spark, medium_dir), medium_dir, reference_sql(name))
