"""Registry and feature jobs compared with their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import duck
from tests.frames import assert_same_rows
from voltaic.plans import health, registry
from voltaic.plans.integrity import COMPACT_TELEMETRY_SQL, compact_telemetry_job

CASES = [
    (registry.lookup_users_job, registry.LOOKUP_USERS_SQL),
    (registry.validate_users_job, registry.VALIDATE_USERS_SQL),
    (health.select_features_job, health.SELECT_FEATURES_SQL),
    (compact_telemetry_job, COMPACT_TELEMETRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, base), duck(base), sql)
