"""Test each deterministic job against an independent SQL reference implementation."""

import pytest

from firstlight.catalog import JOBS
from firstlight.plans import (
    new_devices,
)
from firstlight.quality import (
    dictionaries,
    dumps,
    values,
)
from firstlight.reports import (
    carriers,
)

# These jobs report on columns, so they return rows even when the input tables are empty.
COLUMN_LEVEL_JOBS = (dumps.schema_drift_report, dumps.cast_loss_audit)


@pytest.mark.parametrize("inputs", ["empty_dir"])
@pytest.mark.parametrize("job", JOBS.values())
def test_job_handles_empty_tables(results, job, inputs):
    assert (results(job, inputs).num_rows > 0) == (job in COLUMN_LEVEL_JOBS)
