"""Jobs answer for UTC instants, whatever zone the process runs in."""

import os
import time

import pytest

from tamperscope.plans import archive_reports, kpi_history, observability

JOBS = [archive_reports.recent_rows, archive_reports.lookup_archive, kpi_history.current_volume, observability.sample_series]


@pytest.fixture
def zone():
    before = os.environ.get("TZ")

    def use(name):
        os.environ["TZ"] = name
        time.tzset()
    yield use
    use(before or "UTC")


@pytest.mark.parametrize("job", JOBS)
def test_results_do_not_depend_on_the_zone(spark, sf001, zone, job):
    def rows():
        frame = job(spark, sf001)
        return sorted(map(str, frame.select([frame[c].cast("string") for c in frame.columns]).collect()))
    zone("UTC")
    expected = rows()
    zone("America/New_York")
    assert expected and rows() == expected
