"""Tests for the batch jobs: rebuilds, merges, repairs, the health report and publishing."""

import random
import threading

import pytest
from pyspark.sql import functions as F
from hazeline.jobs.health_report import get_recent_jumps, write_health_report
from hazeline.plans.common import load_archive_readings
from hazeline.sources.gold import StoredGold
from tests.support import make_timestamp


@pytest.mark.parametrize("hours", [0, 169])
def test_recent_jumps_rejects_out_of_range_lookback(lake, hours):
    with pytest.raises(ValueError, match="look-back"):
        get_recent_jumps(StoredGold(lake), F.current_timestamp(), hours)
