"""The school level of the map: positions and GeoJSON features."""

import datetime as dt
import json
import math
import os

import pytest

from boletim.operators.follow_up import school_positions


def test_positions_take_the_latest_survey_on_the_globe(spark):
    day = dt.datetime(2020, 1, 1)
    rows = [
        ("a", -22.5, -47.0, day),
        ("a", -22.6, -47.1, day + dt.timedelta(days=1)),
        ("a", -22514310.0, -47.1, day + dt.timedelta(days=2)),
        ("b", None, -47.0, day),
        ("c", math.nan, -47.0, day),
        ("d", 90.0, 180.0, day),
        ("d", 90.0, 180.0, day),
    ]
    locations = spark.createDataFrame(rows, "CO_ENTIDADE string, latitude double, longitude double, surveyed_at timestamp_ntz")
    found = {tuple(row) for row in school_positions(locations).collect()}
    assert found == {("a", -22.6, -47.1), ("d", 90.0, 180.0)}
