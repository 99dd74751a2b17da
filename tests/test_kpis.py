"""Test thresholds, rounding and the mobility summary against hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from roadtally import schemas
from roadtally.functions import labels
from roadtally.functions.measures import round_for_reporting
from roadtally.operators import kpis
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import INF, NAN

BOUNDARY_VALUES = [None, 19.99, 20.0, 30.0, 30.01, 50.0, 50.01, 80.0, 80.01, NAN]


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (
            labels.traffic_level,
            "CRITICAL LOW MODERATE MODERATE MODERATE HIGH HIGH CRITICAL CRITICAL CRITICAL",
        ),
        (
            labels.speed_category,
            "VERY_SLOW VERY_SLOW VERY_SLOW VERY_SLOW SLOW SLOW NORMAL NORMAL FAST FAST",
        ),
        (
            labels.congestion_status,
            "LOW LOW LOW LOW MODERATE MODERATE HIGH HIGH CRITICAL CRITICAL",
        ),
        (
            labels.congestion_priority,
            "LOW LOW LOW LOW MODERATE MODERATE HIGH HIGH URGENT URGENT",
        ),
        (
            labels.live_status,
            "Fluide Fluide Fluide Fluide Fluide Fluide Dense Dense Congestion Congestion",
        ),
    ],
)
def test_labels_at_boundary_values(spark, scale, expected):
    df = made_up.make_df(
        spark, "figure double", [(value,) for value in BOUNDARY_VALUES]
    )
    assert [
        label for (label,) in df.select(scale(col("figure"))).collect()
    ] == expected.split()


def test_rounds_half_away_from_zero_using_decimal_representation(spark):
    expected = {
        1.005: 1.01,
        0.285: 0.29,
        -2.675: -2.68,
        95.24499999999998: 95.24,
        INF: INF,
        None: None,
    }
    df = made_up.make_df(spark, "figure double", [(value,) for value in expected])
    assert (
        dict(df.select("figure", round_for_reporting("figure")).collect()) == expected
    )


def test_status_is_set_before_rounding_and_priority_after(spark):
    readings_df = made_up.readings(
        spark, [{"occupancy_rate": rate} for rate in (80.004, None, NAN, INF)]
    )
    congestion_df = kpis.congestion_kpis(
        kpis.zone_congestion(kpis.means_by(readings_df, ["zone"]))
    )
    assert_same_rows(congestion_df, [("Old_Town", 80.0, 4, "CRITICAL", "HIGH")])


def test_summary_keeps_unmatched_rows_and_never_joins_null_zones(spark):
    traffic = [(zone, 1.0, 2.0, "LOW") for zone in ("both", "traffic", None)]
    congestion = [(zone, 2.0, 9, "LOW", "LOW") for zone in ("both", "congestion", None)]
    summary_df = kpis.mobility_summary(
        made_up.make_df(spark, schemas.KPIS["traffic_by_zone"], traffic),
        made_up.make_df(spark, schemas.KPIS["congestion_alerts"], congestion),
    )
    assert_same_rows(
        summary_df,
        [
            ("both", 1.0, 2.0, "LOW", 2.0, "LOW", "ALERT"),
            *(
                (zone, 1.0, 2.0, "LOW", None, None, "NORMAL")
                for zone in ("traffic", None)
            ),
            *(
                (zone, None, None, None, 2.0, "LOW", "ALERT")
                for zone in ("congestion", None)
            ),
        ],
    )
