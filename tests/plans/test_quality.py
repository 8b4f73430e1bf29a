"""Tests for data quality checks, with hand-computed expected results."""

from lanewise import schemas
from lanewise.plans.quality import profile_columns, reconcile_logs
from tests.builders import make_dataframe, make_observation
from tests.compare import assert_same_rows


def test_reconcile_logs_matches_each_second_once_and_counts_duplicates_separately(
    spark,
):
    motion = [make_observation("a", second) for second in (0, 1, 1, 2)] + [
        make_observation("b", 7),
        make_observation("c", 4),
        make_observation(None, 1),
    ]
    emission = [make_observation("a", second) for second in (1, 2, 2, 2, 3)] + [
        make_observation("c", 4),
        make_observation(None, 1),
    ]
    reconciled_df = reconcile_logs(
        make_dataframe(spark, motion, schemas.TABLES["motion_export"]),
        make_dataframe(spark, emission, schemas.TABLES["emission_export"]),
    )
    assert_same_rows(
        reconciled_df,
        [("a", 2, 1, 1, 0.0, 3), ("b", 0, 1, 0, 7.0, 0), ("c", 1, 0, 0, None, 0)],
    )


def test_profile_measures_strings_in_code_points_and_treats_signed_zeros_as_equal(
    spark,
):
    rows = [
        make_observation("", 0, speed=0.0),
        make_observation("é😀", 0, speed=-0.0),
        make_observation("É😀", 0, speed=7.5),
        make_observation(None, 0),
    ]
    profile_df = profile_columns(
        make_dataframe(spark, rows).select(
            "vehicle_id", "vehicle_speed", "vehicle_lane"
        )
    )
    expected = [
        ("vehicle_id", 4, 1, 3, 0.0, 2.0),
        ("vehicle_speed", 4, 1, 2, 0.0, 7.5),
        ("vehicle_lane", 4, 4, 0, None, None),
    ]
    assert_same_rows(profile_df, expected)
