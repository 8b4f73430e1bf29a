"""Edge case tests for column expressions. The malformed numbers, payloads and lines are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.functions import line_protocol
from lanewise.functions.clock import Period
from lanewise.functions.csv_lines import field_text, split_fields
from lanewise.functions.geo import CITY_GRID, Area, half_side
from lanewise.functions.grids import neighbour_offsets, forward_offsets
from lanewise.functions.numbers import parse_integer, parse_number
from lanewise.functions.payloads import encode_payload, parse_payload
from lanewise.functions.pollution import (
    sum_pollution_terms,
    pollution_level,
    pollution_score,
)
from lanewise.functions.traffic import road_of
from tests.builders import make_dataframe, make_observation


@pytest.fixture
def check(spark):
    def assert_outputs(function, cases: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", function(F.col("value"))).collect()) == cases
        )

    return assert_outputs


def test_parse_number_accepts_decimal_literals(check):
    check(
        parse_number,
        {
            "9.5": 9.5,
            "+3": 3.0,
            " 1.2e2  ": 120.0,
            "-.5": -0.5,
            "5.": 5.0,
            "1E308": 1e308,
        },
    )


def test_parse_number_returns_null_for_invalid_input(check):
    invalid_inputs = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "-1e999",
        "12,5",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
    ]
    check(
        parse_number,
        dict.fromkeys(
            [*invalid_inputs, "1 2", "1e", "e1", ".", "-", "+-1", "1.2.3", "١"]
        ),
    )


def test_parse_integer_accepts_only_32_bit_integers(check):
    invalid_cases = dict.fromkeys(["2147483648", "1.0", "1e1", "+", "", "- 1"])
    check(
        parse_integer, {" +7 ": 7, "-2147483648": -(2**31), "007": 7, **invalid_cases}
    )


def test_parse_payload_requires_single_well_formed_json_object(check):
    invalid_payloads = [
        None,
        "",
        "null",
        "5",
        '"x"',
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        '{"a":',
        '{"a":1,}',
    ]
    invalid_payloads += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":007}',
        '{"a":"tab\there"}',
        "{}]",
    ]
    valid_payloads = ["{}", ' {"a": [1, {"b": null}]}\n']
    check(
        lambda payload: parse_payload(payload).isNotNull(),
        dict.fromkeys(invalid_payloads, False) | dict.fromkeys(valid_payloads, True),
    )


def test_parse_payload_rejects_injection_that_closes_wrapper_array(check):
    # Synthetic attempts to inject content after a valid object.
    suffixes = [',{"location_id":"b"}]', ",null] junk", ',{"payload_seal":"0"}]', "]"]
    check(
        lambda payload: parse_payload(payload).isNull(),
        {'{"location_id":"a"}' + suffix: True for suffix in suffixes},
    )


def test_field_names_are_case_sensitive_and_values_may_be_unquoted(check):
    cases = {
        '{"vehicle_CO2": "1"}': "1",
        '{"vehicle_co2": "1"}': None,
        '{"vehicle_CO2": 12}': "12",
    }
    cases |= {'{"vehicle_CO2": null}': None, '{"vehicle_CO2": "\\u00e9\\""}': 'é"'}
    check(lambda payload: parse_payload(payload)["vehicle_co2"], cases)


def test_encode_payload_preserves_all_field_values(spark):
    reading = {
        "timestep_time": " 7 ",
        "vehicle_id": 'é "a"\\\n',
        "vehicle_co2": "n/a",
        "location_id": "",
    }
    payload = (
        make_dataframe(spark, [reading], schemas.READING_TEXT)
        .select(encode_payload())
        .first()[0]
    )
    fields = json.loads(payload)
    assert "\n" not in payload
    assert [name.lower() for name in fields] == list(schemas.READING_COLUMNS)
    assert list(fields.values()) == [
        reading.get(name) for name in schemas.READING_COLUMNS
    ]
    assert [name for name in fields if not name.islower()] == [
        "vehicle_CO",
        "vehicle_CO2",
        "vehicle_HC",
        "vehicle_PMx",
    ]


def test_csv_line_parsing(check):
    cases = {
        "a, b ,": ["a", " b ", None],
        '"a,b","",""""': ["a,b", None, '"'],
        'a"b,c""d': ['a"b', 'c""d'],
        '"open,b': None,
        'a,"closed"late': None,
        '"' + '""x' * 20_000 + '"': ['"x' * 20_000],
    }
    check(lambda line: F.transform(split_fields(line), field_text), cases)


def test_line_protocol_escapes_special_characters(check):
    check(
        lambda value: line_protocol.tag("id", value),
        {"a, =\nb": r"id=a\,\ \=\nb", "": None, None: None},
    )
    check(
        lambda value: line_protocol.text_field("at", value),
        {'"\\\n,': r'at="\"\\\n,"', "": 'at=""', None: None},
    )


def test_road_of_strips_only_lane_number_suffix(check):
    check(
        road_of,
        {
            "-r4#2_0": "-r4#2",
            "r_1_12": "r_1",
            "r": "r",
            "r_": "r_",
            "_0": "",
            "r_0\n": "r_0\n",
        },
    )


def test_unknown_area_size_defaults_to_small(check):
    small_cases = dict.fromkeys(["SMALL", "large", " LARGE", None], 0.005)
    check(half_side, {"MEDIUM": 0.01, "LARGE": 0.02, "ENORMOUS": 0.05, **small_cases})


def test_pollution_level_lower_bounds_are_inclusive(check):
    check(
        pollution_level,
        {2699.99: 0, 2700.0: 1, 4999.99: 1, 5000.0: 2, None: None},
        "double",
    )


def test_null_pollution_term_propagates_to_score_but_not_total(spark):
    reading_df = make_dataframe(
        spark,
        [make_observation("a", 0, co2=100.0, co=10.0, hc=1.0, noise=50.0, nox=1000.0)],
    )
    assert tuple(
        reading_df.select(pollution_score(), sum_pollution_terms()).first()
    ) == (None, 161.0)


def test_area_and_period_bounds_are_exclusive(spark):
    df = make_dataframe(
        spark,
        [
            make_observation("a", 10, x=1.0, y=2.0),
            make_observation("a", 11, x=1.0 + 0.01, y=2.0),
            make_observation("a", 15, y=2.0),
        ],
    )
    assert [
        row.timestep_time
        for row in df.filter(Area(1.0, 2.0, "MEDIUM").contains()).collect()
    ] == [10]
    assert [
        row.timestep_time for row in df.filter(Period(10, 5).contains()).collect()
    ] == [11]


def test_grid_is_unbounded(spark):
    df = make_dataframe(
        spark,
        [
            make_observation("a", 0, x=21.86, y=43.33),
            make_observation("a", 1, x=0.0, y=0.01),
            make_observation("a", 2, x=21.9),
        ],
    )
    assert [row[0] for row in df.select(CITY_GRID.location_id()).collect()] == [
        "-1_2",
        "-875_-2164",
        None,
    ]


def test_forward_offsets_cover_each_neighbour_pair_once():
    forward = forward_offsets(3)
    backward = [tuple(-component for component in offset) for offset in forward]
    assert sorted([*forward, (0, 0, 0), *backward]) == neighbour_offsets(3)
