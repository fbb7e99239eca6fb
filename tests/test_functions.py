from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickcast.functions import csv_text, fields, hour_codes
from clickcast.functions.draws import is_sampling_disabled


def evaluate_columns(spark, inputs, *columns) -> dict:
    df = spark.createDataFrame([(text,) for text in inputs], "x string").select(
        "x", *columns
    )
    return {row.x: row[1] if len(columns) == 1 else row[1:] for row in df.collect()}


def test_number_parses_only_finite_decimals(spark):
    valid = {
        "7": 7,
        " -1.5 ": -1.5,
        "30e-1": 3,
        "+.5": 0.5,
        "5.": 5,
        "007": 7,
        "1e-999": 0,
    }
    invalid = [
        "",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "1,5",
        "\t5",
        "5\n",
        "٣",
        "1e",
        ".",
    ]
    expected = valid | dict.fromkeys([None, *invalid])
    assert evaluate_columns(spark, expected, fields.number("x")) == expected


def test_label_parses_only_zero_or_one(spark):
    expected = {
        "0": 0,
        "1": 1,
        "1.0": 1,
        " 0": 0,
        "-0": 0,
        "2": None,
        "true": None,
        None: None,
    }
    assert evaluate_columns(spark, expected, fields.label("x")) == expected


def test_level_preserves_non_empty_strings(spark):
    expected = {
        None: "missing",
        "": "missing",
        " ": " ",
        "00000123": "00000123",
        "Ab": "Ab",
    }
    assert evaluate_columns(spark, expected, fields.level("x")) == expected


def test_hour_code_parsing(spark):
    expected = {
        "14102100": (datetime(2014, 10, 21, 0), 3, 2, 0),
        "2014102623": (datetime(2014, 10, 26, 23), 1, 7, 23),
        "24022905": (datetime(2024, 2, 29, 5), 5, 4, 5),
        "2024031002": (datetime(2024, 3, 10, 2), 1, 7, 2),
        "99010100": (datetime(2099, 1, 1, 0), 5, 4, 0),
        "202403101130": (datetime(2024, 3, 10, 11), 1, 7, 30),
        "23022900": (None, None, None, 0),
        "24010724": (None, None, None, 24),
        "24010105 ": (None, None, None, 5),
        "junk": (None, None, None, None),
        "": (None, None, None, None),
    }
    timestamp = hour_codes.hour_start(F.col("x"))
    weekdays = hour_codes.weekday(timestamp), hour_codes.weekday(
        timestamp, monday_first=True
    )
    unchecked_hour = hour_codes.unchecked_hour(F.col("x"))
    assert (
        evaluate_columns(spark, expected, timestamp, *weekdays, unchecked_hour)
        == expected
    )


def test_floor_to_hour_ignores_daylight_saving(spark):
    hour = hour_codes.floor_to_hour(F.col("x").cast("timestamp_ntz"))
    expected = {"2024-03-10 02:59:59.9": datetime(2024, 3, 10, 2)}
    assert evaluate_columns(spark, expected, hour) == expected


def test_csv_lines_are_split_strictly(spark):
    # The malformed lines are synthetic test data.
    long_field = 'x"' * 200_000
    expected = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","say ""hi""","",c': ["a,b", 'say "hi"', "", "c"],
        '"' + long_field.replace('"', '""') + '"': [long_field],
        '"open,b': None,
        'in"side,b': None,
        '"a" ,b': None,
    }
    line = F.col("x")
    assert evaluate_columns(spark, expected, csv_text.split_fields(line)) == expected
    field_counts = {text: values and len(values) for text, values in expected.items()}
    assert (
        evaluate_columns(spark, expected, csv_text.count_fields(line)) == field_counts
    )


@pytest.mark.parametrize("fraction", [None, 0, 1, 2.5])
def test_fractions_that_disable_sampling(fraction):
    assert is_sampling_disabled(fraction)


@pytest.mark.parametrize("fraction", [-0.1, float("nan")])
def test_invalid_fractions_are_rejected(fraction):
    with pytest.raises(ValueError, match="negative"):
        is_sampling_disabled(fraction)
