"""Edge-case tests for the column expressions. All input strings are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tests.support.tables import create_df
from waystone.functions import geo, parsing, text
from waystone.operators.json_text import unnest_json_list, with_parsed_json

CASES = {
    "trimmed": (
        text.trimmed,
        {"\t a b\xa0\n": "a b", "\u3000": "", "\u200bx": "\u200bx", "\x1fx": "\x1fx"},
    ),
    "non_blank": (
        text.non_blank,
        {" a ": "a", "\u2003\x85": None, "": None, None: None},
    ),
    "folded": (text.folded, {" ŁĄKA ": "łąka"}),
    "unaccented": (text.unaccented, {"Żółć": "zolc", "Wo\u0301jcik": "wojcik"}),
    "words": (
        text.words,
        {" Stary\xa0KRZYŻ,\nx ": ["stary", "krzyż,", "x"], "": [], None: None},
    ),
    "html_cell": (
        text.html_cell,
        {
            "<a href='x'>&amp;\"": "&lt;a href=&#x27;x&#x27;&gt;&amp;amp;&quot;",
            None: "",
        },
    ),
    "integer": (
        parsing.integer,
        {
            "03": 3,
            "\xa0+7\n": 7,
            "-1": -1,
            "3.0": None,
            "1e2": None,
            "0x1A": None,
            "３": None,
            "9" * 19: None,
            "": None,
        },
    ),
    "number": (
        parsing.number,
        {
            " 50.5": 50.5,
            "5.01E+1": 50.1,
            ".5": 0.5,
            "5.": 5.0,
            "50,1": None,
            "50d": None,
            "NaN": None,
            "1e999": None,
        },
    ),
    "first_year": (
        parsing.first_year,
        {
            "ok. 1883": 1883,
            "12.03.1900": 1900,
            "1918/1920": 1918,
            "123456": 1234,
            "18??": None,
            "１９００": None,
        },
    ),
    "local_time": (
        lambda name: parsing.local_time(col(name)),
        {
            "2025-07-01 14:03:22.12": datetime(2025, 7, 1, 14, 3, 22, 120000),
            "2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30),
            "2025-06-31 10:00:00": None,
            "0000-01-01 00:00:00": None,
            "2025-07-01 14:03:22+02:00": None,
            "2025-07-01 14:03:22\n": None,
            "2025-07-01": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_and_parsing_functions_handle_edge_cases(any_spark, name):
    function, expected = CASES[name]
    df = create_df(any_spark, "value string", [(value,) for value in expected])
    assert dict(df.select("value", function("value")).collect()) == expected


def test_formats_coordinates_as_plain_decimals(any_spark):
    expected = {
        50.0: "50",
        100.0: "100",
        20.125: "20.125",
        1234.56789012: "1234.5678901",
    }
    expected |= {1e-7: "0.0000001", -4e-8: "0"}
    df = create_df(any_spark, "value double", [(value,) for value in expected])
    assert (
        dict(df.select("value", geo.format_coordinate("value")).collect()) == expected
    )


def test_computes_great_circle_distances(spark):
    expected = {
        (50.0, 20.0, 50.0002, 20.0): 22.24,
        (0.0, 179.9999, 0.0, -179.9999): 22.24,
        (89.9999, 0.0, 89.9999, 180.0): 22.24,
        (0.0, 0.0, 0.0, 180.0): 20015114.44,
        (None, 0.0, 0.0, 0.0): None,
    }
    pairs_df = create_df(spark, "a double, b double, c double, d double", expected)
    rows = pairs_df.select(
        "*", F.round(geo.distance_m("a", "b", "c", "d"), 2)
    ).collect()
    assert {row[:4]: row[4] for row in rows} == expected


def test_json_parsing_accepts_only_a_single_well_formed_array(spark):
    valid_inputs = ["[]", " [1, {}]\n"]
    invalid_inputs = [
        None,
        "",
        "null",
        "{}",
        "[1",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        "[1] x",
        "[1][2]",
        "[1],2",
        "[1],0]x",
    ]
    df = create_df(
        spark, "value string", [(value,) for value in valid_inputs + invalid_inputs]
    )
    parsed_df = with_parsed_json(df, "value", "parsed").select(
        "value", isnotnull("parsed")
    )
    assert {value for value, is_valid in parsed_df.collect() if is_valid} == set(
        valid_inputs
    )


def test_unnested_json_fields_are_scalars_or_null(spark):
    json_array = '[{"A":"x"}, 7, {"A":12}, {"A":true}, {"A":[1]}, {"A":"[1]"}, {"a":"x"}, "{\\"A\\":1}"]'
    rows = (
        unnest_json_list(
            create_df(spark, "list string", [(json_array,)]), "list", ["A"]
        )
        .orderBy("position")
        .collect()
    )
    assert [row.A for row in rows] == ["x", None, "12", "true", None, "[1]", None, None]
    assert [row.position for row in rows if not row.is_object] == [1, 7]
