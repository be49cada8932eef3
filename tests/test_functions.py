"""Edge-case tests for the column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.functions.money import commission
from daybook.functions.times import in_month, month_of
from daybook.functions.parsing import (
    cast_to_field_type,
    has_json_field,
    get_json_field,
    cast_error_reason,
    parse_json_payload,
)
from daybook.functions.ratings import mean_rating
from daybook.functions.text import to_canonical_value, fold_case_and_accents
from daybook.schemas import PAY_METHODS, Field
from tests.support import make_shuffled_df, to_tuples


def evaluate(spark, expression, texts):
    """Evaluate the expression with each text as column x and return a {text: result} dict."""
    df = make_shuffled_df(spark, [(text,) for text in texts], "x string")
    return dict(to_tuples(df.select("x", expression.alias("y"))))


def test_payload_is_parsed_only_if_it_is_a_single_valid_json_object(spark):
    # Synthetic payloads, most of them intentionally malformed.
    valid_payloads = {
        '{"a":" 1 "}': (True, " 1 "),
        ' {"b":"1", "A":"2"}\n': (False, None),
        '{"a":null}': (True, None),
        '{"a":"1","a":"2"}': (True, "2"),
        '{"a":"1","a":null}': (True, None),
        '{"b":"\\":1.5", "c":7, "a" : 12345678.90}': (True, "12345678.90"),
        '{"a":1e2}': (True, "1e2"),
        '{"a":true}': (True, "true"),
        '{"a":"x:1.5"}': (True, "x:1.5"),
        '{"a":{"b":1.5}}': (True, '{"b":1.5}'),
        '{"\\u0061":"\\ud83c\\udf3f"}': (True, "🌿"),
        '{"a":"' + "\\n" * 40_000 + '"}': (True, "\n" * 40_000),
        "{}": (False, None),
    }
    invalid_payloads = [
        None,
        "",
        "null",
        "[]",
        '"a"',
        "7",
        '[{"a":"1"}]',
        '{"a":"1"',
        '{"a":"1",}',
        "{} x",
    ]
    invalid_payloads += [
        "{}{}",
        "{},{}",
        '{}],"seal":0}',
        "{'a':'1'}",
        '{"a":NaN}',
        '{"a":01.5}',
        '{"a":1.}',
    ]
    df = make_shuffled_df(
        spark, [(text,) for text in [*valid_payloads, *invalid_payloads]], "x string"
    )

    members = F.col("members")
    parsed_df = parse_json_payload(df, "x").select(
        "x", has_json_field(members, "a"), get_json_field(members, "a")
    )

    actual = {
        text: (has_field, value)
        for text, has_field, value in to_tuples(parsed_df.toDF("x", "has", "value"))
    }
    assert actual == valid_payloads | dict.fromkeys(invalid_payloads, (None, None))


@pytest.mark.parametrize(
    "field, fitting, unfit",
    [
        (
            Field("x", "int"),
            {"-007": -7, "2147483647": 2**31 - 1},
            {
                "overflow": ["2147483648"],
                "unreadable": ["", " 1", "1\n", "+1", "1.0", "१"],
            },
        ),
        (
            Field("x", "decimal(10,2)"),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0.004" + "9" * 60: 0,
            },
            {"overflow": ["99999999.995", "9" * 60], "unreadable": [".5", "5.", "1e2"]},
        ),
        (
            Field("x", "boolean"),
            {"TRUE": True, "0": False},
            {"unreadable": ["yes", "t", "2"]},
        ),
        (
            Field("x", "date"),
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            {"unreadable": ["2023-02-29", "0000-01-01", "2024-2-9", "2024-02-09 "]},
        ),
        (
            Field("x", "timestamp_ntz"),
            {"2025-09-28 02:30:00": datetime(2025, 9, 28, 2, 30)},
            {
                "unreadable": [
                    "2025-01-01 24:00:00",
                    "2025-01-01T09:00:00",
                    "2025-01-01 09:00",
                ]
            },
        ),
        (Field("x", length=2), {"🌿🌿": "🌿🌿", "": ""}, {"too_long": ["ab "]}),
    ],
    ids=lambda value: getattr(value, "type", ""),
)
def test_strings_are_cast_strictly(spark, field, fitting, unfit):
    reasons = {text: reason for reason, texts in unfit.items() for text in texts}
    all_nulls = dict.fromkeys([None, *fitting, *reasons])
    assert (
        evaluate(spark, cast_to_field_type(F.col("x"), field), all_nulls)
        == all_nulls | fitting
    )
    assert (
        evaluate(spark, cast_error_reason(F.col("x"), field), all_nulls)
        == all_nulls | reasons
    )


def test_allowed_values_ignore_case_but_not_spaces_or_accents(spark):
    expected = {"upi": "UPI", "CARD": "Card", "COD": "COD"}
    expected |= dict.fromkeys(["Card ", "Card\n", "Cárd", "", None])
    assert (
        evaluate(spark, to_canonical_value(F.col("x"), PAY_METHODS), expected)
        == expected
    )


def test_text_normalization_folds_only_case_and_accents(spark):
    expected = {
        "É": "e",
        "e\u0301": "e",
        "Ệ ": "e ",
        "AB": "ab",
        "Й🌿": "и🌿",
        "": "",
        None: None,
    }
    assert evaluate(spark, fold_case_and_accents(F.col("x")), expected) == expected


def test_commission_rounds_half_away_from_zero(spark):
    expected = {
        "10.05": "1.01",
        "-10.05": "-1.01",
        "0.04": "0.00",
        "9" * 20: "9" * 19 + ".90",
    }
    actual = evaluate(
        spark, commission(F.col("x").cast("decimal(38,2)")).cast("string"), expected
    )
    assert actual == expected


def test_mean_rating_avoids_double_rounding(spark):
    rating_sum, rating_count = (
        F.split(F.col("x"), "/")[n].cast("bigint") for n in (0, 1)
    )
    expected = {"455/101": "4.50", "41/40": "1.03", "17/4": "4.25", "0/0": None}
    assert (
        evaluate(
            spark, mean_rating(2, rating_sum, rating_count).cast("string"), expected
        )
        == expected
    )
    assert evaluate(spark, mean_rating(1, rating_sum, rating_count), ["17/4"]) == {
        "17/4": Decimal("4.3")
    }


def test_month_includes_its_first_and_last_second(spark):
    timestamps = [
        "2024-11-30 23:59:59",
        "2024-12-01",
        "2024-12-31 23:59:59",
        "2025-01-01",
        None,
    ]
    df = make_shuffled_df(spark, [(ts,) for ts in timestamps], "x string")
    df = df.withColumn("at", F.col("x").cast("timestamp_ntz"))
    assert sorted(to_tuples(df.where(in_month("at", "2024-12")), "x")) == [
        (ts,) for ts in timestamps[1:3]
    ]
    months_df = df.select("x", month_of("at").alias("month"))
    assert dict(to_tuples(months_df)) == {ts: ts and ts[:7] for ts in timestamps}


@pytest.mark.parametrize("month", ["2025-6", "2025-13", "../2025-06"])
def test_malformed_month_raises(spark, month):
    with pytest.raises(ValueError):
        in_month("at", month)
