"""Column functions on small hand-built rows, including edge cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from shoplens.functions import (
    age_band,
    age_years,
    alert_id,
    is_json_object,
    mask_phone,
    order_date,
    order_hour,
    percent,
    previous_day,
    report_date,
    series_map,
    stamp_json,
    strict_date,
    to_int,
    to_money,
    tokenize,
    utc_date,
    utc_hour,
)
from shoplens.operators.search import keyword_tokens, matches


def one(spark, expr: str, rows, schema: str):
    return [r[0] for r in spark.createDataFrame(rows, schema).selectExpr(expr).collect()]


def test_mask_phone_keeps_four_and_adds_seven_stars(spark):
    got = one(spark, mask_phone("t"), [("13800000000",), ("12",), ("",), (None,)], "t string")
    assert got == ["1380*******", "12*******", "*******", None]


def test_day_count_age_is_not_calendar_age(spark):
    rows = [(dt.date(2004, 1, 8), dt.date(2024, 1, 3)), (dt.date(2004, 1, 9), dt.date(2024, 1, 3)), (None, dt.date(2024, 1, 3))]
    assert one(spark, age_years("b", "d"), rows, "b date, d date") == [20, 19, None]


def test_previous_day_crosses_months_and_years(spark):
    rows = [(dt.date(2024, 3, 1),), (dt.date(2024, 1, 1),)]
    assert one(spark, previous_day("d"), rows, "d date") == [dt.date(2024, 2, 29), dt.date(2023, 12, 31)]


def test_percent_rounds_halves_up_in_doubles(spark):
    rows = [(1, 16), (23, 80), (0, 0), (3, None)]
    assert one(spark, percent("n", "t"), rows, "n int, t int") == [6.3, 28.8, 0.0, 0.0]


def test_age_bands(spark):
    rows = [(19,), (20,), (29,), (30,), (0,), (None,)]
    assert one(spark, age_band("a"), rows, "a int") == ["20", "20_30", "20_30", "30_", "20", None]


def test_money_and_int_text(spark):
    rows = [("12.50",), ("N/A",), ("",), ("7",), (None,)]
    assert one(spark, to_money("x"), rows, "x string") == [Decimal("12.50"), None, None, Decimal("7.00"), None]
    assert one(spark, to_int("x"), rows, "x string") == [None, None, None, 7, None]


def test_strict_dates_reject_other_layouts(spark):
    rows = [("2024-02-29",), ("2023-02-29",), ("0000-00-00",), ("2026-3-5",), ("",), (None,)]
    assert one(spark, strict_date("x"), rows, "x string") == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_order_date_and_hour_as_written(spark):
    rows = [("2026-03-05 23:10:00",), ("2026/03/05 23:10:00",), ("2026-03-05 24:10:00",), ("",)]
    assert one(spark, order_date("x"), rows, "x string") == [dt.date(2026, 3, 5), None, None, None]
    assert one(spark, order_hour("x"), rows, "x string") == ["23", None, None, None]


def test_utc_day_and_hour_of_epoch_millis(spark):
    ms = int(dt.datetime(2026, 3, 5, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(ms,), (ms + 1000,)]
    assert one(spark, utc_date("m"), rows, "m bigint") == [dt.date(2026, 3, 5), dt.date(2026, 3, 6)]
    assert one(spark, utc_hour("m"), rows, "m bigint") == ["23", "00"]


def test_alert_id_uses_epoch_minute(spark):
    assert one(spark, alert_id("m", "t"), [("dev", 125_999)], "m string, t bigint") == ["dev_2"]


def test_json_object_detection(spark):
    # Made-up bodies: truncated, plain words, other JSON, text after the object, single quotes, a raw tab, a repeated key.
    good = ['{"mid":"a"}', "{}", ' {"a":{"b":[1,{}]},"n":1.5} ', '{"a":1,"a":2}']
    bad = ['{"mid":"a"', "ping", "[1,2]", "null", "", '{"mid":"a"} xyz', '{"mid":"a"}{"mid":"b"}', '{"a":1},{"b":2}',
           "{'mid':'a'}", '{"mid":"a\tb"}', None]
    rows = [(b,) for b in good + bad]
    assert one(spark, is_json_object("b"), rows, "b string") == [True] * len(good) + [False] * len(bad)


def test_stamp_replaces_tm_and_keeps_everything_else(spark):
    body = '{"type":"event","tm":5,"n":{"x":[1,2]},"pgid":7,"s":"q","z":null}'
    got = one(spark, stamp_json("b", "tm", "t"), [(body, 1234)], "b string, t bigint")[0]
    assert json.loads(got) == {"type": "event", "tm": 1234, "n": {"x": [1, 2]}, "pgid": 7, "s": "q", "z": None}


def test_stamp_adds_tm_when_absent_and_handles_repeated_keys(spark):
    got = one(spark, stamp_json("b", "tm", "t"), [('{"a":1}', 9), ('{"a":1,"a":2}', 9), ("oops", 9)], "b string, t bigint")
    assert json.loads(got[0]) == {"a": 1, "tm": 9}
    assert json.loads(got[1])["tm"] == 9
    assert got[2] is None


def test_stamp_leaves_all_other_text_as_written(spark):
    # Made-up bodies: (before, after) with tm set to 9.
    cases = [
        ('{"n":12345678901234567890123456789012345678901234,"tm":5}', '{"n":12345678901234567890123456789012345678901234,"tm":9}'),
        ('{ "tm" : 1.79e400 , "x":1.79e400}', '{ "tm" : 9 , "x":1.79e400}'),
        ('{"tm":"a,\\"b}","x":1.10}', '{"tm":9,"x":1.10}'),
        ('{"tm":{"tm":[1,{"a":"]"}]},"x":{"tm":2}}', '{"tm":9,"x":{"tm":2}}'),
        ('{"x":[{"tm":2}],"tm":null}', '{"x":[{"tm":2}],"tm":9}'),
        ('{"x":[{"tm":2}],"tm": 7 ,"y":[]}', '{"x":[{"tm":2}],"tm": 9,"y":[]}'),
        ('{"x":[{"tm":2}]} ', '{"x":[{"tm":2}],"tm":9}'),
        ('{"a\\"tm":3,"s":"tm"}', '{"a\\"tm":3,"s":"tm","tm":9}'),
        ("{ }", '{"tm":9}'),
        ('{"long":"' + "x\\n" * 20000 + '","tm":1}', '{"long":"' + "x\\n" * 20000 + '","tm":9}'),
    ]
    got = one(spark, stamp_json("b", "tm", "t"), [(before, 9) for before, _ in cases], "b string, t bigint")
    assert got == [after for _, after in cases]


def test_tokens_split_han_characters_and_word_runs(spark):
    got = one(spark, tokenize("s"), [("Osmio 背包Neo 2-Pack",), ("",), (None,)], "s string")
    assert got == [["osmio", "背", "包", "neo", "2", "pack"], [], []]


def test_keyword_matching_needs_every_token(spark):
    df = spark.createDataFrame([("red widget",)], "name string")
    q = ["WIDGET red", "red gear", "wid", "", "   ", "widget  RED widget"]
    got = []
    for k in q:
        cond = matches(tokenize("name"), keyword_tokens(f"'{k}'"))
        got.append(df.where(cond).count())
    assert got == [1, 0, 0, 0, 0, 1]


def test_report_date_defaults_to_today(spark):
    rows = [(dt.date(2026, 3, 5),), (None,)]
    got = one(spark, report_date("d", "DATE '2026-03-09'"), rows, "d date")
    assert got == [dt.date(2026, 3, 5), dt.date(2026, 3, 9)]


def test_series_map_folds_rows_into_a_sorted_map(spark):
    df = spark.createDataFrame([("13", 2.0), ("01", 1.0)], "hour string, v double")
    got = df.selectExpr(f"{series_map('hour', 'v')} AS m").collect()[0].m
    assert list(got.items()) == [("01", 1.0), ("13", 2.0)]
