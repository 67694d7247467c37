"""Column expressions shared by the operators, written as Spark SQL expression text.

Each function takes SQL expressions (a column name is one) and returns the
text of a new expression, for ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. Everything is a Spark built-in, so it runs
inside whole-stage code generation on batch and streaming DataFrames alike,
and a whole projection reaches the JVM in one call.
"""

from shoplens.functions.dates import (
    age_years,
    epoch_millis,
    order_date,
    order_hour,
    previous_day,
    report_date,
    strict_date,
    strict_datetime,
    utc_date,
    utc_hour,
)
from shoplens.functions.jsontext import is_json_object, json_fields, stamp_json
from shoplens.functions.numbers import AGE_BANDS, age_band, percent, to_int, to_money
from shoplens.functions.text import TOKEN_PATTERN, alert_id, mask_phone, quote, token_counts, tokenize
from shoplens.functions.maps import series_map

__all__ = [
    "AGE_BANDS",
    "TOKEN_PATTERN",
    "age_band",
    "age_years",
    "alert_id",
    "epoch_millis",
    "is_json_object",
    "json_fields",
    "mask_phone",
    "order_date",
    "order_hour",
    "percent",
    "previous_day",
    "quote",
    "report_date",
    "series_map",
    "stamp_json",
    "strict_date",
    "strict_datetime",
    "to_int",
    "to_money",
    "token_counts",
    "tokenize",
    "utc_date",
    "utc_hour",
]
