"""Column expressions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation; none of them is a Python UDF."""

from postpulse.functions.time import bucket_start, parse_iso_timestamp, trunc_minute
from postpulse.functions.ids import exact_long, is_decimal_id
from postpulse.functions.json import is_one_object, landed_entity, parse_object

__all__ = [
    "bucket_start", "parse_iso_timestamp", "trunc_minute", "exact_long", "is_decimal_id",
     "is_one_object", "landed_entity", "parse_object",
]
