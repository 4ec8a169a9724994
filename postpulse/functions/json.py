"""Landed JSON lines.

Each landed line should hold one JSON object.  ``from_json`` with a declared
schema parses it in the JVM; lines that hold anything else (truncated objects,
arrays, bare values, two objects) give NULL.  Fields declared as
strings receive a JSON number as its decimal text, and a missing field or a
JSON null becomes NULL while an empty string stays empty.
"""

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _elements(line: Column, element: T.DataType) -> Column:
    """An array of the one object that the text is; empty unless it is one complete JSON object.

    The parser stops after the first value.  So the text is parsed as the only
    element of an array and as the value of a field, which both fail, or give
    more than one element, when anything follows the object.
    """
    line = F.btrim(_col(line), F.lit(" \t\r\n"))
    elements = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(element), STRICT)
    value = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "v string", STRICT)["v"]
    # The filter names the parsed elements once, so that they are parsed once.
    return F.flatten(F.filter(F.array(elements), lambda e: line.startswith("{") & (F.size(e) == 1) & value.isNotNull()))


def is_one_object(line) -> Column:
    """True when the text is one complete JSON object, with nothing but white space around it."""
    return F.coalesce(F.size(_elements(line, T.StringType())) == 1, F.lit(False))


def parse_object(line, fields: T.StructType) -> Column:
    """The ``fields`` of a text that is one complete JSON object; NULL for any other text."""
    return F.get(_elements(line, fields), F.lit(0))


def inline_object(line, fields: T.StructType) -> Column:
    """Generator: the ``fields`` as columns, and no row for a text that is not one complete JSON object.

    Unlike a filter on :func:`parse_object`, this parses each text once.
    """
    return F.inline(_elements(line, fields))


def landed_entity(path) -> Column:
    """The path segment after the date folder: ``raw/<day>/<entity>/part-...``."""
    return F.regexp_extract(_col(path), r"(?:^|/)\d{4}-\d{2}-\d{2}/([^/]+)/", 1)
