"""Column expressions for JSON text: object checks and raw value extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hotgrid.functions.numbers import JSON_NUMBER

CORRUPT = "_corrupt_record"


STRICT = {"allowSingleQuotes": "false"}


def one_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value, with nothing after it.

    Spark's reader stops at the end of the first value.  Inside an array a
    second value adds an element, and inside an object any other trailing text
    breaks the object.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    wrapped = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v string, {CORRUPT} string",
                          {**STRICT, "columnNameOfCorruptRecord": CORRUPT})
    return F.coalesce((F.size(alone) == 1) & wrapped[CORRUPT].isNull(), F.lit(False))


def parse_object(text: Column, schema: StructType) -> Column:
    """``from_json`` that also reports text that is not exactly one JSON object.

    The result struct carries ``_corrupt_record``; it holds the input when the
    text is not a JSON object.  Nested objects are read as text first, so a
    field of an unexpected type is empty and doesn't reject the whole text.
    """
    flat = StructType([StructField(f.name, StringType()) for f in schema.fields])
    top = F.from_json(text, flat, STRICT)
    fields = [(F.from_json(top[f.name], f.dataType, STRICT) if isinstance(f.dataType, StructType) else top[f.name]).alias(f.name)
              for f in schema.fields]
    fine = F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & one_value(text)
    return F.struct(*fields, F.when(~F.coalesce(fine, F.lit(False)), F.coalesce(text, F.lit(""))).alias(CORRUPT))


def is_object(parsed: Column) -> Column:
    """True when ``parse_object`` found one JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def raw_number_field(text: Column, key: str) -> Column:
    """The text of a bare JSON number stored under ``key``, exactly as written.

    Spark's JSON reader re-prints numbers it reads into a string field
    (``1.2e+07`` becomes ``1.2E7``); this reads the token from the raw text
    instead.  Empty when the key does not hold a bare number.
    """
    pattern = '"' + key + r'"\s*:\s*(' + JSON_NUMBER + r')\s*[,}\]]'
    return F.regexp_extract(text, pattern, 1)


def leading_pair(coords_json: Column) -> tuple[Column, Column]:
    """First two numbers of a JSON array text, or NULLs when it does not start so.

    ``coords_json`` is the raw JSON of ``geometry.coordinates``; elements that
    are strings, booleans or nested arrays do not count as numbers.
    """
    pattern = r"^\s*\[\s*(" + JSON_NUMBER + r")\s*,\s*(" + JSON_NUMBER + r")\s*[,\]]"
    a = F.regexp_extract(coords_json, pattern, 1)
    b = F.regexp_extract(coords_json, pattern, 2)
    ok = a != ""
    return (F.when(ok, a.try_cast("double")), F.when(ok, b.try_cast("double")))


def computed_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep filters on ``columns`` from computing them again.

    Spark moves a filter below the columns that it reads and copies their
    expressions into it, where JSON is parsed anew for each mention.  It never
    moves one below an ``explode``, here of one row.
    """
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.explode(F.array(F.struct(*columns))).alias("__row")).select(
        *[F.col(f"__row.{c}").alias(c) if c in columns else c for c in df.columns])
