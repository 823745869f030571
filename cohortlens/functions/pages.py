"""Column expressions over captured page responses.

Bodies are parsed once into Spark's VARIANT type, so type checks and member access
run in the JVM without a Python UDF. Members are taken strictly by JSON type: a
string member holding a number gives NULL rather than the number's text.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Successful HTTP statuses.
OK_STATUS_MIN = 200
OK_STATUS_MAX = 299
# The envelope member that holds the list of person records.
DATA_MEMBER = "data"
# Attempt numbers that count toward a page's outcome.
MAX_ATTEMPTS = 3

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allow_repeated_members(spark: SparkSession) -> None:
    """Let JSON objects name a member twice, as the standard allows; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_body(body: Column | str) -> Column:
    """Body text as VARIANT; NULL when the text is NULL or not exactly one JSON value.

    The parser ignores what follows a complete value. Inside an array of two, the body can
    be followed by nothing else.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(",0]")))
    whole = F.try_variant_get(wrapped, "$[2]", "variant").isNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNotNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def data_array(parsed: Column | str) -> Column:
    """The ``data`` member as ``array<variant>``; NULL unless the body is an object holding an array there."""
    return F.try_variant_get(_col(parsed), f"$.{DATA_MEMBER}", "array<variant>")


def responded_ok(error: Column | str = "error", status: Column | str = "http_status") -> Column:
    """A response came and its status is 2xx."""
    s = _col(status)
    return _col(error).isNull() & s.between(OK_STATUS_MIN, OK_STATUS_MAX)


def attempt_succeeds(
    error: Column | str = "error",
    status: Column | str = "http_status",
    data: Column | str = "data",
) -> Column:
    """A usable response: 2xx, no client error, and a JSON object with an array ``data``."""
    return F.coalesce(responded_ok(error, status) & _col(data).isNotNull(), F.lit(False))


def json_kind(value: Column | str) -> Column:
    """JSON type of a VARIANT: ``array``, ``boolean``, ``number``, ``object``, ``string``,
    ``null`` for a JSON null, and NULL for a missing value."""
    s = F.schema_of_variant(_col(value))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def member(variant: Column | str, path: str) -> Column:
    """The member at a JSON path, as VARIANT (NULL when missing)."""
    return F.variant_get(_col(variant), path, "variant")


def typed_member(variant: Column | str, path: str, data_type: T.DataType) -> Column:
    """Member at ``path`` cast to ``data_type`` only when its JSON type fits; else NULL."""
    v = member(variant, path)
    s = F.schema_of_variant(v)
    if isinstance(data_type, T.StringType):
        ok = s == "STRING"
        target = "string"
    elif isinstance(data_type, (T.LongType, T.IntegerType)):
        ok = s.isin(*_INTEGRAL) | s.rlike(r"^DECIMAL\(\d+,0\)$")
        target = data_type.simpleString()
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        ok = s.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | s.startswith("DECIMAL")
        target = data_type.simpleString()
    elif isinstance(data_type, T.BooleanType):
        ok = s == "BOOLEAN"
        target = "boolean"
    else:
        raise TypeError(f"unsupported member type {data_type}")
    return F.when(ok, F.try_variant_get(_col(variant), path, target))


def typed_struct(variant: Column | str, path: str, struct: T.StructType) -> Column:
    """An object member as a struct of its typed members; NULL unless it is a JSON object."""
    obj = member(variant, path)
    fields = [typed_member(variant, f"{path}.{f.name}", f.dataType).alias(f.name) for f in struct.fields]
    return F.when(F.schema_of_variant(obj).startswith("OBJECT"), F.struct(*fields))


def person_columns(element: Column | str, fields: list[T.StructField]) -> list[Column]:
    """Typed person columns from one ``data`` element."""
    out = []
    for f in fields:
        if isinstance(f.dataType, T.StructType):
            out.append(typed_struct(element, f"$.{f.name}", f.dataType).alias(f.name))
        else:
            out.append(typed_member(element, f"$.{f.name}", f.dataType).alias(f.name))
    return out


__all__ = [
    "allow_repeated_members",
    "attempt_succeeds",
    "data_array",
    "json_kind",
    "parse_body",
    "person_columns",
    "responded_ok",
    "typed_member",
    "typed_struct",
]
