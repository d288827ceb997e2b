"""Nested JSON order messages and their delimited and text renderings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .parsing import one_object, parse_decimal

ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
PRICE = "decimal(18,2)"

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("transactionId", T.StringType()),
        T.StructField("orderTime", T.StringType()),
        T.StructField(
            "orderItems",
            T.StructType(
                [
                    T.StructField("orderItemId", T.StringType()),
                    T.StructField("price", T.StringType()),
                    T.StructField(
                        "itemLinkIds",
                        T.StructType(
                            [T.StructField("linkId", T.StringType()), T.StructField("price", T.StringType())]
                        ),
                    ),
                ]
            ),
        ),
    ]
)
FLAT_COLUMNS = ["transactionId", "orderTime", "orderItemId", "price", "linkId", "linkPrice"]


def parse_order(value: Column) -> Column:
    """Struct ``(accepted, flat order columns)`` for one message."""
    j = one_object(value, ORDER_SCHEMA)
    tx = j["transactionId"]
    ot = j["orderTime"]
    when = F.when(ot.rlike(ISO_UTC), ot.try_cast("timestamp"))
    quoted = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.transactionId", "variant")) == "STRING"
    ok = F.coalesce(j["_corrupt"].isNull() & tx.isNotNull() & quoted & when.isNotNull(), F.lit(False))
    items = j["orderItems"]
    links = items["itemLinkIds"]
    return F.struct(
        ok.alias("accepted"),
        tx.alias("transactionId"),
        when.alias("orderTime"),
        items["orderItemId"].alias("orderItemId"),
        parse_decimal(items["price"], PRICE).alias("price"),
        links["linkId"].alias("linkId"),
        parse_decimal(links["price"], PRICE).alias("linkPrice"),
    )


def ingest_nested_orders(messages: DataFrame) -> DataFrame:
    """All distinct messages with ``accepted`` and the flattened columns."""
    d = messages.dropDuplicates(["seq"])
    return d.select("seq", parse_order(F.col("value")).alias("o")).select("seq", "o.*")


def accepted_orders(parsed: DataFrame) -> DataFrame:
    return parsed.where("accepted").select("seq", *FLAT_COLUMNS)


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def pipe_line() -> Column:
    """``transactionId|orderTime|orderItemId|price|linkId|linkPrice`` with
    millisecond UTC times, two-decimal prices and null as empty."""
    return F.concat_ws(
        "|",
        _text(F.col("transactionId")),
        _text(F.date_format("orderTime", "yyyy-MM-dd HH:mm:ss.SSS")),
        _text(F.col("orderItemId")),
        _text(F.col("price").cast(PRICE)),
        _text(F.col("linkId")),
        _text(F.col("linkPrice").cast(PRICE)),
    )
