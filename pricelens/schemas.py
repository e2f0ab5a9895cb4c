"""Declared schemas of every stored dataset. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = (
    "item_id",
    "title",
    "price",
    "currency",
    "condition",
    "condition_id",
    "category_path",
    "item_location",
    "seller_username",
    "seller_feedback_score",
    "image_url",
    "item_web_url",
    "shipping_options",
    "fetched_at",
    "snapshot",
)

RAW_LISTING = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("condition_id", T.StringType()),
        T.StructField("category_path", T.StringType()),
        T.StructField("item_location", T.StringType()),
        T.StructField("seller_username", T.StringType()),
        T.StructField("seller_feedback_score", T.LongType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("item_web_url", T.StringType()),
        T.StructField("shipping_options", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("snapshot", T.StringType()),
    ]
)

# Provenance columns that ingestion adds to the raw fields.
SOURCE_COLUMNS = ("keyword", "page_id", "page", "position")

INGESTED_LISTING = T.StructType(
    RAW_LISTING.fields
    + [
        T.StructField("keyword", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
    ]
)

SEARCH_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

_MONEY = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("currency", T.StringType())]
)

# One element of a search response's ``itemSummaries`` array. Money values are
# kept as text so that unparsable amounts can be detected; shipping options are
# kept as raw JSON text because nothing downstream reads inside them.
SEARCH_ITEM = T.StructType(
    [
        T.StructField("itemId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", _MONEY),
        T.StructField("currentBidPrice", _MONEY),
        T.StructField("condition", T.StringType()),
        T.StructField("conditionId", T.StringType()),
        T.StructField("categoryPath", T.StringType()),
        T.StructField(
            "itemLocation",
            T.StructType(
                [
                    T.StructField("postalCode", T.StringType()),
                    T.StructField("country", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "seller",
            T.StructType(
                [
                    T.StructField("username", T.StringType()),
                    T.StructField("feedbackPercentage", T.StringType()),
                    T.StructField("feedbackScore", T.LongType()),
                ]
            ),
        ),
        T.StructField("image", T.StructType([T.StructField("imageUrl", T.StringType())])),
        T.StructField("itemWebUrl", T.StringType()),
        T.StructField("shippingOptions", T.StringType()),
        T.StructField("buyingOptions", T.ArrayType(T.StringType())),
    ]
)

SEARCH_BODY = T.StructType(
    [
        T.StructField("href", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("limit", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("next", T.StringType()),
        T.StructField("itemSummaries", T.ArrayType(SEARCH_ITEM)),
    ]
)

PROCESSED_LISTING = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("brand", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("storage_gb", T.DoubleType()),
        T.StructField("ram_gb", T.DoubleType()),
        T.StructField("camera_mp", T.DoubleType()),
        T.StructField("screen_inches", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("price_per_gb", T.DoubleType()),
        T.StructField("camera_score", T.DoubleType()),
        T.StructField("condition_score", T.DoubleType()),
        T.StructField("split", T.StringType()),
    ]
)

PREDICTION = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("actual_price", T.DoubleType()),
        T.StructField("predicted_price", T.DoubleType()),
        T.StructField("error", T.DoubleType()),
        T.StructField("error_percent", T.DoubleType()),
    ]
)

MODEL = T.StructType(
    [
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
    ]
)
