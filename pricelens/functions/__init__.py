"""Column-level functions: title parsing, derived scores and vector text."""

from pricelens.functions.scores import (
    camera_score,
    clip_price,
    condition_score,
    hash_unit,
    price_per_gb,
    train_test_label,
)
from pricelens.functions.title import (
    ACCESSORY_TERMS,
    BRAND_RULES,
    PHONE_TERMS,
    brand_of,
    camera_mp_of,
    mentions_any,
    ram_gb_of,
    screen_inches_of,
    storage_gb_of,
)
from pricelens.functions.vectors import dot_with, text_to_vector, vector_to_text

__all__ = [
    "ACCESSORY_TERMS",
    "BRAND_RULES",
    "PHONE_TERMS",
    "brand_of",
    "camera_mp_of",
    "camera_score",
    "clip_price",
    "condition_score",
    "dot_with",
    "hash_unit",
    "mentions_any",
    "price_per_gb",
    "ram_gb_of",
    "screen_inches_of",
    "storage_gb_of",
    "text_to_vector",
    "train_test_label",
    "vector_to_text",
]
