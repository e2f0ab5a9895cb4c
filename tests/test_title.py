import pytest

from pricelens.functions.title import (
    brand_of,
    camera_mp_of,
    ram_gb_of,
    screen_inches_of,
    storage_gb_of,
)
from pricelens.operators import cleaning

# Made-up titles, with the expected (passes filters, brand, storage, ram, camera, screen).
CASES = [
    ('Apple iPhone 13 128GB 4GB RAM 12MP 6.1"', True, "Apple", 128, 4, 12, 6.1),
    ("Samsung Galaxy S21 8GB RAM 256GB", True, "Samsung", 8, 8, None, None),
    ("Google Pixel 7 1TB 12.2MP 6.4 inch", True, "Google", 1024, None, 2, None),
    ("OnePlus 9 128 GB RAM 12GB", True, "OnePlus", 128, 128, None, None),
    ("Sony Xperia 5 RAM 6GB", True, "Sony", 6, 6, None, None),
    ("Galaxy A14 64gb", True, "Other", None, None, None, None),
    ("Smartphone by LG", True, "Other", None, None, None, None),
    ("Samsung or iPhone trade", True, "Apple", None, None, None, None),
    ("iPhone 12 Open Box", False, "Apple", None, None, None, None),
    ("Samsung XCover 6", False, "Samsung", None, None, None, None),
    ("Redmi Note 12 64GB", False, "Xiaomi", 64, None, None, None),
    (None, False, "Unknown", None, None, None, None),
    # Odd rows: full-width digits, a non-breaking space, an overflowing number, two-quote inches.
    ("iPhone １２８GB", True, "Apple", None, None, None, None),
    ("iPhone 128 GB", True, "Apple", None, None, None, None),
    ("iPhone 99999999999GB 5000000TB", True, "Apple", None, None, None, None),
    ("LG Velvet 6.1'' 48 MP", True, "LG", None, None, 48, 6.1),
    ("", False, "Other", None, None, None, None),
]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(c[0],) for c in CASES], "title string")


def test_extractors_match_hand_derived_cases(titles):
    out = titles.select(
        "title",
        brand_of("title").alias("brand"),
        storage_gb_of("title").alias("storage"),
        ram_gb_of("title").alias("ram"),
        camera_mp_of("title").alias("camera"),
        screen_inches_of("title").alias("screen"),
    ).collect()
    got = {r["title"]: (r["brand"], r["storage"], r["ram"], r["camera"], r["screen"]) for r in out}
    for title, _, brand, storage, ram, camera, screen in CASES:
        assert got[title] == (brand, storage, ram, camera, screen), title


def test_title_filters_match_hand_derived_cases(spark):
    rows = [(str(i), c[0], 100.0) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "item_id string, title string, price double")
    kept = {r["title"] for r in cleaning.phone_include(cleaning.accessory_exclude(df)).collect()}
    for title, passes, *_ in CASES:
        assert (title in kept) == passes, title


ACCESSORIES = [
    "iPhone ADAPTER", "90% battery health", "USB Cable", "Caseless", "Chargers", "XCover", "earphones", "Headphone",
    "holder", "Mounted", "Open Box", "Screen Protector", "Standard", "STYLUS", "tempered glass",
]
PHONES = [
    "GALAXY", "Huawei", "iphones", "algae", "Mobile Phone", "motorola", "NOKIA", "OnePlus", "pixels", "samsung",
    "Smartphone", "Sony", "xiaomi",
]


def test_every_accessory_and_phone_term_counts(spark):
    accessories = spark.createDataFrame([(t,) for t in [*ACCESSORIES, "screen", "glass", ""]], "title string")
    assert {r[0] for r in cleaning.accessory_exclude(accessories).collect()} == {"screen", "glass", ""}
    phones = spark.createDataFrame([(t,) for t in [*PHONES, "mobile", "phone", "one plus"]], "title string")
    assert {r[0] for r in cleaning.phone_include(phones).collect()} == set(PHONES)


def test_inch_option(spark):
    df = spark.createDataFrame([("Pixel 6.4 inch",)], "title string")
    assert df.select(screen_inches_of("title")).first()[0] is None
    assert df.select(screen_inches_of("title", accept_inch=True)).first()[0] == 6.4


def test_whole_word_option(spark):
    df = spark.createDataFrame([("1", "iPhone 12 Open Box", 100.0)], "item_id string, title string, price double")
    assert cleaning.accessory_exclude(df).count() == 0
    assert cleaning.accessory_exclude(df, whole_words=True).count() == 1


def test_extractors_stay_jvm_side(titles):
    plan = titles.select(storage_gb_of("title"), brand_of("title"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
