"""Business defaults: crawl limits, tagging keywords, card selectors and the sale calendar."""

from collections.abc import Mapping, Sequence
from datetime import date

KeywordRules = Mapping[str, Sequence[str]]
"""Mapping of tags, in priority order, to their lowercase keywords."""

# Crawl defaults: search terms, result pages per term, and maximum cards per term per day.
DEFAULT_TERMS = ("dien thoai", "laptop", "may tinh bang")
API_PAGES_PER_TERM = 8
WEB_PAGES_PER_TERM = 6
CARDS_PER_TERM = 180
RESULTS_PER_PAGE = 40

# Brands and their title keywords, in priority order.
BRAND_RULES = {
    "Apple": ("iphone", "macbook", "ipad", "apple"),
    "Samsung": ("samsung", "galaxy", "note", "tab"),
    "Xiaomi": ("xiaomi", "redmi", "mi"),
    "OPPO": ("oppo", "reno", "find x"),
    "Huawei": ("huawei", "mate", "p20", "honor"),
    "Asus": ("asus", "zenfone", "rog"),
    "Lenovo": ("lenovo", "thinkpad", "yoga"),
    "Dell": ("dell", "xps", "inspiron"),
    "HP": ("hp", "pavilion", "envy"),
}
UNKNOWN_BRAND = "Unknown"

# Categories (phone, laptop, tablet) and their title keywords, in priority order.
CATEGORY_RULES = {
    "Điện thoại": ("điện thoại", "iphone"),
    "Laptop": ("laptop", "macbook", "thinkpad", "xps"),
    "Máy tính bảng": ("máy tính bảng", "ipad", "galaxy tab"),
}
OTHER_CATEGORY = "Accessory"

# Product types and the unaccented phrases that identify them in Vietnamese titles.
PRODUCT_KINDS = {
    "device": ("dien thoai", "smartphone", "laptop", "may tinh", "tablet"),
    "case": ("op", "bao da", "vo bao ve", "tui chong soc"),
    "screen guard": ("kinh", "cuong luc", "mieng dan", "dan man hinh", "phim bao ve"),
    "power": ("sac", "adapter", "cap", "day noi", "du phong"),
    "audio": ("tai nghe", "loa"),
}

# Keywords that distinguish models within the same series.
TIER_WORDS = ("air", "fe", "lite", "max", "mini", "plus", "pro", "se", "ultra")

# CSS selectors for the product cards on a search page and the fields within each card.
CARD_SELECTORS = {
    "card": "div[data-qa-locator='product-item']",
    "name_raw": "a[title]",
    "product_url": "a[title]",
    "price_raw": "span.ooOxS",
    "sold_raw": "span.sales",
    "original_price_raw": "span.del",
    "shop_location_raw": "span.item-location",
}

# Stock status labels used by the marketplaces.
IN_STOCK = "Còn hàng"
LOW_STOCK = "Sắp hết hàng"
OUT_OF_STOCK = "Hết hàng"

# Period type for non-sale days.
NO_SALE = "Normal"

# Seed rows for every sale calendar: name, start date, end date (inclusive), type and description.
STANDARD_SALE_PERIODS = (
    (
        "Tết Nguyên Đán 2025",
        date(2025, 1, 20),
        date(2025, 2, 10),
        "Tet",
        "Tết Nguyên Đán",
    ),
    (
        "Black Friday 2025",
        date(2025, 11, 24),
        date(2025, 11, 30),
        "BlackFriday",
        "Black Friday",
    ),
    (
        "Normal Period Q1 2025",
        date(2025, 1, 1),
        date(2025, 1, 19),
        "Normal",
        "Thời gian bình thường",
    ),
)
