"""Row-by-row reference implementations for testing job logic that SQL cannot express."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime, time
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from urllib.parse import urljoin

from shelftrack.schemas import CATALOG, REFRESHED_COLUMNS, SNAPSHOT_COLUMNS


@dataclass
class _Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def descendants(self) -> Iterator["_Element"]:
        for child in self.children:
            if isinstance(child, _Element):
                yield child
                yield from child.descendants()

    def text(self) -> str:
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.path = [_Element("", {})]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = _Element(tag, {key: value or "" for key, value in reversed(attrs)})
        self.path[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_page_cards(html: str | None, url: str) -> list[dict]:
    """Parse a page into a full element tree and extract its product cards."""
    css_classes = {
        "price_raw": "ooOxS",
        "sold_raw": "sales",
        "original_price_raw": "del",
        "shop_location_raw": "item-location",
    }
    cards, empty_element = [], _Element("", {})
    for element in _TreeBuilder(html or "").path[0].descendants():
        if (
            element.tag != "div"
            or element.attributes.get("data-qa-locator") != "product-item"
        ):
            continue
        descendants = list(element.descendants())
        link = next(
            (
                node
                for node in descendants
                if node.tag == "a" and "title" in node.attributes
            ),
            empty_element,
        )
        href = link.attributes.get("href", "")
        card = {
            "name_raw": " ".join(link.text().split()),
            "product_url": urljoin(url, href) if href else "",
        }
        spans = [node for node in descendants if node.tag == "span"]
        for name, css_class in css_classes.items():
            matches = [
                span
                for span in spans
                if css_class in span.attributes.get("class", "").split()
            ]
            card[name] = " ".join(matches[0].text().split()) if matches else ""
        cards.append(card)
    return cards


def deduplicate_fetches(fetches: Iterable[dict]) -> list[dict]:
    """Deduplicate and sort fetches by ``fetch_id``."""
    return [row for _, row in sorted({row["fetch_id"]: row for row in fetches}.items())]


def extract_all_cards(search_pages: Iterable[dict]) -> list[dict]:
    """Return every card with its position and the columns of its page."""
    return [
        {**page, "pos": pos, **card}
        for page in deduplicate_fetches(search_pages)
        for pos, card in enumerate(parse_page_cards(page["html"], page["url"]))
    ]


def is_complete(card: dict) -> bool:
    return bool(card["name_raw"] and card["price_raw"] and card["product_url"])


def extract_capped_cards(
    search_pages: Iterable[dict], terms: Iterable[dict], max_cards: int
) -> list[dict]:
    """Return the first ``max_cards`` complete cards per planned search term and crawl date."""
    term_ids = {term["search_query"]: term["term_id"] for term in terms}
    latest_pages = {
        (page["crawl_date"], term_ids[page["search_query"]], page["page"]): page
        for page in deduplicate_fetches(search_pages)
        if page["search_query"] in term_ids and 1 <= page["page"] <= 6
    }
    cards_by_crawl = defaultdict(list)
    for (day, term_id, _), page in sorted(latest_pages.items()):
        cards_by_crawl[day, term_id] += filter(is_complete, extract_all_cards([page]))
    return [
        {**card, "term_id": term_id, "card_no": card_no}
        for (_, term_id), cards in cards_by_crawl.items()
        for card_no, card in enumerate(cards[:max_cards], 1)
    ]


def parse_page_rating(html: str | None) -> tuple[int, float]:
    """Extract the review count and score from a product page's JSON-LD, defaulting to zeros."""
    scripts = re.findall(r"(?is)<script(\s[^>]*)>(.*?)</script>", html or "")
    for attributes, body in scripts:
        if ' type="application/ld+json"' not in attributes.lower():
            continue
        try:
            document = json.loads(body.strip().lstrip("<!-").rstrip("->"))
        except ValueError:
            continue
        for candidate in document if isinstance(document, list) else [document]:
            match candidate:
                case {"aggregateRating": dict(rating)} if rating:
                    values = [
                        rating.get(key) or 0 for key in ("reviewCount", "ratingValue")
                    ]
                    if all(
                        re.fullmatch(r"-?\d+(\.\d+)?", str(value)) for value in values
                    ):
                        return math.trunc(float(values[0])), float(values[1])
    return 0, 0.0


def get_first_successful_rating(
    fetches: Iterable[dict], order_by: str
) -> tuple[int | None, int, float]:
    """Return the ID and rating of the first successful fetch, sorted by ``order_by``, then ID."""
    successful = [
        row for row in fetches if row["status"] is not None and row["status"] < 400
    ]
    first = min(
        successful, key=lambda row: (row[order_by], row["fetch_id"]), default=None
    )
    return (
        (first["fetch_id"], *parse_page_rating(first["html"]))
        if first
        else (None, 0, 0.0)
    )


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    """Group rows by the given columns. Missing keys map to an empty list."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


class RowByRowWarehouse:
    """An in-memory catalog and history, loaded one listing at a time."""

    def __init__(self, catalog: Iterable[dict] = (), history: Iterable[dict] = ()):
        self.catalog = {(row["name"], row["source"]): dict(row) for row in catalog}
        self.history = {
            (row["name"], row["source"], row["crawl_date"]): row for row in history
        }

    def run(self, listings: list[dict]) -> None:
        """Upsert one date's listings (including metrics) in order, then snapshot the catalog."""
        valid_rows = [row for row in map(self.stored_form, listings) if row]
        for row in valid_rows:
            product = self.catalog.setdefault((row["name"], row["source"]), row)
            product.update({name: row[name] for name in REFRESHED_COLUMNS})
        for key, product in self.catalog.items() if valid_rows else ():
            snapshot = {name: product[name] for name in SNAPSHOT_COLUMNS}
            self.history.setdefault((*key, listings[0]["crawl_date"]), snapshot)

    @staticmethod
    def stored_form(listing: dict) -> dict | None:
        required_columns = (
            "name",
            "source",
            "price",
            "sold_count",
            "brand",
            "category",
        )
        int_columns = (
            "price",
            "sold_count",
            "review_count",
            "original_price",
            "shipping_fee_est",
        )
        score = Decimal(repr(listing["review_score"] or 0.0))
        if (
            any(listing[name] is None for name in required_columns)
            or not score.is_finite()
        ):
            return None
        score = score.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(score) >= 10 or any(
            not -(2**31) <= (listing[name] or 0) < 2**31 for name in int_columns
        ):
            return None
        return {name: listing.get(name) for name in CATALOG} | {
            "review_count": listing["review_count"] or 0,
            "review_score": score,
            "crawled_at": datetime.combine(listing["crawl_date"], time(), UTC),
        }
