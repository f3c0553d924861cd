"""Small tables full of odd rows. All content, the corrupted lines too, is made up for the tests."""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfmatch.sources.tables import SCHEMAS
from tests.brute_force import add_typos

CURRENCIES = [("USD", 2), ("JPY", 0), ("KWD", 3)]
DATE = "2015-03-13T20:30:00.000-05:00"
START = datetime(2024, 3, 8)

# Manufacturer, family and model. Acme is the crowded maker, with most of the listings.
CATALOG = [
    *[
        ("Acme", "Orbit", model)
        for model in ("QX-750", "QX-760", "QX 750", "X5", "X5 Zoom")
    ],
    *[("Acme", "Cyberline", model) for model in ("DSC-W310", "DSC-W320", "DSC-W3100")],
    *[
        ("Acme", family, "QX-750")
        for family in ("Orbit", "Orbitt", "Orbit Pro", "", "--", None)
    ],
    ("ACME", "Orbit", "QX-750"),
    ("Acme ", "Orbit", "QX-770"),
    ("Acme", "Orbit", "??"),
    ("Acme", "", ""),
    ("Acme", None, "T5"),
    ("Acme", "Lumen", "a1 b2 c3 d4 e5"),
    ("Acme", "Lumen", "LONG" + "0123456789" * 7),
    ("Acme", "Lumen", "Z\xa09"),
    ("Brand-X", "Nova", "Z9"),
    ("Zenithal", "Nova", "P90"),
    ("Zenithel", "Nova", "P90"),
    ("Zenithal Imaging", "Vista", "P900"),
    ("Big Old Fine Optical Company", "Terra", "T100"),
    ("Very Big Old Fine Optical Works", "Terra", "T200"),
    ("İzmirtek", "ΟΔΟΣ", "Ж12"),
    ("光学社", "夜景", "KG-5"),
    ("", "Orbit", "QX-750"),
    ("&", "Orbit", "QX-750"),
    (None, "Orbit", "QX-750"),
    ("Lonely", "Solo", None),
    ("Unsold", "Solo", "U1"),
]
TITLE_TEMPLATES = [
    "{maker} {family} {model} 12MP Camera (Red)",
    "{maker} {family} {model}",
    "{maker} {model} {family}",
    "{maker} {model} Camera",
    "{family} {model} by {maker} 😀",
    "{maker} {family} 12MP {model}",
    "{maker}\t{family}\n{model}\xa0",
    "{maker}\xa0{family}  {model} cafe\u0301",
    "Case for {maker} {family} {model}, X5 / DSC-W320 / QX 760",
    "{maker} {family} NEW77 Camera",
    "{maker} {family} {model} " + "with much more " * 30,
]
MANUFACTURER_TEMPLATES = ["{}"] * 7 + [
    "{} Optics Ltd",
    "{} 42",
    " {}®",
    "",
    "-",
    "Reseller",
]
PRICES = [
    "35.9",
    "35.90",
    " 3.59e1 ",
    "120",
    "120",
    "+99.",
    "1.00",
    "9000",
    ".5",
    "7.255",
]
EDGE_CASE_PRICES = [
    "0",
    "-0",
    "-4",
    "1,299",
    "",
    "1e15",
    "999999999999999",
    "NaN",
    "٣",
    "1e-9999",
    None,
]
INVALID_LINES = [
    "",
    " \t",
    "[1]",
    '"text"',
    "{}",
    "{'a': 'b'}",
    '{"a": "b",}',
    '{"title": "cut',
]


def make_edge_case_rows():
    """The rows of every table, the same on each call."""
    rng = random.Random(7)
    products = [
        ((number - 3) * 2**40, f"{family} {model}".upper(), maker, model, family, DATE)
        for number, (maker, family, model) in enumerate(CATALOG)
    ]
    products.append((7, None, "Acme", "QX-750", "Orbit", None))
    listings, reviews = _make_listings_and_reviews(rng, products)
    return {
        "currencies": CURRENCIES,
        "products": products,
        "listings": listings + rng.sample(listings, 20),
        "match_reviews": reviews,
        "product_changes": _make_product_changes(rng, products),
        "product_lines": _product_lines(products),
        "listing_lines": _make_listing_lines(listings),
        "text_pairs": _make_text_pairs(rng, listings),
    }


def write(folder, rows):
    """Write each table to the folder, empty unless it has ``rows``, and return the folder."""
    types = {"bigint": "int64", "int": "int32", "timestamp_ntz": "timestamp[us]"}
    for table, definition in SCHEMAS.items():
        fields = [column.split() for column in definition.split(", ")]
        schema = pa.schema([(name, types.get(kind, kind)) for name, kind in fields])
        named = [dict(zip(schema.names, row)) for row in rows.get(table, [])]
        pq.write_table(pa.Table.from_pylist(named, schema), folder / f"{table}.parquet")
    return str(folder)


def _make_listings_and_reviews(rng, products):
    listings, reviews = [], []
    for listing_id in range(-9, 900, 3):
        product_id, _, maker, model, family, _ = rng.choice(
            products + products[:1] * 10
        )
        title = rng.choice(TITLE_TEMPLATES).format(
            maker=maker or "", family=family or "", model=model or ""
        )
        seller = rng.choice(MANUFACTURER_TEMPLATES).format(maker or "")
        title = rng.choice(
            [title] * 20 + [add_typos(rng, title, 2)] * 8 + ["", "***", None]
        )
        seller = rng.choice([seller] * 20 + [add_typos(rng, seller, 1)] * 5 + [None])
        currency = rng.choice(["USD"] * 8 + ["JPY", "KWD", "usd", None])
        received = START + timedelta(hours=rng.randrange(24 * 6))
        delay = rng.choice([-1, 0, 5, 48, 49, None])
        seen = None if delay is None else received - timedelta(hours=delay)
        price = rng.choice(PRICES * 5 + EDGE_CASE_PRICES)
        listings.append((listing_id, title, seller, currency, price, seen, received))

        for shown in rng.choices(
            [product_id, rng.choice(products)[0], 404], [5, 3, 1], k=2
        ):
            right = "match" if shown == product_id else "other"
            right = "accessory" if "Case" in (title or "") else right
            verdict = rng.choice([right] * 8 + ["match", "other", "Match", None])
            reviews.append((len(reviews), listing_id, shown, verdict, "r1", received))
    return listings, reviews


def _make_product_changes(rng, products):
    changes = []
    for change_id in range(40):
        product_id = rng.choice([product[0] for product in products[:14]] + [901, 902])
        kind = rng.choice(["upsert"] * 4 + ["delete"] * 2 + ["UPSERT"])
        record = (None,) * 5 if kind == "delete" else rng.choice(products)[1:]
        changed = START + timedelta(days=rng.randrange(3))
        received = START + timedelta(hours=4 * change_id)
        changes.append((change_id, product_id, kind, *record, changed, received))
    return changes + changes[:3]


def _product_lines(products):
    keys = ("product_name", "manufacturer", "model", "family", "announced-date")
    objects = [dict(zip(keys, product[1:])) for product in products]
    dates = [
        "2015-03-14T01:30:00.000Z",
        "2001-01-01T00:00:00.000+0530",
        "2015-02-30T00:00:00.000Z",
    ]
    objects += [objects[0] | {"announced-date": date} for date in dates]
    objects += [
        objects[1] | {"family": 5},
        objects[1] | {"model": ["x"]},
        objects[1] | {"x": {}},
    ]
    return _make_jsonl_rows(objects, 12)


def _make_listing_lines(listings):
    keys = ("title", "manufacturer", "currency", "price")
    objects = [dict(zip(keys, listing[1:])) for listing in listings]
    objects.sort(key=lambda line: (line["currency"], line["price"]) != ("USD", "120"))
    return _make_jsonl_rows(objects + objects[:9] + [objects[0] | {"price": 35.9}], 10)


def _make_jsonl_rows(objects, per_file):
    texts = [
        json.dumps(line, ensure_ascii=place % 2) for place, line in enumerate(objects)
    ]
    numbered = enumerate(texts + INVALID_LINES)
    return [
        (number, f"part-{number // per_file}.jsonl", text) for number, text in numbered
    ]


def _make_text_pairs(rng, listings):
    texts = [
        None,
        "",
        " ",
        "qx750",
        "qx760",
        "a😀b",
        "😀😀",
        "abc",
        "abcdefghij",
        "Acme Orbit",
    ]
    pairs = [(left, right) for left in texts for right in texts]
    pairs += [(rng.choice([row[2], "Orbit QX-750"]), row[1]) for row in listings[:60]]
    thresholds = [None, math.nan, 0.0, 0.2, 0.7, 1.0, -1.0]
    return [
        (number, *pair, *rng.choices(thresholds, k=2))
        for number, pair in enumerate(pairs)
    ]
