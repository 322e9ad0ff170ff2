"""Tests for normalizing summaries and details into listings. All cases share a single Spark plan."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from decimal import Decimal

import pytest

from flatlens import schemas
from flatlens.operators import normalize
from tests.samples import (
    CODE_LABELS,
    make_detail_fetch,
    make_df,
    items,
    make_page_fetch,
    summary,
)
from tests.support import index_by_key


@dataclass(frozen=True)
class NormalizationCase:
    """The ``expected`` column values for the summary overrides in ``listed`` and an optional detail ``body``."""

    expected: dict
    body: object = None
    listed: dict = field(default_factory=dict)
    market: str = "sale"


def expected_rejection(reason: str) -> dict:
    return {"outcome": "failed", "reason": reason}


def make_nested_values(*values: object) -> list[dict]:
    return [{"value": value} for value in values]


SAVED = {"outcome": "saved", "reason": None}
SKIPPED = {"outcome": "skipped", "reason": None}
ALL_AREAS = items(("Plocha", 61), ("Užitná plocha", 62), ("Užitná ploch", 63))
LOCALITY_FIELDS = {"locality": {"value": "Praha 9"}}

CASES = {
    "first item wins": NormalizationCase(
        {"heating": "1"}, items(("Topení", 1), ("Topení", 9))
    ),
    "first item wins even if null": NormalizationCase(
        {"heating": None}, items(("Topení", None), ("Topení", "plyn"))
    ),
    "list gives its first value": NormalizationCase(
        {"water": "x"}, items(("Voda", make_nested_values("x", "y")))
    ),
    "empty list gives null": NormalizationCase(
        {"water": None, "lift": None}, items(("Voda", []), ("Výtah", []))
    ),
    "object is no text": NormalizationCase(
        {"water": None, "lift": False}, items(("Voda", {"a": 1}), ("Výtah", {"a": 1}))
    ),
    "labels are exact": NormalizationCase(
        {"water": None}, items(("voda", "x"), ("Voda ", "y"))
    ),
    "odd items": NormalizationCase(
        {"water": "x"},
        {"items": [None, 5, {"value": 1}, {"name": "Voda", "value": "x"}]},
    ),
    "items that are no list": NormalizationCase(
        {**SAVED, "water": None, "telco": []}, {"items": {"name": "Voda", "value": "x"}}
    ),
    "numbers keep their spelling": NormalizationCase(
        {"water": "1.50", "sewage": "1e2", "heating": "2.0", "telco": ["3.10", "7"]},
        '{"items": [{"name": "Voda", "value": 1.50}, {"name": "Odpad", "value" : 1e2},'
        ' {"name": "Topení", "value": [{"value": 2.0}]},'
        ' {"name": "Telekomunikace", "value": [{"value": 3.10}, {"value": 7}]}]}',
    ),
    "booleans become text": NormalizationCase({"water": "true"}, items(("Voda", True))),
    "sale reads no rent labels": NormalizationCase(
        {"electricity": None}, items(("Elektřina", "230V"))
    ),
    "rent reads no sale labels": NormalizationCase(
        {
            **SAVED,
            "encumbrance": None,
            "land_area": None,
            "year_built": None,
            "ownership_type": None,
        },
        items(
            ("Věcné břemeno", "ne"),
            ("Plocha pozemku", "55,5"),
            ("Rok stavby", 10**12),
            ("Vlastnictví", 1),
        ),
        market="rent",
    ),
    "flags that mean yes": NormalizationCase(
        {"lift": True, "cellar": True, "garage": True, "gas": True},
        items(("Výtah", "Ano"), ("Sklep", 1), ("Garáž", True), ("Plyn", "YES")),
    ),
    "flags that mean no": NormalizationCase(
        {
            "lift": False,
            "cellar": False,
            "garage": False,
            "gas": False,
            "terrace": None,
        },
        items(("Výtah", "Ne"), ("Sklep", 5), ("Garáž", ""), ("Plyn", " ano")),
    ),
    "rent balcony, second spelling": NormalizationCase(
        {"balcony": True}, items(("Balkón", 1), ("Balkon", 0)), market="rent"
    ),
    "rent balcony, a no doesn't count": NormalizationCase(
        {"balcony": None}, items(("Balkón", False)), market="rent"
    ),
    "sale balcony, one spelling": NormalizationCase(
        {"balcony": None}, items(("Balkón", True))
    ),
    "list elements": NormalizationCase(
        {"equipment_details": ["a", "", "None", "True", "a"]},
        items(
            (
                "Vybavení bytu",
                [{"value": "a"}, {}, *make_nested_values(None, True, "a")],
            )
        ),
    ),
    "list skips scalars": NormalizationCase(
        {"telco": ["b"]},
        items(("Telekomunikace", "a"), ("Telekomunikace", make_nested_values("b"))),
    ),
    "list without a value is empty": NormalizationCase(
        {"telco": []},
        {
            "items": [
                {"name": "Telekomunikace"},
                {"name": "Telekomunikace", "value": make_nested_values("b")},
            ]
        },
    ),
    "floor from text": NormalizationCase(
        {"floor": 3, "floors_total": 5},
        items(("Podlaží", "3. z 5"), ("Počet podlaží", "\xa05")),
    ),
    "basement": NormalizationCase({"floor": -1}, items(("Podlaží", "-1. podlaží"))),
    "ground floor is final": NormalizationCase(
        {"floor": None}, items(("Podlaží", "přízemí")), {"floor": 4}
    ),
    "floor 0 defers to the summary": NormalizationCase(
        {"floor": 4}, items(("Podlaží", 0)), {"floor": "4."}
    ),
    "floor '0' doesn't": NormalizationCase(
        {"floor": 0}, items(("Podlaží", "0")), {"floor": 4}
    ),
    "known code": NormalizationCase(
        {"building_type": "Panelová"}, items(("Stavba", 2))
    ),
    "code as text": NormalizationCase({"building_type": "2"}, items(("Stavba", "2"))),
    "unknown code": NormalizationCase({"building_type": "99"}, items(("Stavba", 99))),
    "true is code 1": NormalizationCase(
        {"furnished": "Vybavený"}, items(("Vybavení", True))
    ),
    "false is no code": NormalizationCase(
        {"furnished": "false"}, items(("Vybavení", False))
    ),
    "numbered district": NormalizationCase(
        {"district": "Praha\xa03", "prague_district_num": 3},
        listed={"locality": "Lipová, Praha\xa03 - Žižkov"},
    ),
    "suburb": NormalizationCase(
        {"district": "Praha-západ", "prague_district_num": None},
        listed={"locality": "Praha-západ"},
    ),
    "bare city": NormalizationCase(
        {"district": "Praha"}, listed={"locality": "Praha - Žižkov"}
    ),
    "another city": NormalizationCase(
        {"district": None, "address_full": "Brno"}, listed={"locality": "Brno"}
    ),
    "sale prefers the summary's address": NormalizationCase(
        {"district": "Praha 1"}, LOCALITY_FIELDS, {"locality": "Praha 1"}
    ),
    "empty address defers": NormalizationCase(
        {"district": "Praha 9"}, LOCALITY_FIELDS, {"locality": ""}
    ),
    "rent prefers an address object": NormalizationCase(
        {"district": "Praha 9"}, LOCALITY_FIELDS, {"locality": "Praha 1"}, "rent"
    ),
    "even an empty one": NormalizationCase(
        {"address_full": None}, {"locality": {}}, {"locality": "Praha 1"}, "rent"
    ),
    "but not address text": NormalizationCase(
        {"district": "Praha 1"},
        {"locality": "Praha 9"},
        {"locality": "Praha 1"},
        "rent",
    ),
    "coordinates round half up": NormalizationCase(
        {"latitude": Decimal("50.0000001"), "longitude": None},
        listed={"gps": {"lat": 50.00000005, "lon": "14"}},
    ),
    "unit price": NormalizationCase(
        {"price_per_m2": Decimal("83333.33")}, listed={"usable_area": "60"}
    ),
    "unit price rounds half even": NormalizationCase(
        {"price_per_m2": Decimal("0.12")}, listed={"price": 5, "usable_area": 40}
    ),
    "area '0' is final": NormalizationCase(
        {"usable_area": 0, "price_per_m2": None}, ALL_AREAS, {"usable_area": "0"}
    ),
    "area 0 defers": NormalizationCase(
        {"usable_area": 61}, ALL_AREAS, {"usable_area": 0}
    ),
    "sale prefers the summary's area": NormalizationCase(
        {"usable_area": 60}, ALL_AREAS, {"usable_area": 60}
    ),
    "rent prefers the detail's area": NormalizationCase(
        {"usable_area": 63}, ALL_AREAS, {"usable_area": 60}, "rent"
    ),
    "price and area round half up": NormalizationCase(
        {"price": 3, "usable_area": Decimal("55.13")},
        listed={"price": 2.5, "usable_area": "55.125"},
    ),
    "rent prefers its own price note": NormalizationCase(
        {"price_note": "own"},
        {"price_czk": {"name": "plain"}, **items(("Poznámka k ceně", "own"))},
        market="rent",
    ),
    "layout from the code": NormalizationCase(
        {"disposition": "3+kk"}, listed={"category_sub_cb": 6}
    ),
    "sale without a code": NormalizationCase({"disposition": "0"}),
    "rent layout from the title": NormalizationCase(
        {"disposition": "2+kk"}, listed={"category_sub_cb": 6}, market="rent"
    ),
    "title from the detail": NormalizationCase(
        {"title": "Byt"}, {"name": {"value": "Byt"}}, {"name": ""}
    ),
    "sale without a title": NormalizationCase({"title": None}, listed={"name": None}),
    "rent without a title": NormalizationCase(
        {"title": ""}, listed={"name": None}, market="rent"
    ),
    "tags": NormalizationCase(
        {"tags": ["a", "a"]},
        listed={"labels": [{"name": "a"}, {"name": ""}, {}, None, {"name": "a"}]},
    ),
    "no detail": NormalizationCase(
        {
            **SAVED,
            "photo_count": 0,
            "seller_type": "private",
            "telco": [],
            "tags": [],
            "is_new_listing": False,
        }
    ),
    "cover photo is the first image's": NormalizationCase(
        {"photo_count": 2, "main_photo_url": None},
        {"_embedded": {"images": [{}, {"_links": {"view": {"href": "b"}}}]}},
    ),
    "agency": NormalizationCase(
        {"seller_name": "Byty", "seller_type": "agency", "seller_id": 5},
        {
            "_embedded": {
                "seller": {
                    "user_id": 5,
                    "user_name": "",
                    "official_name": "Byty",
                    "is_agency": True,
                }
            }
        },
    ),
    "null price": NormalizationCase(SKIPPED, listed={"price": None}),
    "placeholder price": NormalizationCase(
        SKIPPED, listed={"price": 1, "usable_area": "55,5"}
    ),
    "least real price": NormalizationCase(SAVED, listed={"price": 2}),
    "price as text": NormalizationCase(
        expected_rejection("bad_price"), listed={"price": "5000000", "hash_id": None}
    ),
    "no key": NormalizationCase(
        expected_rejection("no_key"), listed={"hash_id": None, "usable_area": "55,5"}
    ),
    "decimal comma": NormalizationCase(
        expected_rejection("bad_area"),
        items(("Podlahová plocha", "55,5"), ("Podlaží", 10**12)),
    ),
    "huge area": NormalizationCase(
        expected_rejection("overflow"), listed={"usable_area": 2_500_000}
    ),
    "huge price": NormalizationCase(
        expected_rejection("overflow"), listed={"price": 1e30}
    ),
    "huge unit price": NormalizationCase(
        expected_rejection("overflow"), listed={"usable_area": 0.01}
    ),
    "huge floor": NormalizationCase(
        expected_rejection("overflow"), items(("Podlaží", "99999999999"))
    ),
    "huge latitude": NormalizationCase(
        expected_rejection("overflow"), listed={"gps": {"lat": 5000}}
    ),
    "huge district": NormalizationCase(
        expected_rejection("overflow"), listed={"locality": "Praha 99999999999"}
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark) -> dict[str, dict]:
    cases_by_id = dict(enumerate(CASES.values()))
    pages = [
        make_page_fetch(i, {**summary(i), **case.listed}, market=case.market)
        for i, case in cases_by_id.items()
    ]
    details = [
        make_detail_fetch(i, i, case.body, market=case.market)
        for i, case in cases_by_id.items()
    ]
    normalized_df = normalize.normalize(
        make_df(spark, schemas.RESULT_PAGES, pages),
        make_df(spark, schemas.LISTING_DETAILS, details),
        CODE_LABELS,
        base_url="https://site.example",
    )
    rows_by_fetch_id = index_by_key(normalized_df, "fetch_id")
    return {name: rows_by_fetch_id[i] for i, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_normalize(outcomes, name):
    expected = CASES[name].expected
    assert {column: outcomes[name][column] for column in expected} == expected


def test_listing_url_includes_market_layout_code_and_hash_id(outcomes):
    sale_row = outcomes["layout from the code"]
    rent_row = outcomes["rent without a title"]
    assert (
        sale_row["listing_url"]
        == f"https://site.example/detail/prodej/byt/6/{sale_row['hash_id']}"
    )
    assert (
        rent_row["listing_url"]
        == f"https://site.example/detail/pronajem/byt/0/{rent_row['hash_id']}"
    )


def test_only_rejected_summaries_retain_raw_json(outcomes):
    assert json.loads(outcomes["price as text"]["summary_json"]) == summary(
        None, price="5000000"
    )
    assert all(
        (row["summary_json"] is None) == (row["reason"] is None)
        for row in outcomes.values()
    )
