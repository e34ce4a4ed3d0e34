"""Test jobs on small synthetic tables against results calculated by hand, independently of any code."""

from math import log, nan

import pytest

from tallyfit.catalog import TABLE_JOBS
from tests import awkward_tables
from tests.helpers import assert_same_rows

TARGET_AUCTION_ID = 1643075711
BIDS = [
    (1, TARGET_AUCTION_ID, 500.0, "ann", 1.0, 3.0, "a b", None),
    (1, TARGET_AUCTION_ID, 500.0, "ann", 1.0, 3.0, "a b", None),
    (2, TARGET_AUCTION_ID, 450.5, "Ann", 2.0, 5.0, "a b", None),
    (3, TARGET_AUCTION_ID, nan, None, 4.0, 5.0, "a b", None),
    (4, 1, 400.0, "\U0001f600b", 2.0, 7.0, " b\t", None),
    (5, None, 12345678.0, None, 2.0, 9.0, " b\t", None),
    (6, 0, None, "bob", None, 1.0, None, None),
]
PURCHASES = [
    (1, TARGET_AUCTION_ID, None, "a,b,,"),
    (1, TARGET_AUCTION_ID, None, "a,b,,"),
    (2, None, None, "a, a"),
    (3, 9, None, ""),
]
# Five predictions in descending order; the first and third tracts are positives (medv > 20).
APPRAISALS = [
    (n, n, "firm", medv, 50.0 - n, None, None)
    for n, medv in enumerate([30.0, 20.0, 21.0, 5.0, 5.0])
]

EXPECTED_BIDDER_TOTALS = {
    None: (12345678.0, 0),
    "ann": (1000.0, 2),
    "Ann": (450.5, 1),
    "\U0001f600b": (400.0, 1),
    "bob": (None, 1),
}
EXPECTED_RANKINGS = {
    "by_sum": list(EXPECTED_BIDDER_TOTALS),
    "by_count": ["ann", "Ann", "bob", "\U0001f600b", None],
}

EXPECTED_ROWS = {
    "auction_subset_union": [BIDS[0]] * 4 + BIDS[2:4],
    "bid_amount_set_filter": [BIDS[0], BIDS[0], BIDS[4]],
    "distinct_bid_rows": BIDS[1:],
    "item_space_removal": [
        (1, "ab"),
        (1, "ab"),
        (2, "ab"),
        (3, "ab"),
        (4, "b\t"),
        (5, "b\t"),
        (6, None),
    ],
    "auction_enrich": [
        *[(1, TARGET_AUCTION_ID, 500.0, log(TARGET_AUCTION_ID), 1, "500", 1000.0, 2)]
        * 2,
        (2, TARGET_AUCTION_ID, 450.5, log(TARGET_AUCTION_ID), 1, "450", 901.0, 3),
        (3, TARGET_AUCTION_ID, nan, log(TARGET_AUCTION_ID), 1, None, None, None),
        (4, 1, 400.0, 0.0, 0, "400", 800.0, 2),
        (5, None, 12345678.0, None, 0, "123", 24691356.0, None),
        (6, 0, None, None, 0, None, None, None),
    ],
    "auction_purchase_join": [
        (TARGET_AUCTION_ID, 3, 1450.5, 2),
        (1, 1, 400.0, None),
        (None, 1, 12345678.0, None),
        (0, 0, None, None),
    ],
    "per_item_regression": [
        ("a b", 4, 2 / 3, 8 / 3, 2 / 3),
        (" b\t", 2, None, None, None),
    ],
    "top_bidders": [
        (ranking, row_no, bidder, *EXPECTED_BIDDER_TOTALS[bidder])
        for ranking, bidders in EXPECTED_RANKINGS.items()
        for row_no, bidder in enumerate(bidders, start=1)
    ],
    "adhoc_sql": [("bid", TARGET_AUCTION_ID, "a b", 3, 483.5, 450.5, 500.0, 49.5, "a")],
    "category_split": [
        *[(1, ["a", "b", "", ""], 4)] * 2,
        (2, ["a", " a"], 2),
        (3, [""], 1),
    ],
    "category_frequencies": [("a", 3, 1 / 2), ("b", 2, 1 / 3), (" a", 1, 1 / 6)],
    "decile_gains": [
        (1, 50.0, 50.0, 1, 1, 0.5, 0.0, 2.5),
        (3, 49.0, 49.0, 1, 0, 0.5, 1 / 3, 0.0),
        (5, 48.0, 48.0, 1, 1, 1.0, 1 / 3, 2.5),
        (7, 47.0, 47.0, 1, 0, 1.0, 2 / 3, 0.0),
        (9, 46.0, 46.0, 1, 0, 1.0, 1.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def few_rows_dir(tmp_path_factory):
    rows_by_table = {
        "auction_bids": BIDS,
        "purchases": PURCHASES,
        "appraisals": APPRAISALS,
        "housing": [],
    }
    return awkward_tables.write(tmp_path_factory.mktemp("few_rows"), rows_by_table)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_matches_hand_calculated_result(spark, few_rows_dir, name):
    assert_same_rows(TABLE_JOBS[name](spark, few_rows_dir), EXPECTED_ROWS[name])
