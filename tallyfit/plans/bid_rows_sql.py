"""DuckDB reference queries for the jobs in ``bid_rows``."""

FIRST_BIDS = "SELECT row_number() OVER (ORDER BY bid_id) AS row_no, * FROM auction_bids QUALIFY row_no <= 20"

NTH_BID = "SELECT row_number() OVER (ORDER BY bid_id) AS row_no, * FROM auction_bids QUALIFY row_no IN (5, 50)"

AUCTION_SUBSET_UNION = """
SELECT * FROM auction_bids WHERE auctionid = 1643075711 AND bid >= 500 AND NOT isnan(bid)
UNION ALL
SELECT * FROM auction_bids WHERE auctionid = 1643075711
"""

BID_AMOUNT_SET_FILTER = (
    "SELECT * FROM auction_bids WHERE bid BETWEEN 400 AND 500 AND bid = floor(bid)"
)

DISTINCT_BID_ROWS = "SELECT DISTINCT * FROM auction_bids"

DISTINCT_AUCTION_IDS = "SELECT DISTINCT auctionid FROM auction_bids"

AUCTIONID_CASTS = """
SELECT bid_id, auctionid::TEXT AS auctionid_text, try_cast(auctionid AS INT) AS auctionid_int FROM auction_bids
"""

ITEM_SPACE_REMOVAL = "SELECT bid_id, replace(item, ' ', '') AS item FROM auction_bids"

FILL_MISSING_BIDDER = (
    "SELECT * REPLACE (coalesce(bidder, 'unknown_bidder') AS bidder) FROM auction_bids"
)

# DuckDB's levenshtein counts bytes, so encode each character as one byte: its index among the bidder's distinct
# characters. This preserves the distance, which depends only on which item characters match which bidder characters.
AUCTION_ENRICH = """
SELECT bid_id, auctionid, bid,
       ln(if(auctionid > 0, auctionid, NULL)) AS auctionid_log,
       if(auctionid = 1643075711, 1, 0) AS is_watched,
       left(CASE WHEN printed LIKE '%e-%' THEN if(bid < 0, '-0.', '0.0')
                 WHEN printed LIKE '%e%' THEN replace(split_part(printed, 'e', 1), '.', '') || '00'
                 ELSE printed END, 3) AS bid_trim,
       2 * if(isnan(bid), NULL, bid) AS bid_doubled,
       levenshtein(
           array_to_string([chr(1 + ifnull(list_position(alphabet, c), 0)) FOR c IN bidder_chars], ''),
           array_to_string([chr(1 + ifnull(list_position(alphabet, c), 0)) FOR c IN item_chars], '')
       )::INT AS name_distance
FROM (
    SELECT *, if(isnan(bid), NULL, bid)::TEXT AS printed, regexp_extract_all(item, '(?s).') AS item_chars,
           regexp_extract_all(bidder, '(?s).') AS bidder_chars, list_distinct(bidder_chars) AS alphabet
    FROM auction_bids
)
"""
