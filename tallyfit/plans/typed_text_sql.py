"""DuckDB reference queries for the jobs in ``typed_text``."""


def _parse_date_strict_sql(column: str, date_format: str) -> str:
    """Build SQL that parses a date, giving NULL unless it round-trips to the input string and is in years 1-9999."""
    parsed = f"try_strptime({column}, '{date_format}')::DATE"
    return f"if(strftime({parsed}, '{date_format}') = {column} AND year({parsed}) BETWEEN 1 AND 9999, {parsed}, NULL)"


DATE_GAPS = f"""
SELECT *, (date2 - date1)::INT AS gap_days
FROM (SELECT pair_id, {_parse_date_strict_sql("date1", "%d-%m-%Y")} AS date1, {_parse_date_strict_sql("date2", "%d-%m-%Y")} AS date2
      FROM date_pairs)
"""

PURCHASE_DATE_PARSE = f"""
SELECT purchase_id, CASE WHEN iso IS NOT NULL THEN 'iso' WHEN us IS NOT NULL THEN 'us' END AS date_style,
       coalesce(iso, us) AS purchased_on, epoch(purchased_on)::BIGINT AS epoch_seconds
FROM (SELECT purchase_id, {_parse_date_strict_sql("purchase_date", "%Y-%m-%d")} AS iso,
             {_parse_date_strict_sql("purchase_date", "%m/%d/%Y")} AS us
      FROM purchases)
"""

CATEGORY_SPLIT = "SELECT purchase_id, string_split(categories, ',') AS tags, len(tags)::INT AS n_tags FROM purchases"

CATEGORY_FREQUENCIES = """
SELECT tag, count(*) AS n_uses, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT unnest(string_split(categories, ',')) AS tag FROM purchases)
WHERE tag <> ''
GROUP BY tag
"""
