"""DuckDB reference SQL for the advertising queries."""

from emberkit.plans.text_sql import strip

BID_BOOK = """
WITH budgets AS (
    SELECT market, advertiser_id, coalesce(budget, 0) AS budget FROM ad_bids
    QUALIFY row_number() OVER (PARTITION BY market, advertiser_id ORDER BY line_no) = 1
)
SELECT market, advertiser_id, keyword, line_no, bid, budgets.budget
FROM ad_bids JOIN budgets USING (market, advertiser_id)
WHERE keyword IS NOT NULL AND bid > 0
QUALIFY row_number() OVER (PARTITION BY market, advertiser_id, keyword ORDER BY line_no) = 1
"""

KEYWORD_COVERAGE = f"""
WITH book AS ({BID_BOOK}),
demand AS (
    SELECT market, {strip("q.keyword")} AS keyword, count(*) AS queries
    FROM ad_queries q WHERE q.keyword IS NOT NULL GROUP BY 1, 2
)
SELECT market, keyword, queries, count(bid) AS bidders,
       count(*) FILTER (bid <= budget) AS affordable, max(bid) FILTER (bid <= budget) AS top_bid
FROM demand LEFT JOIN book USING (market, keyword)
GROUP BY ALL
"""
