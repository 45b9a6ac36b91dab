"""DuckDB reference SQL for the auction queries."""

_SPLIT = """
SELECT *, row_number() OVER (ORDER BY auction_no) AS position,
       if(5 * position <= 3 * count(*) OVER (), 'train', 'validation') AS split
FROM auctions
WHERE competitive IN (0, 1) AND seller_rating IS NOT NULL AND duration IS NOT NULL
  AND isfinite(close_price) AND isfinite(open_price)
"""

ORDERED_SPLIT = f"SELECT auction_no, position, split FROM ({_SPLIT})"

LEVEL_RATES = f"""
WITH levels AS (
    SELECT unnest(['category', 'currency', 'end_day']) AS predictor,
           unnest([category, currency, end_day]) AS level, competitive
    FROM ({_SPLIT}) WHERE split = 'train'
)
SELECT predictor, level, count(*) AS auctions, avg(competitive) AS rate
FROM levels WHERE level IS NOT NULL GROUP BY ALL
"""

MERGED_LEVELS = """
SELECT auction_no,
    CASE
        WHEN category IN ('Antique/Art/Craft', 'Business/Industrial', 'Collectibles', 'Computer')
            THEN 'Category1'
        WHEN category IN ('Automotive', 'Books', 'Coins/Stamps', 'Jewelry', 'Toys/Hobbies')
            THEN 'Category2'
        WHEN category = 'Music/Movie/Game' THEN 'Category3'
        WHEN category = 'Pottery/Glass' THEN 'Category4'
        WHEN category = 'Clothing/Accessories' THEN 'Category5'
        WHEN category IN ('Electronics', 'Home/Garden', 'SportingGoods') THEN 'Category6'
        WHEN category IN ('EverythingElse', 'Health/Beauty') THEN 'Category7'
        WHEN category = 'Photography' THEN 'Category8'
        ELSE category END AS category,
    CASE
        WHEN currency IN ('EUR', 'US') THEN 'Currency1'
        WHEN currency = 'GBP' THEN 'Currency2'
        ELSE currency END AS currency,
    CASE
        WHEN end_day IN ('Mon', 'Tue', 'Thu') THEN 'Day1'
        WHEN end_day = 'Sat' THEN 'Day2'
        WHEN end_day = 'Sun' THEN 'Day3'
        WHEN end_day IN ('Wed', 'Fri') THEN 'Day4'
        ELSE end_day END AS end_day
FROM auctions
"""

DUMMY_FEATURES = f"""
WITH named AS (
    SELECT auction_no, split,
           [seller_rating, duration, close_price, open_price]::DOUBLE[] AS amounts,
           ['category_' || m.category, 'currency_' || m.currency, 'end_day_' || m.end_day] AS own
    FROM ({_SPLIT}) JOIN ({MERGED_LEVELS}) m USING (auction_no)
),
seen AS (SELECT DISTINCT unnest(own) AS name FROM named WHERE split = 'train'),
encoded AS (
    SELECT *, (
        SELECT coalesce(list(name ORDER BY name), []) FROM seen WHERE name IS NOT NULL
    ) AS known
    FROM named
)
SELECT auction_no, split,
       amounts || [list_contains(own, name)::DOUBLE FOR name IN known] AS features,
       [name FOR name IN known IF list_contains(own, name)] AS active
FROM encoded
"""
