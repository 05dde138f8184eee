"""DuckDB statements that state what each job returns.

The test suite runs them over the same landed Parquet tables, registered as
views under their table names (``review_feed``, ``product_feed``,
``feed_lines``, ``text_lines``, ``word_tallies``), and compares the rows with
the Spark job's. They are written from the job definitions, independently of
the DataFrame code. DuckDB specifics: ``count(*) FILTER`` instead of
``count_if`` (which is null on all-null input), integer sums cast back to
BIGINT, ``NULLS FIRST`` spelled out, and NaN kept out of ``>=`` tests because
NaN compares above every number.
"""

# Distinct reviews, product lines, the distinct wide table and staged rows.
STAGING_CTES = """
r AS (
  SELECT DISTINCT rating AS user_rating, title AS review_title, text AS review_text,
         asin, parent_asin, user_id, "timestamp", verified_purchase, helpful_vote
  FROM review_feed
),
p AS (
  SELECT average_rating, description AS item_description, features AS item_features,
         main_category, parent_asin, price, rating_number, store, title AS item_title
  FROM product_feed
),
j AS (
  SELECT DISTINCT r.*, p.average_rating, p.item_description, p.item_features,
         p.main_category, p.price, p.rating_number, p.store, p.item_title
  FROM r JOIN p ON r.parent_asin = p.parent_asin
),
s AS (
  SELECT *,
         CASE WHEN isnan(user_rating) THEN 'Neutral'
              WHEN user_rating >= 4 THEN 'Positive'
              WHEN user_rating <= 2 THEN 'Negative'
              ELSE 'Neutral' END AS sentiment,
         CAST(to_timestamp("timestamp" / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day_utc
  FROM j
)
"""


def _with(body: str) -> str:
    return "WITH " + STAGING_CTES.strip() + "\n" + body.strip()


PUBLISH_REVIEW_PRODUCT_SQL = _with("SELECT * FROM j")

JOIN_REVIEWS_PRODUCTS_SQL = """
WITH r AS (
  SELECT DISTINCT rating AS user_rating, title AS review_title, text AS review_text,
         asin, parent_asin, user_id, "timestamp", verified_purchase, helpful_vote
  FROM review_feed
)
SELECT r.*, p.average_rating, p.description AS item_description, p.features AS item_features,
       p.main_category, p.price, p.rating_number, p.store, p.title AS item_title
FROM r JOIN product_feed p ON r.parent_asin = p.parent_asin
"""

CLEAN_REVIEWS_SQL = """
SELECT DISTINCT rating AS user_rating, title AS review_title, text AS review_text,
       asin, parent_asin, user_id, "timestamp", verified_purchase, helpful_vote
FROM review_feed
"""

PRODUCT_SUMMARY_SQL = _with("""
SELECT parent_asin,
       count(*) AS total_reviews,
       avg(user_rating) AS average_rating,
       CAST(sum(helpful_vote) AS BIGINT) AS total_helpful_votes,
       count(*) FILTER (WHERE verified_purchase) AS count_verified_purchases,
       count(*) FILTER (WHERE sentiment = 'Positive') AS positive_reviews,
       count(*) FILTER (WHERE sentiment = 'Negative') AS negative_reviews
FROM s GROUP BY parent_asin
""")

REVIEWS_OVER_TIME_SQL = _with("""
SELECT day_utc AS review_date, count(*) AS review_count
FROM s GROUP BY day_utc ORDER BY review_date NULLS FIRST
""")

STG_REVIEWS_SQL = _with("""
SELECT user_rating, review_title, review_text, asin, parent_asin, user_id,
       make_timestamp("timestamp" * 1000) AS review_date,
       verified_purchase AS is_verified_purchase, helpful_vote, average_rating,
       main_category, price, rating_number, store, item_title,
       row_number() OVER (
         PARTITION BY asin
         ORDER BY "timestamp" NULLS FIRST, user_id NULLS FIRST, user_rating NULLS FIRST,
                  review_title NULLS FIRST, review_text NULLS FIRST, parent_asin NULLS FIRST,
                  verified_purchase NULLS FIRST, helpful_vote NULLS FIRST,
                  average_rating NULLS FIRST, main_category NULLS FIRST, price NULLS FIRST,
                  rating_number NULLS FIRST, store NULLS FIRST, item_title NULLS FIRST
       ) AS review_id,
       sentiment,
       CAST(current_timestamp AT TIME ZONE 'UTC' AS DATE) AS etl_loaded_date
FROM s
""")

PRODUCT_SUMMARY_CHECKS_SQL = _with("""
, ps AS (SELECT parent_asin, count(*) AS total_reviews, avg(user_rating) AS average_rating
         FROM s GROUP BY parent_asin)
, c AS (
  SELECT 'unique' AS check_name, 'parent_asin' AS column_name,
         (SELECT count(*) FROM (SELECT parent_asin FROM ps WHERE parent_asin IS NOT NULL
                                GROUP BY parent_asin HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'parent_asin', count(*) FILTER (WHERE parent_asin IS NULL) FROM ps
  UNION ALL SELECT 'not_null', 'average_rating', count(*) FILTER (WHERE average_rating IS NULL) FROM ps
  UNION ALL SELECT 'not_null', 'total_reviews', count(*) FILTER (WHERE total_reviews IS NULL) FROM ps
)
SELECT check_name, column_name, failures, failures = 0 AS passed FROM c
""")

# Per-category staging: the category is part of every identity and join key.
CATEGORY_CTES = """
r AS (
  SELECT DISTINCT category, rating AS user_rating, title AS review_title, text AS review_text,
         asin, parent_asin, user_id, "timestamp", verified_purchase, helpful_vote
  FROM review_feed
),
p AS (
  SELECT category, average_rating, description AS item_description, features AS item_features,
         main_category, parent_asin, price, rating_number, store, title AS item_title
  FROM product_feed
),
j AS (
  SELECT DISTINCT r.*, p.average_rating, p.item_description, p.item_features,
         p.main_category, p.price, p.rating_number, p.store, p.item_title
  FROM r JOIN p ON r.parent_asin = p.parent_asin AND r.category = p.category
),
s AS (
  SELECT *,
         CASE WHEN isnan(user_rating) THEN 'Neutral'
              WHEN user_rating >= 4 THEN 'Positive'
              WHEN user_rating <= 2 THEN 'Negative'
              ELSE 'Neutral' END AS sentiment,
         CAST(to_timestamp("timestamp" / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day_utc
  FROM j
)
"""


def _with_category(body: str) -> str:
    return "WITH " + CATEGORY_CTES.strip() + "\n" + body.strip()


RATED = "user_rating IS NOT NULL AND NOT isnan(user_rating)"

SENTIMENT_BY_MAIN_CATEGORY_SQL = _with(f"""
SELECT main_category, count(*) AS reviews,
       count(*) FILTER (WHERE sentiment = 'Positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'Negative') AS negative,
       avg(user_rating) FILTER (WHERE {RATED}) AS avg_rating
FROM s GROUP BY main_category
""")

DAILY_SENTIMENT_COUNTS_SQL = _with("""
SELECT day_utc AS review_date, sentiment, count(*) AS review_count FROM s GROUP BY ALL
""")

MONTHLY_PRODUCT_RATINGS_SQL = _with(f"""
SELECT parent_asin, CAST(date_trunc('month', day_utc) AS DATE) AS month, count(*) AS reviews,
       count(*) FILTER (WHERE {RATED}) AS rated,
       avg(user_rating) FILTER (WHERE {RATED}) AS avg_rating
FROM s WHERE "timestamp" IS NOT NULL GROUP BY ALL
""")

STORE_SUMMARY_SQL = _with(f"""
SELECT store, count(DISTINCT parent_asin) AS products, count(*) AS reviews,
       avg(user_rating) FILTER (WHERE {RATED}) AS avg_rating,
       count(*) FILTER (WHERE verified_purchase) AS verified_reviews
FROM s GROUP BY store
""")

VERIFIED_RATING_GAP_SQL = _with(f"""
, g AS (
  SELECT parent_asin,
         count(*) FILTER (WHERE {RATED} AND verified_purchase) AS verified_n,
         avg(user_rating) FILTER (WHERE {RATED} AND verified_purchase) AS verified_avg,
         count(*) FILTER (WHERE {RATED} AND NOT verified_purchase) AS unverified_n,
         avg(user_rating) FILTER (WHERE {RATED} AND NOT verified_purchase) AS unverified_avg
  FROM s GROUP BY parent_asin
)
SELECT *, verified_avg - unverified_avg AS gap FROM g
""")

RATING_HISTOGRAM_PER_PRODUCT_SQL = _with("""
SELECT parent_asin,
       count(*) FILTER (WHERE user_rating = 1.0) AS stars_1,
       count(*) FILTER (WHERE user_rating = 2.0) AS stars_2,
       count(*) FILTER (WHERE user_rating = 3.0) AS stars_3,
       count(*) FILTER (WHERE user_rating = 4.0) AS stars_4,
       count(*) FILTER (WHERE user_rating = 5.0) AS stars_5,
       count(*) FILTER (WHERE user_rating IS NOT NULL
                        AND (isnan(user_rating) OR user_rating NOT IN (1.0, 2.0, 3.0, 4.0, 5.0))) AS other_ratings,
       count(*) FILTER (WHERE user_rating IS NULL) AS unrated
FROM s GROUP BY parent_asin
""")

CATALOG_RATING_GAP_SQL = _with(f"""
, ra AS (SELECT parent_asin, avg(user_rating) FILTER (WHERE {RATED}) AS review_avg
         FROM s GROUP BY parent_asin),
ca AS (SELECT parent_asin, min(average_rating) AS lo, max(average_rating) AS hi
       FROM product_feed WHERE parent_asin IS NOT NULL AND average_rating IS NOT NULL
       GROUP BY parent_asin)
SELECT ra.parent_asin, review_avg,
       CASE WHEN lo = hi THEN lo END AS catalog_avg,
       coalesce(lo <> hi, false) AS catalog_conflict,
       review_avg - CASE WHEN lo = hi THEN lo END AS gap
FROM ra LEFT JOIN ca ON ra.parent_asin = ca.parent_asin
""")

PRICE_BAND_RATINGS_SQL = _with(f"""
, b AS (
  SELECT *, CASE WHEN price IS NULL OR isnan(price) THEN 'unknown'
                 WHEN price < 10 THEN 'under_10' WHEN price < 25 THEN '10_25'
                 WHEN price < 50 THEN '25_50' WHEN price < 100 THEN '50_100'
                 ELSE '100_plus' END AS band
  FROM s
)
SELECT band, count(*) AS reviews, avg(user_rating) FILTER (WHERE {RATED}) AS avg_rating,
       (count(*) FILTER (WHERE sentiment = 'Positive')) / count(*) AS positive_share
FROM b GROUP BY band
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _with("""
, c AS (SELECT main_category, parent_asin, count(*) AS reviews FROM s GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY main_category
                                   ORDER BY reviews DESC, parent_asin ASC) AS rank FROM c)
SELECT main_category, rank, parent_asin, reviews FROM k WHERE rank <= 10
""")

ROLLING_7DAY_REVIEW_VOLUME_SQL = _with("""
, d AS (SELECT day_utc AS review_date, count(*) AS review_count
        FROM s WHERE day_utc IS NOT NULL GROUP BY 1)
SELECT review_date, review_count,
       CAST((SELECT sum(review_count) FROM d AS e
             WHERE e.review_date BETWEEN d.review_date - 6 AND d.review_date) AS BIGINT) AS rolling_7d
FROM d
""")

CUMULATIVE_REVIEWS_PER_PRODUCT_SQL = _with("""
, d AS (SELECT parent_asin, day_utc AS review_date, count(*) AS daily_reviews
        FROM s WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(daily_reviews) OVER (PARTITION BY parent_asin ORDER BY review_date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
          AS cumulative_reviews
FROM d
""")

FIRST_REVIEW_PER_ITEM_SQL = _with("""
, n AS (
  SELECT *, row_number() OVER (
           PARTITION BY asin
           ORDER BY "timestamp" NULLS FIRST, user_id NULLS FIRST, user_rating NULLS FIRST,
                    review_title NULLS FIRST, review_text NULLS FIRST, parent_asin NULLS FIRST,
                    verified_purchase NULLS FIRST, helpful_vote NULLS FIRST,
                    average_rating NULLS FIRST, main_category NULLS FIRST, price NULLS FIRST,
                    rating_number NULLS FIRST, store NULLS FIRST, item_title NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY asin) AS reviews
  FROM s
)
SELECT asin, make_timestamp("timestamp" * 1000) AS review_date, user_id, user_rating, sentiment, reviews
FROM n WHERE rn = 1
""")

AVG_HELPFUL_PER_ITEM_SQL = """
SELECT asin, avg(helpful_vote) AS avg_helpful_vote
FROM (SELECT DISTINCT rating, title, text, asin, parent_asin, user_id, "timestamp",
                      verified_purchase, helpful_vote FROM review_feed)
GROUP BY asin
"""

DROP_INCOMPLETE_REVIEWS_SQL = _with(f"""
SELECT * FROM j WHERE {RATED} AND review_text IS NOT NULL
""")

AUDIT_MISSING_VALUES_SQL = _with(f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE {RATED} AND review_text IS NOT NULL) AS complete_rows,
       count(*) - count(*) FILTER (WHERE {RATED} AND review_text IS NOT NULL) AS missing_rows
FROM j
""")

_REVIEW_NINE = 'rating, title, text, asin, parent_asin, user_id, "timestamp", verified_purchase, helpful_vote'
_PRODUCT_NINE = "average_rating, description, features, main_category, parent_asin, price, rating_number, store, title"

ROW_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT {_REVIEW_NINE} FROM review_feed),
jp AS (SELECT r.*, p.average_rating, p.description, p.features, p.main_category, p.price,
              p.rating_number, p.store, p.title AS item_title
       FROM r JOIN product_feed p ON r.parent_asin = p.parent_asin)
SELECT 'reviews' AS dataset, (SELECT count(*) FROM review_feed) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_REVIEW_NINE} FROM review_feed)) AS distinct_rows
UNION ALL
SELECT 'products', (SELECT count(*) FROM product_feed),
       (SELECT count(*) FROM (SELECT DISTINCT {_PRODUCT_NINE} FROM product_feed))
UNION ALL
SELECT 'review_product', (SELECT count(*) FROM jp), (SELECT count(*) FROM (SELECT DISTINCT * FROM jp))
"""

AUDIT_DUPLICATES_SQL = f"""
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_PRODUCT_NINE} FROM product_feed)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_PRODUCT_NINE} FROM product_feed)) AS duplicate_rows
FROM product_feed
"""

CHECK_UNIQUE_PRODUCT_KEYS_SQL = """
SELECT parent_asin, count(*) AS n_records FROM product_feed
WHERE parent_asin IS NOT NULL GROUP BY parent_asin HAVING count(*) > 1
"""


def _null_count_rows(table: str, dataset: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS failures FROM {table}"
        for c in columns
    )


NULL_COUNTS_PER_FIELD_SQL = (
    _null_count_rows(
        "review_feed",
        "reviews",
        ["rating", "title", "text", "asin", "parent_asin", "user_id", "timestamp",
         "verified_purchase", "helpful_vote"],
    )
    + "\nUNION ALL\n"
    + _null_count_rows(
        "product_feed",
        "products",
        ["average_rating", "description", "features", "main_category", "parent_asin", "price",
         "rating_number", "store", "title"],
    )
)

PRODUCT_KEY_CONFLICTS_SQL = f"""
WITH k AS (SELECT {_PRODUCT_NINE} FROM product_feed WHERE parent_asin IS NOT NULL)
SELECT parent_asin, count(*) AS n_lines,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM k AS k2 WHERE k2.parent_asin = k.parent_asin)) AS n_versions,
       count(DISTINCT price) AS n_prices, count(DISTINCT store) AS n_stores
FROM k GROUP BY parent_asin
HAVING (SELECT count(*) FROM (SELECT DISTINCT * FROM k AS k2 WHERE k2.parent_asin = k.parent_asin)) >= 2
"""

ORPHAN_REVIEWS_SQL = f"""
WITH r AS (SELECT DISTINCT {_REVIEW_NINE} FROM review_feed),
keys AS (SELECT DISTINCT parent_asin FROM product_feed WHERE parent_asin IS NOT NULL),
o AS (SELECT * FROM r WHERE parent_asin IS NULL OR parent_asin NOT IN (SELECT parent_asin FROM keys))
SELECT parent_asin, count(*) AS reviews,
       CASE WHEN parent_asin IS NULL THEN NULL
            ELSE upper(trim(parent_asin)) IN (SELECT upper(trim(parent_asin)) FROM keys) END
         AS normalized_match
FROM o GROUP BY parent_asin
"""

UNREVIEWED_PRODUCTS_SQL = """
SELECT parent_asin, count(*) AS product_lines, max(rating_number) AS max_rating_number
FROM product_feed
WHERE parent_asin IS NOT NULL
  AND parent_asin NOT IN (SELECT parent_asin FROM review_feed WHERE parent_asin IS NOT NULL)
GROUP BY parent_asin
"""

PREVIEW_ROWS_SQL = PRODUCT_SUMMARY_SQL + "\nORDER BY parent_asin LIMIT 20"

TOP_HELPFUL_REVIEWS_SQL = f"""
WITH r AS (SELECT DISTINCT {_REVIEW_NINE} FROM review_feed
           WHERE parent_asin IS NOT NULL AND helpful_vote IS NOT NULL),
k AS (SELECT *, rank() OVER (PARTITION BY parent_asin ORDER BY helpful_vote DESC) AS rank FROM r)
SELECT parent_asin, rank, asin, user_id, "timestamp", helpful_vote, rating FROM k WHERE rank <= 3
"""

REVIEWER_ACTIVITY_SQL = f"""
WITH r AS (SELECT DISTINCT {_REVIEW_NINE} FROM review_feed WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS reviews, count(DISTINCT parent_asin) AS products,
       avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS avg_rating,
       make_timestamp(min("timestamp") * 1000) AS first_review,
       make_timestamp(max("timestamp") * 1000) AS last_review,
       CASE WHEN count(verified_purchase) > 0
            THEN (count(*) FILTER (WHERE verified_purchase)) / count(verified_purchase) END
         AS verified_share
FROM r GROUP BY user_id
"""

LATE_REVIEW_REPORT_SQL = """
WITH l AS (SELECT category, epoch_ms(received_at) - "timestamp" AS lag FROM review_feed),
b AS (SELECT *, CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'early'
                     WHEN lag < 172800000 THEN 'on_time' WHEN lag < 2592000000 THEN 'late'
                     ELSE 'very_late' END AS band FROM l)
SELECT category, band, count(*) AS lines, CAST(floor(max(lag) / 86400000) AS BIGINT) AS max_lag_days
FROM b GROUP BY ALL
"""

DUPLICATE_REVIEW_GROUPS_SQL = f"""
SELECT user_id, asin, parent_asin, "timestamp", count(*) AS lines,
       count(DISTINCT received_at) AS deliveries,
       count(DISTINCT images) + CASE WHEN count(*) FILTER (WHERE images IS NULL) > 0 THEN 1 ELSE 0 END
         AS image_variants
FROM review_feed GROUP BY {_REVIEW_NINE} HAVING count(*) >= 2
"""

WHITESPACE_RUN_RE2 = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)

REVIEW_LENGTH_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT {_REVIEW_NINE} FROM review_feed WHERE parent_asin IS NOT NULL)
SELECT parent_asin, count(*) AS reviews, count(text) AS with_text,
       count(*) FILTER (WHERE regexp_replace(text, '{WHITESPACE_RUN_RE2}', '', 'g') = '') AS empty_texts,
       avg(length(text)) AS avg_length, max(length(text)) AS max_length
FROM r GROUP BY parent_asin
"""

YEARLY_CATEGORY_VOLUME_SQL = f"""
WITH r AS (SELECT DISTINCT category, {_REVIEW_NINE} FROM review_feed)
SELECT category, year(CAST(to_timestamp("timestamp" / 1000.0) AT TIME ZONE 'UTC' AS DATE)) AS year,
       count(*) AS reviews, count(*) FILTER (WHERE verified_purchase) AS verified
FROM r GROUP BY ALL
"""

LATEST_REVIEW_VOTES_SQL = """
WITH k AS (SELECT * FROM review_feed
           WHERE user_id IS NOT NULL AND asin IS NOT NULL AND "timestamp" IS NOT NULL),
m AS (SELECT user_id, asin, "timestamp", max(received_at) AS last_received, count(*) AS lines,
             count(DISTINCT received_at) AS deliveries FROM k GROUP BY ALL)
SELECT m.user_id, m.asin, m."timestamp",
       (SELECT max(helpful_vote) FROM k WHERE k.user_id = m.user_id AND k.asin = m.asin
          AND k."timestamp" = m."timestamp" AND k.received_at = m.last_received) AS helpful_vote,
       lines, deliveries, last_received
FROM m
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '{WHITESPACE_RUN_RE2}')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""

TOKENIZE_WHITESPACE_SQL = f"""
WITH t AS (SELECT line_id,
                  list_filter(regexp_split_to_array(value, '{WHITESPACE_RUN_RE2}'), lambda x: x <> '') AS toks
           FROM text_lines)
SELECT line_id, CAST(unnest(range(1, len(toks) + 1)) AS BIGINT) AS position, unnest(toks) AS token
FROM t WHERE len(toks) > 0
"""

SUM_WORD_COUNTS_SQL = """
SELECT word, CAST(sum(word_count) AS BIGINT) AS word_count FROM word_tallies GROUP BY word
"""

REVIEW_TEXT_WORD_COUNT_SQL = f"""
WITH r AS (SELECT DISTINCT {_REVIEW_NINE} FROM review_feed WHERE text IS NOT NULL)
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(text), '{WHITESPACE_RUN_RE2}')) AS word FROM r)
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_BY_SENTIMENT_SQL = f"""
WITH r AS (SELECT DISTINCT {_REVIEW_NINE} FROM review_feed WHERE text IS NOT NULL),
l AS (SELECT CASE WHEN isnan(rating) THEN 'Neutral' WHEN rating >= 4 THEN 'Positive'
                  WHEN rating <= 2 THEN 'Negative' ELSE 'Neutral' END AS sentiment,
             unnest(regexp_split_to_array(lower(text), '{WHITESPACE_RUN_RE2}')) AS word FROM r)
SELECT sentiment, word, count(*) AS count FROM l WHERE word <> '' GROUP BY ALL
"""

SCAN_CATEGORY_SQL = f"""
SELECT {_REVIEW_NINE} FROM review_feed WHERE category = 'Skin_Care'
"""

PRODUCT_SUMMARY_BY_CATEGORY_SQL = _with_category("""
SELECT category, parent_asin,
       count(*) AS total_reviews,
       avg(user_rating) AS average_rating,
       CAST(sum(helpful_vote) AS BIGINT) AS total_helpful_votes,
       count(*) FILTER (WHERE verified_purchase) AS count_verified_purchases,
       count(*) FILTER (WHERE sentiment = 'Positive') AS positive_reviews,
       count(*) FILTER (WHERE sentiment = 'Negative') AS negative_reviews
FROM s GROUP BY category, parent_asin
""")

REVIEWS_OVER_TIME_BY_CATEGORY_SQL = _with_category("""
SELECT category, day_utc AS review_date, count(*) AS review_count FROM s GROUP BY ALL
""")

CLEAN_TO_PARQUET_SQL = CLEAN_REVIEWS_SQL

FULL_REFRESH_SQL = _with_category("""
, ps AS (SELECT category, parent_asin, count(*) AS total_reviews, avg(user_rating) AS average_rating
         FROM s GROUP BY ALL),
cats AS (SELECT category FROM review_feed UNION SELECT category FROM product_feed),
u AS (SELECT category, count(*) FILTER (WHERE n > 1) AS f
      FROM (SELECT category, parent_asin, count(*) AS n FROM ps
            WHERE parent_asin IS NOT NULL GROUP BY ALL)
      GROUP BY category),
nn AS (SELECT category,
              count(*) FILTER (WHERE parent_asin IS NULL) AS a,
              count(*) FILTER (WHERE average_rating IS NULL) AS b,
              count(*) FILTER (WHERE total_reviews IS NULL) AS c
       FROM ps GROUP BY category),
rep AS (
  SELECT cats.category, 'unique' AS check_name, 'parent_asin' AS column_name, coalesce(u.f, 0) AS failures
  FROM cats LEFT JOIN u ON cats.category = u.category
  UNION ALL SELECT cats.category, 'not_null', 'parent_asin', coalesce(nn.a, 0)
  FROM cats LEFT JOIN nn ON cats.category = nn.category
  UNION ALL SELECT cats.category, 'not_null', 'average_rating', coalesce(nn.b, 0)
  FROM cats LEFT JOIN nn ON cats.category = nn.category
  UNION ALL SELECT cats.category, 'not_null', 'total_reviews', coalesce(nn.c, 0)
  FROM cats LEFT JOIN nn ON cats.category = nn.category
)
SELECT category, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM rep
""")

INCREMENTAL_DEDUP_APPEND_SQL = f"""
SELECT rating AS user_rating, title AS review_title, text AS review_text, asin, parent_asin,
       user_id, "timestamp", verified_purchase, helpful_vote,
       CAST(min(received_at) AS DATE) AS first_landed
FROM review_feed GROUP BY {_REVIEW_NINE}
"""

INCREMENTAL_PRODUCT_SUMMARY_SQL = PRODUCT_SUMMARY_SQL

INCREMENTAL_REVIEWS_OVER_TIME_SQL = _with("""
SELECT day_utc AS review_date, count(*) AS review_count FROM s GROUP BY day_utc
""")

LATEST_PRODUCT_SNAPSHOT_SQL = """
SELECT parent_asin, max(received_at) AS received_at, count(*) AS lines
FROM product_feed WHERE parent_asin IS NOT NULL GROUP BY parent_asin
"""

PRODUCT_HISTORY_VERSIONS_SQL = f"""
WITH v AS (SELECT {_PRODUCT_NINE}, min(received_at) AS valid_from
           FROM product_feed WHERE parent_asin IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER w AS version_no, lead(valid_from) OVER w AS valid_to
      FROM v WINDOW w AS (PARTITION BY parent_asin
                          ORDER BY valid_from, price NULLS FIRST, title NULLS FIRST, store NULLS FIRST,
                                   average_rating NULLS FIRST, rating_number NULLS FIRST,
                                   main_category NULLS FIRST, description NULLS FIRST,
                                   features NULLS FIRST))
SELECT parent_asin, version_no, average_rating, description, features, main_category, price,
       rating_number, store, title, valid_from, valid_to, valid_to IS NULL AS is_current
FROM n
"""

STREAMING_DAILY_REVIEW_COUNTS_SQL = f"""
SELECT CAST(to_timestamp("timestamp" / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS review_date,
       count(*) AS review_count
FROM (SELECT DISTINCT {_REVIEW_NINE} FROM review_feed) GROUP BY 1
"""

STREAMING_PRODUCT_SUMMARY_SQL = PRODUCT_SUMMARY_SQL

STREAMING_DEDUP_REVIEWS_SQL = f"""
SELECT {_REVIEW_NINE}, min(received_at) AS first_received FROM review_feed GROUP BY ALL
"""

STREAMING_HOURLY_ARRIVALS_SQL = f"""
WITH g AS (SELECT category, date_trunc('hour', received_at) AS window_start, {_REVIEW_NINE},
                  count(*) AS n
           FROM review_feed GROUP BY ALL)
SELECT category, window_start, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_reviews
FROM g GROUP BY category, window_start
"""

# Raw feed lines read with DuckDB's JSON functions: a line is read when it is
# one JSON object (after a trailing carriage return and blanks), and a member
# is taken only when its JSON type fits the declared field.
_LINE = "trim(regexp_replace(value, '\\r$', ''))"
_OBJECT = f"(json_valid({_LINE}) AND starts_with({_LINE}, '{{'))"
# Lines that are not objects are read as an empty object, so that no JSON
# function is applied to broken text.
_SAFE = f"CASE WHEN {_OBJECT} THEN {_LINE} ELSE '{{}}' END"
_BLANK = "(regexp_replace(value, '[ \\t\\r]', '', 'g') = '')"

_REVIEW_KINDS = [
    ("rating", "double"), ("title", "string"), ("text", "string"), ("asin", "string"),
    ("parent_asin", "string"), ("user_id", "string"), ("timestamp", "bigint"),
    ("verified_purchase", "boolean"), ("helpful_vote", "bigint"),
]
_PRODUCT_KINDS = [
    ("average_rating", "double"), ("description", "array"), ("features", "array"),
    ("main_category", "string"), ("parent_asin", "string"), ("price", "double"),
    ("rating_number", "bigint"), ("store", "string"), ("title", "string"),
]
_OK_TYPES = {
    "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "bigint": "('BIGINT', 'UBIGINT')",
    "boolean": "('BOOLEAN')",
    "array": "('ARRAY')",
}


def _member(name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    jtype = f"json_type(l, {path})"
    if kind == "string":
        value = f"json_extract_string(l, {path})"
    elif kind == "double":
        value = f"CAST(json_extract_string(l, {path}) AS DOUBLE)"
    elif kind == "bigint":
        value = f"CAST(json_extract_string(l, {path}) AS BIGINT)"
    elif kind == "boolean":
        value = f"json_extract_string(l, {path}) = 'true'"
    else:
        value = f"json_extract_string(l, '$.\"{name}\"[*]')"
    if kind == "string":
        return f"CASE WHEN is_object AND {jtype} <> 'NULL' THEN {value} END AS \"{name}\""
    return f"CASE WHEN is_object AND {jtype} IN {_OK_TYPES[kind]} THEN {value} END AS \"{name}\""


def _mismatch(kinds) -> str:
    parts = [
        f"(json_type(l, '$.\"{n}\"') IS NOT NULL AND json_type(l, '$.\"{n}\"') <> 'NULL' "
        f"AND json_type(l, '$.\"{n}\"') NOT IN {_OK_TYPES[k]})"
        for n, k in kinds
        if k != "string"
    ]
    return " OR ".join(parts)


def _parsed_lines(feed: str, kinds) -> str:
    members = ",\n       ".join(_member(n, k) for n, k in kinds)
    return f"""
WITH f AS (SELECT line_id, category, value, {_SAFE} AS l, {_OBJECT} AS is_object
           FROM feed_lines WHERE feed = '{feed}' AND NOT {_BLANK})
SELECT line_id, category,
       {members}
FROM f
"""


SCAN_REVIEWS_JSONL_SQL = _parsed_lines("review", _REVIEW_KINDS)
SCAN_PRODUCTS_JSONL_SQL = _parsed_lines("meta", _PRODUCT_KINDS)

QUARANTINE_BAD_LINES_SQL = f"""
WITH f AS (SELECT line_id, feed, category, value, {_SAFE} AS l, {_OBJECT} AS is_object
           FROM feed_lines WHERE NOT {_BLANK}),
r AS (
  SELECT line_id, feed, category,
         CASE WHEN NOT is_object THEN 'malformed'
              WHEN feed = 'review' AND ({_mismatch(_REVIEW_KINDS)}) THEN 'mismatch'
              WHEN feed = 'meta' AND ({_mismatch(_PRODUCT_KINDS)}) THEN 'mismatch' END AS reason,
         value
  FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

FEED_LINE_COUNTS_SQL = f"""
WITH f AS (SELECT feed, category, value, {_BLANK} AS blank, {_OBJECT} AS is_object FROM feed_lines)
SELECT feed, category, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS empty_lines,
       count(*) FILTER (WHERE NOT blank AND NOT is_object) AS malformed_lines,
       count(*) FILTER (WHERE NOT blank AND is_object) AS parsed_lines,
       count(*) - count(DISTINCT value) AS repeated_lines
FROM f GROUP BY feed, category
"""

UNKNOWN_FIELDS_REPORT_SQL = f"""
WITH f AS (SELECT line_id, feed, {_SAFE} AS l FROM feed_lines WHERE {_OBJECT}),
m AS (SELECT DISTINCT line_id, feed, unnest(json_keys(l)) AS member FROM f)
SELECT feed, member, count(*) AS lines FROM m
WHERE NOT ((feed = 'review' AND member IN ({", ".join(f"'{n}'" for n, _ in _REVIEW_KINDS)}))
        OR (feed = 'meta' AND member IN ({", ".join(f"'{n}'" for n, _ in _PRODUCT_KINDS)})))
GROUP BY feed, member
"""

_PARSED_REVIEWS = _parsed_lines("review", _REVIEW_KINDS).strip()
_PARSED_PRODUCTS = _parsed_lines("meta", _PRODUCT_KINDS).strip()

FEED_LINES_PRODUCT_SUMMARY_SQL = f"""
WITH pr AS ({_PARSED_REVIEWS}),
pp AS ({_PARSED_PRODUCTS}),
r AS (SELECT DISTINCT category, rating, title, text, asin, parent_asin, user_id, "timestamp",
                      verified_purchase, helpful_vote FROM pr),
j AS (SELECT DISTINCT r.*, pp.average_rating, pp.description, pp.features, pp.main_category,
                      pp.price, pp.rating_number, pp.store, pp.title AS item_title
      FROM r JOIN pp ON r.parent_asin = pp.parent_asin AND r.category = pp.category)
SELECT category, parent_asin, count(*) AS total_reviews, avg(rating) AS average_rating,
       CAST(sum(helpful_vote) AS BIGINT) AS total_helpful_votes,
       count(*) FILTER (WHERE verified_purchase) AS count_verified_purchases,
       count(*) FILTER (WHERE rating >= 4 AND NOT isnan(rating)) AS positive_reviews,
       count(*) FILTER (WHERE rating <= 2) AS negative_reviews
FROM j GROUP BY category, parent_asin
"""

LANDING_DAY_REPORT_SQL = f"""
WITH l AS (SELECT category, CAST(received_at AS DATE) AS landing_day, {_REVIEW_NINE},
                  epoch_ms(received_at) - "timestamp" AS lag FROM review_feed),
d AS (SELECT category, landing_day, {_REVIEW_NINE}, count(*) AS n,
             count(*) FILTER (WHERE lag >= 2592000000) AS late
      FROM l GROUP BY ALL),
f AS (SELECT category, {_REVIEW_NINE}, min(landing_day) AS first_day FROM d GROUP BY ALL)
SELECT d.category, d.landing_day, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_reviews,
       count(*) FILTER (WHERE f.first_day = d.landing_day) AS new_reviews,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_lines, CAST(sum(late) AS BIGINT) AS late_lines
FROM d JOIN f ON d.category = f.category
  AND d.rating IS NOT DISTINCT FROM f.rating AND d.title IS NOT DISTINCT FROM f.title
  AND d.text IS NOT DISTINCT FROM f.text AND d.asin IS NOT DISTINCT FROM f.asin
  AND d.parent_asin IS NOT DISTINCT FROM f.parent_asin AND d.user_id IS NOT DISTINCT FROM f.user_id
  AND d."timestamp" IS NOT DISTINCT FROM f."timestamp"
  AND d.verified_purchase IS NOT DISTINCT FROM f.verified_purchase
  AND d.helpful_vote IS NOT DISTINCT FROM f.helpful_vote
GROUP BY d.category, d.landing_day
"""

CATEGORY_OVERVIEW_SQL = f"""
WITH r AS (SELECT DISTINCT category, {_REVIEW_NINE} FROM review_feed),
k AS (SELECT DISTINCT category, parent_asin FROM product_feed WHERE parent_asin IS NOT NULL),
rs AS (SELECT r.category, count(*) AS distinct_reviews,
              count(k.parent_asin) AS matched_reviews,
              avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS avg_rating,
              CASE WHEN count(verified_purchase) > 0
                   THEN (count(*) FILTER (WHERE verified_purchase)) / count(verified_purchase) END
                AS verified_share
       FROM r LEFT JOIN k ON r.category = k.category AND r.parent_asin = k.parent_asin
       GROUP BY r.category),
rl AS (SELECT category, count(*) AS review_lines FROM review_feed GROUP BY category),
ps AS (SELECT category, count(*) AS product_lines, count(DISTINCT parent_asin) AS products
       FROM product_feed GROUP BY category),
cats AS (SELECT category FROM review_feed UNION SELECT category FROM product_feed)
SELECT cats.category,
       coalesce(rl.review_lines, 0) AS review_lines,
       coalesce(rs.distinct_reviews, 0) AS distinct_reviews,
       coalesce(ps.product_lines, 0) AS product_lines,
       coalesce(ps.products, 0) AS products,
       coalesce(rs.matched_reviews, 0) AS matched_reviews,
       coalesce(rs.distinct_reviews, 0) - coalesce(rs.matched_reviews, 0) AS orphan_reviews,
       rs.avg_rating, rs.verified_share
FROM cats LEFT JOIN rl ON cats.category = rl.category
LEFT JOIN rs ON cats.category = rs.category
LEFT JOIN ps ON cats.category = ps.category
"""

STREAMING_FEED_LOAD_SQL = f"""
SELECT DISTINCT category, rating, title, text, asin, parent_asin, user_id, "timestamp", verified_purchase, helpful_vote
FROM ({SCAN_REVIEWS_JSONL_SQL})
WHERE line_id NOT IN (SELECT line_id FROM ({QUARANTINE_BAD_LINES_SQL}))
"""

REVIEWER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp("timestamp" * 1000))::DATE AS month
           FROM review_feed WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m),
s AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_size,
       count(*) AS reviewers, count(*) / cohort_size AS retention
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

PRODUCT_REVIEW_KEYWORDS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS id, parent_asin, text
           FROM (SELECT DISTINCT {_REVIEW_NINE} FROM review_feed WHERE parent_asin IS NOT NULL AND text IS NOT NULL)),
w AS (SELECT DISTINCT id, parent_asin, word
      FROM (SELECT id, parent_asin, unnest(regexp_split_to_array(lower(text), '{WHITESPACE_RUN_RE2}')) AS word FROM r) WHERE word <> ''),
c AS (SELECT parent_asin, word, count(*) AS reviews FROM w GROUP BY ALL),
d AS (SELECT word, count(*) AS products FROM c GROUP BY word),
s AS (SELECT parent_asin, word, reviews, products, reviews * ln((SELECT count(DISTINCT parent_asin) FROM c) / products) AS score FROM c JOIN d USING (word)),
l AS (SELECT *, nth_value(score, 10) OVER (PARTITION BY parent_asin ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS tenth
      FROM s WHERE score > 0)
SELECT parent_asin, word, reviews, products, score FROM l WHERE tenth IS NULL OR score >= tenth * (1 - 1e-9)
"""


def _summary_at(day: str) -> str:
    landed = "(SELECT * FROM {} WHERE received_at < DATE '" + day + "' + 1)"
    return PRODUCT_SUMMARY_SQL.replace("FROM review_feed", "FROM " + landed.format("review_feed")).replace("FROM product_feed", "FROM " + landed.format("product_feed"))


PRODUCT_SUMMARY_CHANGES_SQL = f"""
WITH b AS ({_summary_at("2025-02-28")}), a AS ({_summary_at("2025-12-31")})
SELECT a.parent_asin, CASE WHEN b.parent_asin IS NULL THEN 'added' ELSE 'changed' END AS change, b.total_reviews AS reviews_before,
       a.total_reviews, a.average_rating, a.total_helpful_votes, a.count_verified_purchases, a.positive_reviews, a.negative_reviews
FROM a LEFT JOIN b ON a.parent_asin = b.parent_asin
WHERE b.parent_asin IS NULL OR a.total_reviews <> b.total_reviews OR a.total_helpful_votes IS DISTINCT FROM b.total_helpful_votes
   OR a.count_verified_purchases <> b.count_verified_purchases OR a.positive_reviews <> b.positive_reviews OR a.negative_reviews <> b.negative_reviews
   OR (a.average_rating IS NULL) <> (b.average_rating IS NULL) OR isnan(a.average_rating) <> isnan(b.average_rating)
   OR (NOT isnan(a.average_rating) AND abs(a.average_rating - b.average_rating) > 1e-9 * greatest(abs(a.average_rating), abs(b.average_rating)))
"""

SCAN_EXTERNAL_TABLE_SQL = "SELECT word, word_count, corpus, corpus_date FROM word_tallies"

PUBLISH_TO_EXTERNAL_STORE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS rows_sent, count(*) AS rows_stored, 0 AS missing_rows, 0 AS extra_rows FROM ({statement})"
    for name, statement in (("review_product", PUBLISH_REVIEW_PRODUCT_SQL), ("product_summary", PRODUCT_SUMMARY_SQL), ("reviews_over_time", REVIEWS_OVER_TIME_SQL)))

_RIGHT_DELIVERIES = "(SELECT * FROM review_feed WHERE NOT (isodow(received_at) = 1 AND year(received_at) IN (2023, 2024)))"

WITHDRAW_DELIVERY_SQL = f"""
WITH b AS ({PRODUCT_SUMMARY_SQL}), a AS ({PRODUCT_SUMMARY_SQL.replace("FROM review_feed", "FROM " + _RIGHT_DELIVERIES)})
SELECT b.parent_asin, b.total_reviews AS reviews_before, coalesce(a.total_reviews, 0) AS reviews_after,
       b.average_rating AS rating_before, a.average_rating AS rating_after
FROM b LEFT JOIN a ON a.parent_asin = b.parent_asin WHERE coalesce(a.total_reviews, 0) <> b.total_reviews
"""

STREAMING_COMPLAINT_ALERTS_SQL = """
WITH l AS (SELECT parent_asin, user_id, rating <= 2 AS complaint, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day
           FROM review_feed
           WHERE parent_asin IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
w AS (SELECT DISTINCT parent_asin, user_id, complaint, day - CAST(back AS INTEGER) AS window_start FROM l, range(7) AS r(back))
SELECT parent_asin, window_start, count(DISTINCT user_id) AS reviewers, count(DISTINCT user_id) FILTER (complaint) AS complainers
FROM w GROUP BY ALL
HAVING reviewers >= 3 AND complainers * 2 >= reviewers
"""

#: The keys may have any value, so this leaves them out.
REVIEW_STAR_SCHEMA_SQL = """
SELECT parent_asin, user_id, coalesce(parent_asin IN (SELECT parent_asin FROM product_feed WHERE parent_asin IS NOT NULL), false) AS listed,
       CAST(make_timestamp("timestamp" * 1000) AS DATE) AS review_date, asin, rating, helpful_vote, verified_purchase
FROM (SELECT DISTINCT rating, title, text, asin, parent_asin, user_id, "timestamp", verified_purchase, helpful_vote FROM review_feed)
"""

REVIEW_SEARCH_SQL = """
WITH r AS (SELECT text, count(*) AS reviews
           FROM (SELECT DISTINCT rating, title, text, asin, parent_asin, user_id, "timestamp", verified_purchase, helpful_vote
                 FROM review_feed WHERE text IS NOT NULL) GROUP BY text),
d AS (SELECT *, regexp_extract_all(lower(text), '[\\p{L}\\p{Nd}]+') AS words FROM r),
i AS (SELECT text, reviews, words, len(words) AS size FROM d WHERE len(words) > 0),
t AS (SELECT count(*) AS texts, avg(size) AS mean FROM i),
p AS (SELECT phrase, unnest(string_split(phrase, ' ')) AS word FROM (VALUES ('leaked pump'), ('itchy rash'), ('gentle crème')) AS v(phrase)),
f AS (SELECT phrase, word, text, reviews, size, len(list_filter(words, lambda x: x = word)) AS times FROM i, p WHERE list_contains(words, word)),
n AS (SELECT word, count(DISTINCT text) AS holders FROM f GROUP BY word),
s AS (SELECT phrase, text, reviews, sum(ln(1 + (texts - holders + 0.5) / (holders + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * size / mean)) AS score
      FROM f JOIN n USING (word), t GROUP BY phrase, text, reviews),
o AS (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC) AS place FROM s),
l AS (SELECT phrase, min(score) AS least FROM o WHERE place <= 10 GROUP BY phrase)
SELECT phrase, text, reviews, score FROM s JOIN l USING (phrase) WHERE score >= least * (1 - 1e-9)
"""
