"""Reference SQL (DuckDB dialect) stating what the listing jobs return.

Each constant is a complete query over views named after the tables
(``listing_master``, ``model_rules`` ...).  They are written independently of
the Spark plans (row ids, ``EXISTS`` subqueries, a recursive CTE for ordered
replacements, list lambdas for word filtering) and the tests compare every
job with its statement here.  Jobs with a run-time parameter use the default
``as_of``.
"""

from __future__ import annotations

from .. import DEFAULT_AS_OF

AS_OF = f"TIMESTAMP '{DEFAULT_AS_OF}'"

LISTING_COLS = ("product_code, product_domain, product_title, product_price, product_info, product_date, "
                "product_state, product_location")


def cleaning_ctes(source: str, require_sold: bool = True) -> str:
    """CTEs ``flagged`` (every source row with its first failed step as ``reason``) and ``cleaned``."""
    sold = "coalesce(product_state, false)" if require_sold else "true"
    return f"""
rules AS (SELECT DISTINCT rule_set, priority, pattern, label FROM model_rules
          WHERE rule_set IS NOT NULL AND priority IS NOT NULL AND pattern IS NOT NULL),
src AS MATERIALIZED (SELECT row_number() OVER () AS rid, s.* FROM ({source}) s),
lowered AS (SELECT *, lower(product_title) AS t FROM src),
checks AS (
  SELECT l.*,
    {sold} AS ok_sold,
    coalesce(product_price > 50000 AND product_price < 3500000, false) AS ok_price,
    (t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rules r WHERE r.rule_set = 'blocklist'
                                   AND contains(l.t, r.pattern))) AS ok_block,
    coalesce(length(product_info) > 10, false) AS ok_info,
    CASE WHEN EXISTS (SELECT 1 FROM rules r WHERE r.rule_set = 'apple_keyword' AND contains(l.t, r.pattern))
           THEN '아이폰'
         WHEN EXISTS (SELECT 1 FROM rules r WHERE r.rule_set = 'samsung_keyword' AND contains(l.t, r.pattern))
           THEN '갤럭시' END AS brand
  FROM lowered l),
flagged AS (
  SELECT *, CASE WHEN NOT ok_sold THEN 'not_sold' WHEN NOT ok_price THEN 'price_band'
                 WHEN NOT ok_block THEN 'blocklist' WHEN NOT ok_info THEN 'short_info'
                 WHEN brand IS NULL THEN 'no_brand'
                 WHEN brand = '갤럭시' AND (product_code IS NULL OR product_domain IS NULL OR product_title IS NULL
                      OR product_price IS NULL OR product_info IS NULL OR product_date IS NULL
                      OR product_state IS NULL OR product_location IS NULL) THEN 'incomplete' END AS reason
  FROM checks),
kept AS (SELECT * FROM flagged WHERE reason IS NULL),
replacements AS (SELECT row_number() OVER (ORDER BY priority) AS k, pattern, label
                 FROM rules WHERE rule_set = 'title_replace' AND label IS NOT NULL),
title_steps AS (
  SELECT rid, 0 AS k, regexp_replace(t, '[^0-9a-zA-Z\\x{{3131}}-\\x{{D797}}]', ' ', 'g') AS v FROM kept
  UNION ALL
  SELECT s.rid, s.k + 1, replace(s.v, r.pattern, r.label) FROM title_steps s JOIN replacements r ON r.k = s.k + 1),
titles AS (SELECT rid, arg_max(v, k) AS clean_title FROM title_steps GROUP BY rid),
info_patterns AS (SELECT coalesce(list(pattern), []) AS pats FROM rules WHERE rule_set = 'info_remove'),
cleaned AS (
  SELECT k.*, ti.clean_title,
    array_to_string(list_filter(string_split(regexp_replace(k.product_info, '[^\\x{{3131}}-\\x{{D797}}]', ' ', 'g'), ' '),
                                lambda w: w <> '' AND len(list_filter(ip.pats, lambda p: contains(w, p))) = 0),
                    ' ') AS clean_info
  FROM kept k JOIN titles ti USING (rid) CROSS JOIN info_patterns ip)"""


LABEL_CTES = """,
models AS (SELECT rule_set, priority, pattern, label FROM rules
           WHERE rule_set IN ('iphone_model', 'galaxy_model')),
labelled AS (
  SELECT c.rid, c.product_code, c.product_domain, c.clean_title AS product_title, c.product_price, c.product_date,
         c.product_state, arg_min(struct_pack(name := m.label), m.priority).name AS phone_model_name
  FROM cleaned c JOIN models m
    ON m.rule_set = CASE c.brand WHEN '아이폰' THEN 'iphone_model' ELSE 'galaxy_model' END
   AND contains(replace(c.clean_title, ' ', ''), m.pattern)
  WHERE c.product_code IS NOT NULL AND c.clean_title IS NOT NULL AND c.product_price IS NOT NULL
    AND c.product_date IS NOT NULL
  GROUP BY c.rid, c.product_code, c.product_domain, c.clean_title, c.product_price, c.product_date, c.product_state),
bounds AS (
  SELECT phone_model_name, count(*) AS n_rows,
         round(quantile_cont(product_price, 0.05), 4) AS lower, round(quantile_cont(product_price, 0.95), 4) AS upper
  FROM labelled GROUP BY phone_model_name),
trimmed AS (
  SELECT l.* FROM labelled l JOIN bounds b ON l.phone_model_name IS NOT DISTINCT FROM b.phone_model_name
  WHERE l.product_price >= b.lower AND l.product_price <= b.upper)"""

LABELLED_COLS = "product_code, product_domain, product_title, product_price, product_date, phone_model_name"


def _with(source: str = "SELECT * FROM listing_master", require_sold: bool = True, labels: bool = False) -> str:
    return "WITH RECURSIVE " + cleaning_ctes(source, require_sold) + (LABEL_CTES if labels else "") + "\n"


CLEANED_LISTINGS = _with() + f"""
SELECT product_code, product_domain, clean_title AS product_title, product_price, clean_info AS product_info,
       product_date, product_state, product_location, brand AS product_model, false AS check_processing
FROM cleaned"""

CLEANING_REJECTS = _with() + f"SELECT {LISTING_COLS}, reason FROM flagged WHERE reason IS NOT NULL"

LISTING_BRANDS = f"""
WITH rules AS (SELECT DISTINCT rule_set, priority, pattern FROM model_rules WHERE pattern IS NOT NULL)
SELECT product_domain, product_code, product_title,
  CASE WHEN EXISTS (SELECT 1 FROM rules r WHERE r.rule_set = 'apple_keyword'
                    AND contains(lower(l.product_title), r.pattern)) THEN '아이폰'
       WHEN EXISTS (SELECT 1 FROM rules r WHERE r.rule_set = 'samsung_keyword'
                    AND contains(lower(l.product_title), r.pattern)) THEN '갤럭시' END AS brand
FROM listing_master l WHERE product_title IS NOT NULL"""

LABELLED_LISTINGS = _with(labels=True) + f"SELECT {LABELLED_COLS} FROM labelled"

MODEL_PRICE_BOUNDS = _with(labels=True) + "SELECT phone_model_name, n_rows, lower, upper FROM bounds"

TRIMMED_MODEL_PRICES = _with(labels=True) + f"SELECT {LABELLED_COLS} FROM trimmed"

TRIMMED_PRICE_OUTLIERS = _with(labels=True) + f"""
SELECT l.product_code, l.product_domain, l.product_title, l.product_price, l.product_date, l.phone_model_name,
       b.lower, b.upper, CASE WHEN l.product_price < b.lower THEN 'low' ELSE 'high' END AS side
FROM labelled l JOIN bounds b ON l.phone_model_name IS NOT DISTINCT FROM b.phone_model_name
WHERE l.product_price < b.lower OR l.product_price > b.upper"""

MODEL_PRICE_SUMMARY = _with(labels=True) + """
SELECT phone_model_name, count(*) AS n_rows, min(product_price) AS min_price,
       quantile_cont(product_price, 0.5) AS median_price, max(product_price) AS max_price
FROM trimmed GROUP BY phone_model_name"""

WEEKLY_MODEL_PRICE_TREND = _with(labels=True) + """
SELECT phone_model_name, CAST(date_trunc('week', product_date) AS DATE) AS week_start, count(*) AS n_rows,
       quantile_cont(product_price, 0.5) AS median_price
FROM trimmed WHERE product_date IS NOT NULL GROUP BY ALL"""

DOMAIN_MODEL_PRICE_GAP = _with(labels=True) + """,
per_domain AS (SELECT phone_model_name, product_domain, count(*) AS n_rows,
                      quantile_cont(product_price, 0.5) AS median_price FROM trimmed GROUP BY ALL),
overall AS (SELECT phone_model_name, quantile_cont(product_price, 0.5) AS m FROM trimmed GROUP BY ALL)
SELECT d.phone_model_name, d.product_domain, d.n_rows, d.median_price, d.median_price / o.m - 1 AS gap
FROM per_domain d JOIN overall o ON d.phone_model_name IS NOT DISTINCT FROM o.phone_model_name"""

RULE_COVERAGE_REPORT = _with(labels=True) + """
SELECT c.brand AS product_model, count(*) AS n_rows, count(l.rid) AS n_labelled, count(*) - count(l.rid) AS n_unlabelled
FROM cleaned c LEFT JOIN labelled l USING (rid) GROUP BY c.brand"""

SELL_THROUGH_BY_MODEL = _with(require_sold=False, labels=True) + """
SELECT phone_model_name, count(*) AS n_listed, count(*) FILTER (WHERE product_state) AS n_sold,
       count(*) FILTER (WHERE product_state) / count(*) AS sold_share
FROM labelled GROUP BY phone_model_name"""

_HTML_AS_LISTINGS = """
SELECT store_code AS product_code, '당근마켓' AS product_domain, title AS product_title, price AS product_price,
       content AS product_info,
       CASE WHEN regexp_full_match(crawl_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}')
            THEN try_strptime(crawl_time, '%Y-%m-%d-%H:%M') END AS product_date,
       product_state, location AS product_location, like_count, chat_count, view_count
FROM html_listings_raw"""

HTML_ENGAGEMENT_BY_MODEL = _with(source=_HTML_AS_LISTINGS, labels=True) + """
SELECT l.phone_model_name, count(*) AS n_rows, avg(s.like_count) AS avg_likes, avg(s.chat_count) AS avg_chats,
       avg(s.view_count) AS avg_views
FROM labelled l JOIN src s USING (rid) GROUP BY l.phone_model_name"""

LISTINGS_PER_DAY = """
WITH per_code AS (SELECT product_domain, CAST(product_date AS DATE) AS day, product_code,
                         bool_or(coalesce(product_state, false)) AS sold
                  FROM listing_master WHERE product_date IS NOT NULL GROUP BY ALL)
SELECT product_domain, day, count(*) AS n_listings, count(*) FILTER (WHERE sold) AS n_sold
FROM per_code GROUP BY ALL"""

CROSS_DOMAIN_CODE_COLLISIONS = """
SELECT product_code, CAST(count(DISTINCT product_domain) AS INTEGER) AS n_domains, count(*) AS n_rows
FROM listing_master GROUP BY product_code HAVING count(DISTINCT product_domain) >= 2"""

DEDUP_LISTINGS = f"""
SELECT {LISTING_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY product_domain, product_code
        ORDER BY product_date, product_title, product_price, product_info, product_location, product_state) AS rn
  FROM listing_master) WHERE rn = 1"""

CONFORMED_JSON_SOURCE = """
SELECT product_code, product_domain, product_title, product_price, product_info, product_date, product_state,
       product_location FROM (
  SELECT store_code AS product_code, '번개장터' AS product_domain, title AS product_title, price AS product_price,
         content AS product_info, update_time AS product_date, true AS product_state, location AS product_location,
         row_number() OVER (PARTITION BY store_code ORDER BY update_time, title, price, content, location) AS rn
  FROM json_listings_raw WHERE store_code IS NOT NULL) WHERE rn = 1"""

CONFORMED_HTML_SOURCE = f"""
SELECT product_code, product_domain, product_title, product_price, product_info, product_date, product_state,
       product_location FROM (
  SELECT *, row_number() OVER (PARTITION BY product_code
              ORDER BY product_date, product_title, product_price, product_info, product_location) AS rn
  FROM ({_HTML_AS_LISTINGS}) h WHERE product_date >= date_trunc('day', {AS_OF})) WHERE rn = 1"""

SOLD_STATE_SYNC = f"""
SELECT DISTINCT m.product_code FROM listing_master m
WHERE m.product_domain = '중고나라' AND m.product_state = false AND m.product_date > {AS_OF} - INTERVAL 21 DAY
  AND EXISTS (SELECT 1 FROM feed_products f WHERE f.product_code = m.product_code
              AND f.product_state = '판매완료' AND f.product_date > {AS_OF} - INTERVAL 21 DAY)"""

JSON_SEARCH_IDS = """
WITH items AS (
  SELECT unnest(from_json(json_extract(body, '$.list'), '["json"]')) AS item
  FROM fetched_pages
  WHERE source = '번개장터' AND kind = 'search' AND json_valid(body) AND json_type(body, '$.list') = 'ARRAY')
SELECT DISTINCT CAST(json_extract_string(item, '$.pid') AS BIGINT) AS product_code FROM items
WHERE json_type(item, '$.status') = 'VARCHAR' AND json_extract_string(item, '$.status') = '1'
  AND json_type(item, '$.pid') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
  AND regexp_full_match(json_extract_string(item, '$.pid'), '[0-9]{1,18}')"""

HTML_LINK_IDS = r"""
WITH anchors AS (
  SELECT unnest(regexp_extract_all(body, '<a\s[^>]*>')) AS tag FROM fetched_pages
  WHERE source = '당근마켓' AND kind = 'search'),
marked AS (
  SELECT regexp_extract(tag, '\shref\s*=\s*["'']([^"'']*)["'']', 1) AS href FROM anchors
  WHERE regexp_matches(regexp_extract(tag, '\sclass\s*=\s*["'']([^"'']*)["'']', 1),
                       '(^|\s)flea-market-article-link(\s|$)'))
SELECT DISTINCT CAST(regexp_extract(href, '([^/]*)$', 1) AS BIGINT) AS product_code FROM marked
WHERE regexp_full_match(regexp_extract(href, '([^/]*)$', 1), '[0-9]{1,18}')"""

NEW_LISTING_CODES = f"""
WITH candidates AS (
  SELECT '번개장터' AS product_domain, product_code FROM ({JSON_SEARCH_IDS})
  UNION SELECT '당근마켓', product_code FROM ({HTML_LINK_IDS}))
SELECT c.product_domain, c.product_code FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM seen_codes s WHERE s.product_domain = c.product_domain
                  AND s.product_code = c.product_code)"""

SOLD_FEED_IDS = f"""
WITH items AS (
  SELECT unnest(from_json(json_extract(body, '$.data.items'), '["json"]')) AS item FROM fetched_pages
  WHERE source = '중고나라' AND kind = 'sold_feed' AND json_valid(body)
    AND json_type(body, '$.data.items') = 'ARRAY')
SELECT DISTINCT TRY_CAST(json_extract(item, '$.seq') AS BIGINT) AS product_code FROM items
WHERE TRY_CAST(json_extract(item, '$.seq') AS BIGINT) IS NOT NULL
  AND regexp_full_match(json_extract_string(item, '$.sortDate'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(json_extract_string(item, '$.sortDate'), '%Y-%m-%d %H:%M:%S') >= {AS_OF} - INTERVAL 30 DAY"""

SOLD_TRANSITIONS = f"""
SELECT DISTINCT f.product_code FROM feed_products f
WHERE f.product_state = '판매중' AND f.product_date > {AS_OF} - INTERVAL 14 DAY
  AND f.product_code IN (SELECT product_code FROM ({SOLD_FEED_IDS}))"""

UPDATED_FEED_SOLD_STATE = f"""
SELECT f.product_code, f.product_title, f.product_price, f.product_info, f.product_date, f.product_store_code,
       f.safety_pay,
       CASE WHEN f.product_state = '판매중' AND f.product_date > {AS_OF} - INTERVAL 14 DAY
             AND f.product_code IN (SELECT product_code FROM ({SOLD_FEED_IDS})) THEN '판매완료'
            ELSE f.product_state END AS product_state,
       f.product_location
FROM feed_products f"""

RECENT_FEED_LISTINGS = f"""
SELECT {LISTING_COLS} FROM (
  SELECT product_code, '중고나라' AS product_domain, product_title, product_price, product_info, product_date,
         CASE product_state WHEN '판매완료' THEN true WHEN '판매중' THEN false END AS product_state, product_location
  FROM feed_products WHERE product_date > {AS_OF} - INTERVAL 4 DAY) r
WHERE product_state IS NOT NULL AND product_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY product_date, product_title, product_price, product_info,
                                                               product_location, product_state) = 1"""

UPSERTED_CANONICAL_LISTINGS = f"""
WITH added AS (
  SELECT * FROM ({CONFORMED_JSON_SOURCE})
  UNION ALL SELECT * FROM ({CONFORMED_HTML_SOURCE})
  UNION ALL SELECT * FROM ({RECENT_FEED_LISTINGS}))
SELECT {LISTING_COLS} FROM listing_master
UNION ALL
SELECT {LISTING_COLS} FROM added a
WHERE NOT EXISTS (SELECT 1 FROM listing_master m WHERE m.product_domain = a.product_domain
                  AND m.product_code = a.product_code)"""

CONFORMED_FEED_LISTINGS = f"""
WITH stored AS (SELECT {LISTING_COLS} FROM listing_master WHERE product_domain = '중고나라'),
rows AS (
  SELECT * FROM stored
  UNION ALL
  SELECT * FROM ({RECENT_FEED_LISTINGS}) r
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.product_code = r.product_code)),
sold AS (SELECT DISTINCT product_code FROM feed_products
         WHERE product_state = '판매완료' AND product_date > {AS_OF} - INTERVAL 21 DAY)
SELECT product_code, product_domain, product_title, product_price, product_info, product_date,
       CASE WHEN product_state = false AND product_date > {AS_OF} - INTERVAL 21 DAY
             AND product_code IN (SELECT product_code FROM sold) THEN true ELSE product_state END AS product_state,
       product_location
FROM rows"""

FEED_PRICE_REVISIONS = """
SELECT product_code, count(*) AS n_reads, count(DISTINCT product_price) AS n_prices, max(product_price) AS max_price,
       min(product_price) AS min_price,
       CASE WHEN max(product_price) > 0
            THEN (max(product_price) - min(product_price)) / max(product_price)::DOUBLE END AS drop_share,
       bool_or(coalesce(product_state = '판매완료', false)) AS sold
FROM feed_products WHERE product_price IS NOT NULL
GROUP BY product_code HAVING count(DISTINCT product_price) > 1"""

SELLER_LISTING_SHARE = """
SELECT product_store_code, count(*) AS n_rows, count(DISTINCT product_code) + max(CASE WHEN product_code IS NULL
       THEN 1 ELSE 0 END) AS n_listings,
       count(DISTINCT CASE WHEN product_state = '판매완료' THEN product_code END)
         + max(CASE WHEN product_code IS NULL AND product_state = '판매완료' THEN 1 ELSE 0 END) AS n_sold,
       count(*) / (SELECT count(*) FROM feed_products)::DOUBLE AS row_share
FROM feed_products GROUP BY product_store_code"""

HTML_PRICE_UNIT_SUSPECTS = """
SELECT store_code, title, price, price * 10000 AS implied_price, crawl_time, product_state
FROM html_listings_raw WHERE price > 0 AND price < 1000"""

# Detail payloads: invalid JSON gives no row; ids and prices only when all digits; tags stripped, then
# entities decoded; epoch seconds shown as Seoul wall clock (UTC+9).
JSON_LISTING_DETAILS = r"""
WITH p AS (
  SELECT payload_id, CAST(body AS JSON) AS j FROM fetched_pages
  WHERE source = '번개장터' AND kind = 'detail' AND json_valid(body)),
f AS (
  SELECT payload_id,
         json_extract_string(j, '$.item_info.pid') AS pid,
         json_type(j, '$.item_info.pid') AS pid_t,
         json_extract_string(j, '$.item_info.location') AS location,
         json_extract_string(j, '$.item_info.name') AS title,
         json_extract_string(j, '$.item_info.price') AS price,
         json_type(j, '$.item_info.price') AS price_t,
         json_extract_string(j, '$.item_info.description') AS description,
         json_extract(j, '$.item_info.image_count') AS image_count,
         json_type(j, '$.item_info.image_count') AS image_t,
         json_extract_string(j, '$.item_info.keyword') AS keyword,
         json_type(j, '$.item_info.update_time') AS ut_t,
         json_extract(j, '$.item_info.update_time') AS ut
  FROM p)
SELECT payload_id,
  CASE WHEN regexp_full_match(pid, '[0-9]+') THEN TRY_CAST(pid AS BIGINT) END AS store_code,
  location, title,
  CASE WHEN regexp_full_match(price, '[0-9]+') THEN TRY_CAST(price AS BIGINT) END AS price,
  replace(replace(replace(replace(replace(replace(replace(replace(
    regexp_replace(description, '<[^>]*>', '', 'g'),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', chr(160)),
    '&amp;', '&') AS content,
  CASE WHEN image_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(image_count AS INTEGER)
       WHEN image_t = 'VARCHAR' AND regexp_full_match(json_extract_string(image_count, '$'), '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(json_extract_string(image_count, '$')) AS INTEGER) END AS image_count,
  keyword,
  CASE WHEN ut_t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TIMESTAMP '1970-01-01 09:00:00' + to_seconds(floor(CAST(ut AS DOUBLE))::BIGINT) END AS update_time
FROM f"""

# Category feed items of the last two days with state 3 (sold) or 0 (on sale); the first location or
# the no-region label.
CATEGORY_FEED_ROWS = rf"""
WITH pages AS (
  SELECT payload_id, CAST(body AS JSON) AS j FROM fetched_pages
  WHERE source = '중고나라' AND kind = 'feed' AND json_valid(body) AND json_type(CAST(body AS JSON), '$.data.items') = 'ARRAY'),
items AS (
  SELECT payload_id, CAST(generate_subscripts(from_json(json_extract(j, '$.data.items'), '["json"]'), 1) - 1 AS INTEGER) AS item_pos,
         unnest(from_json(json_extract(j, '$.data.items'), '["json"]')) AS i
  FROM pages),
typed AS (
  SELECT payload_id, item_pos, i,
    CASE WHEN json_type(i, '$.state') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(i, '$.state') AS DOUBLE) END AS state,
    json_extract_string(i, '$.sortDate') AS sort_date
  FROM items)
SELECT payload_id, item_pos,
  TRY_CAST(json_extract_string(i, '$.seq') AS BIGINT) AS product_code,
  json_extract_string(i, '$.title') AS product_title,
  TRY_CAST(json_extract_string(i, '$.price') AS BIGINT) AS product_price,
  CAST(sort_date AS TIMESTAMP) AS product_date,
  TRY_CAST(json_extract_string(i, '$.storeSeq') AS BIGINT) AS product_store_code,
  TRY_CAST(json_extract(i, '$.jnPayBadgeFlag') AS BOOLEAN) AS safety_pay,
  CASE WHEN trunc(state) = 3 THEN '판매완료' ELSE '판매중' END AS product_state,
  CASE WHEN json_type(i, '$.locationNames') <> 'ARRAY' THEN NULL
       WHEN json_array_length(i, '$.locationNames') = 0 THEN '지역없음'
       ELSE json_extract_string(i, '$.locationNames[0]') END AS product_location
FROM typed
WHERE trunc(state) IN (0, 3)
  AND regexp_full_match(sort_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND TRY_CAST(sort_date AS TIMESTAMP) >= {AS_OF} - INTERVAL 2 DAY"""

# Description pages: content of the first head meta tag named description, entities decoded, newlines
# turned into spaces and pairs of spaces halved in one pass.
META_DESCRIPTIONS = r"""
WITH pages AS (
  SELECT payload_id, product_code,
         CASE WHEN regexp_matches(body, '<head\b')
              THEN coalesce(regexp_extract(body, '(?s)<head\b[^>]*>(.*?)(?:</head\s*>|$)', 1), '') END AS head
  FROM fetched_pages WHERE source = '중고나라' AND kind = 'description'),
tags AS (
  SELECT payload_id, product_code, unnest(regexp_extract_all(head, '<meta\b[^>]*>')) AS tag,
         generate_subscripts(regexp_extract_all(head, '<meta\b[^>]*>'), 1) AS k
  FROM pages),
named AS (
  SELECT payload_id, product_code, k, tag FROM tags
  WHERE regexp_matches(regexp_extract(tag, '(?s)\sname\s*=(.*)$', 1), '^\s*["'']description["'']')
    AND regexp_matches(tag, '(?s)\sname\s*=')),
firsts AS (
  SELECT payload_id, product_code, arg_min(tag, k) AS tag FROM named GROUP BY payload_id, product_code),
content AS (
  SELECT payload_id, product_code,
         CASE WHEN regexp_matches(tag, '(?s)\scontent\s*=\s*["''][^"'']*["'']')
              THEN regexp_extract(tag, '(?s)\scontent\s*=\s*["'']([^"'']*)["'']', 1) END AS c
  FROM firsts)
SELECT payload_id, product_code,
  replace(replace(
    replace(replace(replace(replace(replace(replace(replace(replace(c,
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''),
      '&nbsp;', chr(160)), '&amp;', '&'),
    chr(10), ' '), '  ', ' ') AS product_info
FROM content WHERE c IS NOT NULL"""

FEED_ITEMS_WITH_DESCRIPTIONS = f"""
SELECT d.payload_id AS desc_payload_id, f.payload_id AS feed_payload_id, f.item_pos, d.product_code,
       f.product_title, f.product_price, d.product_info, f.product_date, f.product_store_code, f.safety_pay,
       f.product_state, f.product_location
FROM ({META_DESCRIPTIONS}) d LEFT JOIN ({CATEGORY_FEED_ROWS}) f ON d.product_code = f.product_code"""

INGESTED_JSON_ROWS = f"""
WITH new_ids AS (
  SELECT product_code FROM ({JSON_SEARCH_IDS}) c
  WHERE NOT EXISTS (SELECT 1 FROM seen_codes s WHERE s.product_domain = '번개장터' AND s.product_code = c.product_code)),
latest AS (
  SELECT arg_max(p.payload_id, (p.fetched_at, p.payload_id)) AS payload_id
  FROM fetched_pages p JOIN new_ids n ON p.product_code = n.product_code
  WHERE p.source = '번개장터' AND p.kind = 'detail'
  GROUP BY p.product_code)
SELECT d.store_code, d.location, d.title, d.price, d.content, d.image_count, d.keyword, d.update_time
FROM ({JSON_LISTING_DETAILS}) d JOIN latest l ON d.payload_id = l.payload_id"""

INGESTED_FEED_ROWS = f"""
WITH joined AS (SELECT * FROM ({FEED_ITEMS_WITH_DESCRIPTIONS})),
best AS (
  SELECT * FROM joined
  QUALIFY row_number() OVER (PARTITION BY product_code
                             ORDER BY product_date DESC NULLS LAST, feed_payload_id NULLS LAST,
                                      desc_payload_id NULLS LAST, item_pos NULLS LAST) = 1)
SELECT product_code, product_title, product_price, product_info, product_date, product_store_code, safety_pay,
       product_state, product_location
FROM best b
WHERE product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM feed_products f WHERE f.product_code = b.product_code)"""

# Training corpus.  Tokens are maximal runs of Hangul (jamo, compatibility jamo, syllables), of a-z or of
# digits in the lower-cased text; the split is 'test' when the first 32 bits of md5('42:domain:code') fall
# below 0.3 * 2^32.
TOKEN_REGEX = r"'[\x{1100}-\x{11FF}\x{3131}-\x{318E}\x{AC00}-\x{D7A3}]+|[a-z]+|[0-9]+'"

TRAINING_CTES = _with(labels=True).rstrip() + """,
pairs AS (
  SELECT t.product_domain, t.product_code, t.product_title, i.product_info,
         t.product_title || i.product_info AS text, t.product_price
  FROM trimmed t
  JOIN (SELECT DISTINCT product_domain, product_code, clean_info AS product_info FROM cleaned) i
    ON t.product_domain = i.product_domain AND t.product_code = i.product_code),
split_pairs AS MATERIALIZED (
  SELECT *, row_number() OVER () AS pid,
         CASE WHEN ('0x' || substr(md5('42:' || product_domain || ':' || CAST(product_code AS VARCHAR)), 1, 8))::UBIGINT
                   < 0.3 * 4294967296 THEN 'test' ELSE 'train' END AS split
  FROM pairs),
lemmas AS (SELECT surface, min(lemma) AS lemma FROM morph_lexicon GROUP BY surface),
lex_tags AS (SELECT surface, min(tag) AS tag FROM morph_lexicon GROUP BY surface),
raw_tokens AS (
  SELECT pid, unnest(regexp_extract_all(lower(text), """ + TOKEN_REGEX + """)) AS tok,
         generate_subscripts(regexp_extract_all(lower(text), """ + TOKEN_REGEX + """), 1) AS pos
  FROM split_pairs),
lemma_tokens AS MATERIALIZED (
  SELECT r.pid, r.pos, coalesce(l.lemma, r.tok) AS tok FROM raw_tokens r LEFT JOIN lemmas l ON l.surface = r.tok),
tokenized AS (
  SELECT s.pid, s.product_domain, s.product_code, s.split,
         coalesce((SELECT list(t.tok ORDER BY t.pos) FROM lemma_tokens t WHERE t.pid = s.pid), []::VARCHAR[]) AS tokens,
         s.product_price
  FROM split_pairs s),
train_counts AS (
  SELECT t.tok AS token, count(*) AS count FROM lemma_tokens t JOIN split_pairs s USING (pid)
  WHERE s.split = 'train' GROUP BY t.tok),
field_tokens AS (
  SELECT unnest(regexp_extract_all(lower(product_title), """ + TOKEN_REGEX + """)) AS token FROM split_pairs
  UNION ALL
  SELECT unnest(regexp_extract_all(lower(product_info), """ + TOKEN_REGEX + """)) FROM split_pairs),
tag_counts AS (
  SELECT f.token, coalesce(min(x.tag), CASE WHEN regexp_full_match(f.token, '[a-z]+') THEN 'Alpha'
                                            WHEN regexp_full_match(f.token, '[0-9]+') THEN 'Number'
                                            ELSE 'Noun' END) AS tag, count(*) AS count
  FROM field_tokens f LEFT JOIN lex_tags x ON x.surface = f.token GROUP BY f.token),
stopwords AS (
  SELECT token, max(source) AS source FROM (
    SELECT token, 'tag' AS source FROM tag_counts
    WHERE tag IN (SELECT pattern FROM rules WHERE rule_set = 'stop_tag')
    UNION ALL
    SELECT token, 'rare' FROM train_counts WHERE count <= 30) GROUP BY token),
kept_tokens AS MATERIALIZED (
  SELECT t.* FROM lemma_tokens t WHERE NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.token = t.tok)),
without_stopwords AS (
  SELECT s.pid, s.product_domain, s.product_code, s.split,
         coalesce((SELECT list(k.tok ORDER BY k.pos) FROM kept_tokens k WHERE k.pid = s.pid), []::VARCHAR[]) AS tokens,
         s.product_price
  FROM split_pairs s),
vocab_counts AS (
  SELECT k.tok AS token, count(*) AS count FROM kept_tokens k JOIN split_pairs s USING (pid)
  WHERE s.split = 'train' GROUP BY k.tok),
vocabulary AS (
  SELECT token, CAST(row_number() OVER (ORDER BY count DESC, token) + 1 AS INTEGER) AS id, count FROM vocab_counts
  QUALIFY row_number() OVER (ORDER BY count DESC, token) <= 10655),
encoded AS (
  SELECT s.pid, s.product_domain, s.product_code, s.split,
         list_slice(coalesce((SELECT list(coalesce(v.id, 1) ORDER BY k.pos) FROM kept_tokens k
                              LEFT JOIN vocabulary v ON v.token = k.tok WHERE k.pid = s.pid), []::INTEGER[]),
                    1, 150) AS head,
         s.product_price
  FROM split_pairs s)
"""

TRAINING_PAIRS = TRAINING_CTES + """
SELECT product_domain, product_code, product_title, product_info, text, product_price FROM pairs"""

TRAIN_TEST_SPLIT = TRAINING_CTES + """
SELECT product_domain, product_code, split, text, product_price FROM split_pairs"""

TOKENIZED_CORPUS = TRAINING_CTES + """
SELECT product_domain, product_code, split, tokens, product_price FROM tokenized"""

TRAIN_TOKEN_COUNTS = TRAINING_CTES + "SELECT token, count FROM train_counts"

TOKEN_TAG_COUNTS = TRAINING_CTES + "SELECT token, tag, count FROM tag_counts"

STOPWORDS = TRAINING_CTES + "SELECT token, source FROM stopwords"

STOPWORDS_REMOVED = TRAINING_CTES + """
SELECT product_domain, product_code, split, tokens, array_to_string(tokens, ' ') AS clean_text, product_price
FROM without_stopwords"""

VOCABULARY = TRAINING_CTES + "SELECT token, id, count FROM vocabulary"

PADDED_SEQUENCES = TRAINING_CTES + """
SELECT product_domain, product_code, split,
       list_concat(list_transform(range(greatest(0, 150 - len(head))), lambda x: 0), head) AS ids, product_price
FROM encoded"""

FEED_STATE = """
SELECT product_code, bool_or(coalesce(product_state = '판매완료', false)) AS sold, max(product_date) AS last_date,
       count(*) AS n_rows
FROM feed_products GROUP BY product_code"""

# HTML detail pages.  RE2 has no back-references, so each element is found by its opening tag and
# closed by a pattern built from that tag's name; trims use Unicode white space as Python does.

_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_strip(x):
    """Trim Unicode white space (and the ASCII separators) at both ends."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_decode(x):
    out = x
    for ent, rep in [("&lt;", "'<'"), ("&gt;", "'>'"), ("&quot;", "'\"'"), ("&#39;", "''''"), ("&#x27;", "''''"),
                     ("&apos;", "''''"), ("&nbsp;", "chr(160)"), ("&amp;", "'&'")]:
        out = f"replace({out}, '{ent}', {rep})"
    return out


def _sql_opening(elem_id):
    return f"""regexp_extract(body, '(?s)<([a-zA-Z][a-zA-Z0-9]*)\\b[^>]*?\\sid\\s*=\\s*["'']{elem_id}["''][^>]*>', 0)"""


def _sql_element(elem_id, alias):
    """Inner HTML of the element with ``id=elem_id``, closed by the same tag name; null when absent or unclosed."""
    o = _sql_opening(elem_id)
    name = f"""regexp_extract({o}, '^<([a-zA-Z][a-zA-Z0-9]*)', 1)"""
    rest = f"substr(body, instr(body, {o}) + length({o}))"
    close = f"""'(?s)^(.*?)</' || {name} || '\\s*>'"""
    return f"""CASE WHEN {o} <> '' AND regexp_matches({rest}, {close}) THEN regexp_extract({rest}, {close}, 1) END AS {alias}"""


def _sql_first_p(elem_id, alias):
    """Inner HTML of the first ``p`` that opens inside the element with ``id=elem_id``."""
    o = _sql_opening(elem_id)
    name = f"""regexp_extract({o}, '^<([a-zA-Z][a-zA-Z0-9]*)', 1)"""
    rest = f"substr(body, instr(body, {o}) + length({o}))"
    prefix = f"""CASE WHEN regexp_matches({rest}, '</' || {name}) THEN regexp_extract({rest}, '(?s)^(.*?)</' || {name}, 1) ELSE {rest} END"""
    p_at = f"""substr({rest}, length(regexp_extract({prefix}, '(?s)^(.*?)<p\\b', 1)) + 1)"""
    pat = """'(?s)^<p\\b[^>]*>(.*?)</p\\s*>'"""
    return (f"""CASE WHEN {o} <> '' AND regexp_matches({prefix}, '<p\\b') AND regexp_matches({p_at}, {pat})
              THEN regexp_extract({p_at}, {pat}, 1) END AS {alias}""")


def _sql_text(x):
    return _sql_decode(f"regexp_replace({x}, '<[^>]*>', '', 'g')")


_AVAILABILITY = """
  (SELECT CASE WHEN regexp_matches(t.tag, '(?s)\\scontent\\s*=\\s*["''][^"'']*["'']')
               THEN regexp_extract(t.tag, '(?s)\\scontent\\s*=\\s*["'']([^"'']*)["'']', 1) END
   FROM (SELECT tag, k FROM (SELECT unnest(regexp_extract_all(body, '<meta\\b[^>]*>')) AS tag,
                                    generate_subscripts(regexp_extract_all(body, '<meta\\b[^>]*>'), 1) AS k)
         WHERE regexp_matches(tag, '(?s)\\sname\\s*=')
           AND regexp_matches(regexp_extract(tag, '(?s)\\sname\\s*=(.*)$', 1), '^\\s*["'']product:availability["'']')
         ORDER BY k LIMIT 1) t)"""


def _sql_count_at(i):
    part = f"{_sql_strip('list_extract(_counts, ' + str(i + 1) + ')')}"
    word = f"list_extract(string_split({part}, ' '), 2)"
    w = _sql_strip(word)
    return f"CASE WHEN regexp_full_match({w}, '[+-]?[0-9]+') THEN TRY_CAST({w} AS INTEGER) END"


_CATEGORY_RUN = "chr(10) || '          ' || chr(10) || '           '"

HTML_LISTING_DETAILS = f"""
WITH pages AS (SELECT payload_id, product_code, fetched_at, body FROM fetched_pages
               WHERE source = '당근마켓' AND kind = 'detail'),
raw AS (
  SELECT payload_id, product_code, fetched_at,
    {_sql_element('article-title', '_title')},
    {_sql_element('article-price', '_price')},
    {_sql_element('article-category', '_category')},
    {_sql_first_p('article-detail', '_detail')},
    {_sql_element('article-counts', '_counts_text')},
    {_sql_element('region-name', '_region')},
    decode_meta AS _availability
  FROM (SELECT *, {_sql_decode(_AVAILABILITY)} AS decode_meta FROM pages)),
fields AS (
  SELECT payload_id, product_code, fetched_at,
    {_sql_text('_title')} AS _title_t,
    {_sql_strip('translate(' + _sql_strip(_sql_text('_price')) + ", ',원만', '')")} AS _price_s,
    string_split(replace({_sql_strip(_sql_text('_category'))}, {_CATEGORY_RUN}, ''), ' ∙ ') AS _cat,
    replace({_sql_text('_detail')}, chr(10), '') AS _content,
    string_split({_sql_text('_counts_text')}, '∙') AS _counts,
    {_sql_text('_region')} AS _region_t,
    _availability
  FROM raw),
rows AS (
  SELECT payload_id, product_code AS store_code, _title_t AS title,
    CASE WHEN regexp_full_match(_price_s, '[+-]?[0-9]+') THEN TRY_CAST(_price_s AS BIGINT) END AS price,
    list_extract(_cat, 1) AS category, strftime(fetched_at, '%Y-%m-%d-%H:%M') AS crawl_time,
    list_extract(_cat, 2) AS elapsed_time, _content AS content,
    {_sql_count_at(0)} AS like_count, {_sql_count_at(1)} AS chat_count, {_sql_count_at(2)} AS view_count,
    _region_t AS location, _availability = 'oos' AS product_state
  FROM fields)
SELECT * FROM rows
WHERE store_code IS NOT NULL AND title IS NOT NULL AND price IS NOT NULL AND category IS NOT NULL
  AND crawl_time IS NOT NULL AND elapsed_time IS NOT NULL AND content IS NOT NULL AND like_count IS NOT NULL
  AND chat_count IS NOT NULL AND view_count IS NOT NULL AND location IS NOT NULL AND product_state IS NOT NULL"""



INGESTED_HTML_ROWS = f"""
WITH new_ids AS (
  SELECT product_code FROM ({HTML_LINK_IDS}) c
  WHERE NOT EXISTS (SELECT 1 FROM seen_codes s WHERE s.product_domain = '당근마켓' AND s.product_code = c.product_code)),
latest AS (
  SELECT arg_max(p.payload_id, (p.fetched_at, p.payload_id)) AS payload_id
  FROM fetched_pages p JOIN new_ids n ON p.product_code = n.product_code
  WHERE p.source = '당근마켓' AND p.kind = 'detail'
  GROUP BY p.product_code)
SELECT d.store_code, d.title, d.price, d.category, d.crawl_time, d.elapsed_time, d.content, d.like_count,
       d.chat_count, d.view_count, d.location, d.product_state
FROM ({HTML_LISTING_DETAILS}) d JOIN latest l ON d.payload_id = l.payload_id
WHERE d.product_state"""

# Payloads whose extraction yields nothing.  Feed items count when their state is 0 or 3, whatever their date.
PAYLOAD_QUARANTINE = f"""
WITH search_items AS (
  SELECT payload_id, unnest(from_json(json_extract(body, '$.list'), '["json"]')) AS item FROM fetched_pages
  WHERE source = '번개장터' AND kind = 'search' AND json_valid(body) AND json_type(body, '$.list') = 'ARRAY'),
anchors AS (
  SELECT payload_id, unnest(regexp_extract_all(body, '<a\\s[^>]*>')) AS tag FROM fetched_pages
  WHERE source = '당근마켓' AND kind = 'search'),
feed_items AS (
  SELECT payload_id, kind, unnest(from_json(json_extract(body, '$.data.items'), '["json"]')) AS i FROM fetched_pages
  WHERE source = '중고나라' AND kind IN ('feed', 'sold_feed') AND json_valid(body)
    AND json_type(CAST(body AS JSON), '$.data.items') = 'ARRAY'),
produced AS (
  SELECT payload_id FROM search_items
  WHERE json_type(item, '$.status') = 'VARCHAR' AND json_extract_string(item, '$.status') = '1'
    AND json_type(item, '$.pid') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
    AND regexp_full_match(json_extract_string(item, '$.pid'), '[0-9]{{1,18}}')
  UNION SELECT payload_id FROM ({JSON_LISTING_DETAILS})
  UNION SELECT payload_id FROM anchors
  WHERE regexp_matches(regexp_extract(tag, '\\sclass\\s*=\\s*["'']([^"'']*)["'']', 1),
                       '(^|\\s)flea-market-article-link(\\s|$)')
    AND regexp_full_match(regexp_extract(regexp_extract(tag, '\\shref\\s*=\\s*["'']([^"'']*)["'']', 1),
                                         '([^/]*)$', 1), '[0-9]{{1,18}}')
  UNION SELECT payload_id FROM ({HTML_LISTING_DETAILS})
  UNION SELECT payload_id FROM feed_items
  WHERE kind = 'feed' AND json_type(i, '$.state') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND trunc(TRY_CAST(json_extract(i, '$.state') AS DOUBLE)) IN (0, 3)
  UNION SELECT payload_id FROM feed_items
  WHERE kind = 'sold_feed' AND TRY_CAST(json_extract(i, '$.seq') AS BIGINT) IS NOT NULL
  UNION SELECT payload_id FROM ({META_DESCRIPTIONS})),
known AS (
  SELECT payload_id, source, kind, body,
         (source = '번개장터' AND kind IN ('search', 'detail'))
           OR (source = '중고나라' AND kind IN ('feed', 'sold_feed')) AS json_kind
  FROM fetched_pages
  WHERE (source IN ('번개장터', '당근마켓') AND kind IN ('search', 'detail'))
     OR (source = '중고나라' AND kind IN ('feed', 'sold_feed', 'description')))
SELECT payload_id, source, kind,
       CASE WHEN length({_sql_strip('body')}) = 0 THEN 'empty'
            WHEN json_kind AND NOT json_valid(body) THEN 'invalid_json'
            WHEN kind IN ('search', 'feed', 'sold_feed') THEN 'no_items'
            ELSE 'missing_field' END AS reason
FROM known k WHERE NOT EXISTS (SELECT 1 FROM produced p WHERE p.payload_id = k.payload_id)"""

DAYS_TO_SALE_BY_MODEL = _with(require_sold=False, labels=True) + """,
names AS (SELECT DISTINCT product_code, phone_model_name FROM labelled
          WHERE product_domain = '중고나라' AND phone_model_name IS NOT NULL),
sales AS (SELECT product_code, min(fetched_at) AS start, min(fetched_at) FILTER (product_state = '판매완료') AS sale
          FROM feed_reads GROUP BY product_code)
SELECT phone_model_name, count(*) AS n_listings, count(sale) AS n_sold,
       quantile_cont(epoch_us(sale) - epoch_us(start), 0.5) / 86400e6 AS median_days
FROM sales JOIN names USING (product_code) WHERE sale IS NULL OR sale > start GROUP BY phone_model_name"""

RAW_AND_CANONICAL_DIFFERENCES = """
WITH raw AS (
  SELECT '번개장터' AS d, store_code AS c, update_time AS t FROM json_listings_raw
  UNION ALL SELECT '당근마켓', store_code, try_strptime(crawl_time, '%Y-%m-%d-%H:%M') FROM html_listings_raw
  UNION ALL SELECT '중고나라', product_code, product_date FROM feed_products),
a AS (SELECT d, c, count(*) AS n, max(t) AS t FROM raw WHERE c IS NOT NULL GROUP BY d, c),
b AS (SELECT product_domain AS d, product_code AS c, count(*) AS n, max(product_date) AS t FROM listing_master
      WHERE product_code IS NOT NULL AND product_domain IN ('번개장터', '당근마켓', '중고나라') GROUP BY ALL)
SELECT d, c, 'raw_only', n, t FROM a ANTI JOIN b USING (d, c)
UNION ALL SELECT d, c, 'canonical_only', n, t FROM b ANTI JOIN a USING (d, c)"""

RAW_ROWS_PER_DAY = """
WITH raw AS (
  SELECT '번개장터' AS product_domain, store_code AS c, update_time AS t FROM json_listings_raw
  UNION ALL SELECT '당근마켓', store_code, try_strptime(crawl_time, '%Y-%m-%d-%H:%M') FROM html_listings_raw
  UNION ALL SELECT '중고나라', product_code, product_date FROM feed_products)
SELECT product_domain, CAST(t AS DATE) AS day, count(*) AS n_rows, count(DISTINCT c) AS n_listings FROM raw GROUP BY ALL"""

FIRST_REPORTED_SALES = """
WITH items AS (
  SELECT fetched_at, unnest(from_json(json_extract(body, '$.data.items'), '["json"]')) AS item FROM fetched_pages
  WHERE source = '중고나라' AND kind = 'sold_feed' AND json_valid(body) AND json_type(body, '$.data.items') = 'ARRAY'),
marks AS (
  SELECT TRY_CAST(json_extract(item, '$.seq') AS BIGINT) AS product_code, fetched_at FROM items
  WHERE regexp_full_match(json_extract_string(item, '$.sortDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(json_extract_string(item, '$.sortDate'), '%Y-%m-%d %H:%M:%S') >= fetched_at - INTERVAL 30 DAY)
SELECT m.product_code, min(m.fetched_at) AS sold_at FROM marks m JOIN feed_products f ON f.product_code = m.product_code
  AND f.product_state = '판매중' AND f.product_date <= m.fetched_at AND f.product_date > m.fetched_at - INTERVAL 14 DAY
GROUP BY m.product_code"""

PLANNED_FETCHES = f"""
WITH wanted AS (
  SELECT product_domain, product_code FROM ({NEW_LISTING_CODES})
  UNION SELECT '중고나라', product_code FROM ({CATEGORY_FEED_ROWS})
  WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM feed_products)),
ready AS (
  SELECT payload_id, true AS stored FROM ({JSON_LISTING_DETAILS})
  UNION ALL SELECT payload_id, product_state FROM ({HTML_LISTING_DETAILS})
  UNION ALL SELECT payload_id, true FROM ({META_DESCRIPTIONS})),
latest AS (
  SELECT source AS product_domain, product_code, payload_id, fetched_at FROM fetched_pages
  WHERE kind = CASE source WHEN '중고나라' THEN 'description' ELSE 'detail' END
  QUALIFY row_number() OVER (PARTITION BY source, product_code ORDER BY fetched_at DESC NULLS LAST, payload_id DESC) = 1)
SELECT product_domain, product_code,
  CASE WHEN payload_id IS NULL THEN 'new' WHEN stored IS NULL THEN 'failed' ELSE 'unsold' END AS reason, fetched_at AS last_fetched_at
FROM wanted LEFT JOIN latest USING (product_domain, product_code) LEFT JOIN ready USING (payload_id)
WHERE stored IS NOT TRUE"""
