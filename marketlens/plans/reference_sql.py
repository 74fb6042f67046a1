"""Reference SQL (DuckDB dialect) for the relational jobs.

Each constant states, in plain row-level SQL over views named after the raw
tables (``mkt_orders`` ...), what one job returns.  The SQL materialises the
fan-out of the order fact directly, so it is an independent check of the
compressed per-order plan the Spark jobs use.  Tests run both and compare.
"""

from .features import DOUBLE_FEATURES, LONG_FEATURES

# Common table expressions: clean orders, centroids, the row-level order fact
# and the order routes.
FACT_CTES = """
WITH clean AS (
  SELECT o.*,
         CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
         CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
         dayname(order_purchase_timestamp) AS weekday,
         CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour
  FROM mkt_orders o
  WHERE order_status = 'delivered'
    AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
),
centroid AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM mkt_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
),
fact AS (
  SELECT o.order_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
         c.customer_state, o.order_purchase_timestamp, o.order_delivered_customer_date,
         o.weekday, o.hour, o.month,
         CASE WHEN o.month IN (12, 1, 2) THEN 'Summer' WHEN o.month IN (3, 4, 5) THEN 'Autumn'
              WHEN o.month IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS season,
         CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
                    / 86400000000e0) AS BIGINT) AS delivery_days,
         i.price, i.freight_value, p.payment_type, p.payment_installments, p.payment_value,
         r.review_score, pr.product_category_name, pr.product_photos_qty, pr.product_weight_g,
         pr.product_length_cm, pr.product_height_cm, pr.product_width_cm,
         g.lat AS geolocation_lat, g.lng AS geolocation_lng
  FROM clean o
  JOIN mkt_order_items i ON i.order_id = o.order_id
  JOIN mkt_payments p ON p.order_id = o.order_id
  JOIN mkt_reviews r ON r.order_id = o.order_id
  JOIN mkt_products pr ON pr.product_id = i.product_id
  JOIN mkt_customers c ON c.customer_id = o.customer_id
  LEFT JOIN centroid g ON g.zip = c.customer_zip_code_prefix
),
routes AS (
  SELECT o.order_id, i.order_item_id, c.customer_unique_id, i.seller_id,
         gc.lat AS customer_lat, gc.lng AS customer_lng, gs.lat AS seller_lat, gs.lng AS seller_lng
  FROM clean o
  JOIN mkt_customers c ON c.customer_id = o.customer_id
  JOIN mkt_order_items i ON i.order_id = o.order_id
  LEFT JOIN centroid gc ON gc.zip = c.customer_zip_code_prefix
  LEFT JOIN mkt_sellers s ON s.seller_id = i.seller_id
  LEFT JOIN centroid gs ON gs.zip = s.seller_zip_code_prefix
),
distances AS (
  SELECT order_id, order_item_id, customer_unique_id,
         2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
  FROM (SELECT *, pow(sin(radians(seller_lat - customer_lat) / 2), 2)
                  + cos(radians(customer_lat)) * cos(radians(seller_lat))
                    * pow(sin(radians(seller_lng - customer_lng) / 2), 2) AS a
        FROM routes)
),
sums_means AS (
  SELECT customer_unique_id,
         coalesce(sum(price), 0) AS price_sum, avg(price) AS price_mean,
         avg(freight_value) AS freight_value_mean,
         avg(payment_installments) AS payment_installments_mean,
         coalesce(sum(payment_value), 0) AS payment_value_sum, avg(payment_value) AS payment_value_mean,
         avg(review_score) AS review_score_mean, avg(product_photos_qty) AS product_photos_qty_mean,
         avg(product_weight_g) AS product_weight_g_mean, avg(product_length_cm) AS product_length_cm_mean,
         avg(product_height_cm) AS product_height_cm_mean, avg(product_width_cm) AS product_width_cm_mean,
         avg(geolocation_lat) AS geolocation_lat_mean, avg(geolocation_lng) AS geolocation_lng_mean,
         avg(delivery_days) AS delivery_time_mean,
         CAST(quantile_cont(hour, 0.5) AS DOUBLE) AS hour_median,
         max(order_purchase_timestamp) AS last_purchase,
         count(DISTINCT order_id) AS order_count,
         count(DISTINCT product_category_name) AS distinct_product_categories
  FROM fact GROUP BY customer_unique_id
),
anchored AS (
  SELECT *, CAST(round_even((epoch_us((SELECT max(order_purchase_timestamp) FROM fact))
                              - epoch_us(last_purchase)) / (30 * 86400000000e0), 0) AS BIGINT)
            AS months_inactive
  FROM sums_means
),
mode_votes AS (
  SELECT customer_unique_id, attr, value,
         row_number() OVER (PARTITION BY customer_unique_id, attr ORDER BY n DESC, value) AS rn
  FROM (SELECT customer_unique_id, attr, value, count(*) AS n
        FROM (SELECT customer_unique_id, 'weekday' AS attr, weekday AS value FROM fact
              UNION ALL SELECT customer_unique_id, 'payment_type', payment_type FROM fact
              UNION ALL SELECT customer_unique_id, 'category', product_category_name FROM fact
              UNION ALL SELECT customer_unique_id, 'city', customer_city FROM fact
              UNION ALL SELECT customer_unique_id, 'state', customer_state FROM fact
              UNION ALL SELECT customer_unique_id, 'season', season FROM fact)
        WHERE value IS NOT NULL
        GROUP BY 1, 2, 3)
),
modes AS (
  SELECT p.customer_unique_id,
         max(CASE WHEN attr = 'weekday' THEN value END) AS weekday_mode,
         max(CASE WHEN attr = 'payment_type' THEN value END) AS payment_type_mode,
         max(CASE WHEN attr = 'category' THEN value END) AS product_category_name_mode,
         max(CASE WHEN attr = 'city' THEN value END) AS customer_city_mode,
         max(CASE WHEN attr = 'state' THEN value END) AS customer_state_mode,
         max(CASE WHEN attr = 'season' THEN value END) AS season_mode
  FROM (SELECT DISTINCT customer_unique_id FROM fact) p
  LEFT JOIN mode_votes v ON v.customer_unique_id = p.customer_unique_id AND v.rn = 1
  GROUP BY p.customer_unique_id
),
avg_distance AS (
  SELECT customer_unique_id, avg(distance_km) AS avg_distance_km FROM distances GROUP BY 1
),
package AS (
  SELECT *,
         CASE WHEN product_weight_g_mean = 0 THEN 0.1 ELSE product_weight_g_mean END AS weight_fixed,
         product_length_cm_mean * product_width_cm_mean * product_height_cm_mean AS volume_mean
  FROM anchored
),
features AS (
  SELECT k.customer_unique_id, m.weekday_mode, k.hour_median, k.price_sum, k.price_mean,
         k.freight_value_mean, m.payment_type_mode, k.payment_installments_mean,
         k.payment_value_sum, k.payment_value_mean, k.review_score_mean, k.product_photos_qty_mean,
         k.weight_fixed AS product_weight_g_mean, k.product_length_cm_mean, k.product_height_cm_mean,
         k.product_width_cm_mean, m.customer_city_mode, m.customer_state_mode,
         k.geolocation_lat_mean, k.geolocation_lng_mean, m.season_mode, k.delivery_time_mean,
         t.product_category_name_english, k.order_count,
         CAST(CASE WHEN k.order_count > 1 THEN 1 ELSE 0 END AS BIGINT) AS repeat_buyer,
         k.distinct_product_categories, k.months_inactive, d.avg_distance_km, k.volume_mean,
         CASE WHEN k.volume_mean = 0 THEN NULL ELSE k.price_mean / k.volume_mean END AS cost_volume,
         CASE WHEN k.volume_mean = 0 THEN NULL ELSE k.weight_fixed / k.volume_mean END AS density_mean,
         CASE WHEN k.weight_fixed = 0 THEN NULL ELSE k.price_mean / k.weight_fixed END AS cost_weight,
         CASE WHEN k.product_height_cm_mean = 0 THEN NULL
              ELSE k.product_length_cm_mean / k.product_height_cm_mean END AS lh_ratio,
         CASE WHEN k.product_width_cm_mean = 0 THEN NULL
              ELSE k.product_length_cm_mean / k.product_width_cm_mean END AS lw_ratio,
         CASE WHEN k.product_width_cm_mean = 0 THEN NULL
              ELSE k.product_height_cm_mean / k.product_width_cm_mean END AS hw_ratio,
         m.product_category_name_mode
  FROM package k
  JOIN modes m ON m.customer_unique_id = k.customer_unique_id
  LEFT JOIN mkt_category_translation t ON t.product_category_name = m.product_category_name_mode
  LEFT JOIN avg_distance d ON d.customer_unique_id = k.customer_unique_id
)
"""

CUSTOMER_FEATURES_SQL = FACT_CTES + """
SELECT * EXCLUDE (product_category_name_mode) FROM features
WHERE COLUMNS(*) IS NOT NULL
  AND isfinite(hour_median) AND isfinite(price_sum) AND isfinite(price_mean)
  AND isfinite(freight_value_mean) AND isfinite(payment_installments_mean)
  AND isfinite(payment_value_sum) AND isfinite(payment_value_mean) AND isfinite(review_score_mean)
  AND isfinite(product_photos_qty_mean) AND isfinite(product_weight_g_mean)
  AND isfinite(product_length_cm_mean) AND isfinite(product_height_cm_mean)
  AND isfinite(product_width_cm_mean) AND isfinite(geolocation_lat_mean)
  AND isfinite(geolocation_lng_mean) AND isfinite(delivery_time_mean)
  AND isfinite(avg_distance_km) AND isfinite(volume_mean) AND isfinite(cost_volume)
  AND isfinite(density_mean) AND isfinite(cost_weight) AND isfinite(lh_ratio)
  AND isfinite(lw_ratio) AND isfinite(hw_ratio)
"""

PREPROCESSED_ORDERS_SQL = FACT_CTES + """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       year, month, weekday, hour,
       CASE WHEN hour BETWEEN 5 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS part_of_day
FROM clean
"""

DELIVERED_ORDERS_SQL = "SELECT * FROM mkt_orders WHERE order_status = 'delivered'"

COMPLETE_ROWS_SQL = "SELECT * FROM mkt_orders WHERE COLUMNS(*) IS NOT NULL"

PURCHASE_CALENDAR_SQL = """
SELECT order_id, CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       dayname(order_purchase_timestamp) AS weekday,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour
FROM mkt_orders
"""

PART_OF_DAY_SQL = """
SELECT order_id, h AS hour,
       CASE WHEN h BETWEEN 5 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS part_of_day
FROM (SELECT order_id, CAST(hour(order_purchase_timestamp) AS INTEGER) AS h FROM mkt_orders)
"""

PURCHASE_SEASON_SQL = """
SELECT order_id, m AS month,
       CASE WHEN m IN (12, 1, 2) THEN 'Summer' WHEN m IN (3, 4, 5) THEN 'Autumn'
            WHEN m IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS season
FROM (SELECT order_id, CAST(month(order_purchase_timestamp) AS INTEGER) AS m FROM mkt_orders)
"""

DELIVERY_DAYS_SQL = FACT_CTES + """
SELECT order_id,
       CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                  / 86400000000e0) AS BIGINT) AS delivery_days
FROM clean
"""

ORDER_FACT_SQL = FACT_CTES + """
SELECT order_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       order_purchase_timestamp, order_delivered_customer_date, weekday, hour, month, price,
       freight_value, payment_type, payment_installments, payment_value, review_score,
       product_category_name, product_photos_qty, product_weight_g, product_length_cm,
       product_height_cm, product_width_cm
FROM fact
"""

ZIP_CENTROIDS_SQL = FACT_CTES + """
SELECT zip AS geolocation_zip_code_prefix, lat AS geolocation_lat, lng AS geolocation_lng FROM centroid
"""

FACT_COORDINATES_SQL = FACT_CTES + """
SELECT order_id, customer_unique_id, customer_zip_code_prefix, geolocation_lat, geolocation_lng FROM fact
"""

LOCATE_PARTIES_SQL = FACT_CTES + """
SELECT p.party, p.party_id, p.zip_code_prefix, g.lat, g.lng
FROM (SELECT 'customer' AS party, customer_id AS party_id, customer_zip_code_prefix AS zip_code_prefix
      FROM mkt_customers
      UNION ALL
      SELECT 'seller', seller_id, seller_zip_code_prefix FROM mkt_sellers) p
LEFT JOIN centroid g ON g.zip = p.zip_code_prefix
"""

ORDER_ROUTES_SQL = FACT_CTES + "SELECT * FROM routes"

SHIPPING_DISTANCE_SQL = FACT_CTES + "SELECT * FROM distances"

CUSTOMER_AVG_DISTANCE_SQL = FACT_CTES + "SELECT * FROM avg_distance"

CUSTOMER_ORDER_COUNT_SQL = FACT_CTES + "SELECT customer_unique_id, order_count FROM sums_means"

REPEAT_BUYER_LABEL_SQL = FACT_CTES + """
SELECT customer_unique_id, order_count,
       CAST(CASE WHEN order_count > 1 THEN 1 ELSE 0 END AS BIGINT) AS repeat_buyer
FROM sums_means
"""

LAST_PURCHASE_SQL = FACT_CTES + "SELECT customer_unique_id, last_purchase FROM sums_means"

MONTHS_INACTIVE_SQL = FACT_CTES + "SELECT customer_unique_id, months_inactive FROM anchored"

REPEAT_BUYER_INACTIVITY_SQL = FACT_CTES + """
SELECT customer_unique_id, order_count,
       CAST(CASE WHEN order_count > 1 THEN 1 ELSE 0 END AS BIGINT) AS repeat_buyer,
       last_purchase, months_inactive
FROM anchored
"""

DISTINCT_CATEGORIES_SQL = FACT_CTES + """
SELECT customer_unique_id, distinct_product_categories FROM sums_means
"""

CUSTOMER_MODES_SQL = FACT_CTES + """
SELECT customer_unique_id, weekday_mode, payment_type_mode, customer_city_mode,
       customer_state_mode, season_mode
FROM modes
"""

MEDIAN_PURCHASE_HOUR_SQL = FACT_CTES + "SELECT customer_unique_id, hour_median FROM sums_means"

CUSTOMER_SUMS_MEANS_SQL = FACT_CTES + """
SELECT customer_unique_id, price_sum, price_mean, freight_value_mean, payment_installments_mean,
       payment_value_sum, payment_value_mean, review_score_mean, product_photos_qty_mean,
       product_weight_g_mean, product_length_cm_mean, product_height_cm_mean,
       product_width_cm_mean, geolocation_lat_mean, geolocation_lng_mean, delivery_time_mean
FROM sums_means
"""

REPLACE_ZERO_WEIGHT_SQL = FACT_CTES + """
SELECT customer_unique_id, weight_fixed AS product_weight_g_mean FROM package
"""

PACKAGE_VOLUME_SQL = FACT_CTES + """
SELECT customer_unique_id, product_length_cm_mean, product_width_cm_mean, product_height_cm_mean,
       volume_mean
FROM package
"""

PACKAGE_RATIOS_SQL = FACT_CTES + """
SELECT customer_unique_id, cost_volume, density_mean, cost_weight, lh_ratio, lw_ratio, hw_ratio
FROM features
"""

CUSTOMER_CATEGORY_ENGLISH_SQL = FACT_CTES + """
SELECT m.customer_unique_id, m.product_category_name_mode, t.product_category_name_english
FROM modes m
LEFT JOIN mkt_category_translation t ON t.product_category_name = m.product_category_name_mode
"""

ATTACH_CUSTOMER_METRICS_SQL = FACT_CTES + """
SELECT a.customer_unique_id, a.order_count,
       CAST(CASE WHEN a.order_count > 1 THEN 1 ELSE 0 END AS BIGINT) AS repeat_buyer,
       a.distinct_product_categories, a.months_inactive, d.avg_distance_km
FROM anchored a LEFT JOIN avg_distance d ON d.customer_unique_id = a.customer_unique_id
"""

TYPED_REVIEW_TIMESTAMPS_SQL = """
SELECT review_id, order_id,
       CASE WHEN regexp_matches(trim(review_creation_date, E' \\t\\r\\n'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(trim(review_creation_date, E' \\t\\r\\n'), '%Y-%m-%d %H:%M:%S') END AS review_created,
       CASE WHEN regexp_matches(trim(review_answer_timestamp, E' \\t\\r\\n'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(trim(review_answer_timestamp, E' \\t\\r\\n'), '%Y-%m-%d %H:%M:%S') END AS review_answered
FROM mkt_reviews
"""


def _over_features(select: str) -> str:
    """``select`` with ``f`` bound to the feature table."""
    return f"WITH f AS ({CUSTOMER_FEATURES_SQL})\n{select}"


STANDARD_SCALE_SQL = _over_features("""
SELECT customer_unique_id, """ + ",\n       ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0e0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in ("hour_median", "price_sum", "price_mean", "payment_installments_mean",
              "payment_value_sum", "payment_value_mean", "review_score_mean",
              "product_photos_qty_mean", "delivery_time_mean", "distinct_product_categories")) + """
FROM f
""")

ORDINAL_ENCODE_SQL = _over_features("""
SELECT customer_unique_id,
       CAST(dense_rank() OVER (ORDER BY weekday_mode) - 1 AS BIGINT) AS weekday_mode_code,
       CAST(dense_rank() OVER (ORDER BY customer_city_mode) - 1 AS BIGINT) AS customer_city_mode_code,
       CAST(dense_rank() OVER (ORDER BY customer_state_mode) - 1 AS BIGINT) AS customer_state_mode_code
FROM f
""")

BALANCED_CLASS_WEIGHTS_SQL = _over_features("""
SELECT customer_unique_id, repeat_buyer,
       count(*) OVER () / ((SELECT count(DISTINCT repeat_buyer) FROM f)
                           * count(*) OVER (PARTITION BY repeat_buyer))::DOUBLE AS weight
FROM f
""")

TARGET_SUMMARY_SQL = _over_features("""
SELECT target, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM (SELECT 'repeat_buyer' AS target, CAST(repeat_buyer AS DOUBLE) AS v FROM f
      UNION ALL SELECT 'freight_value_mean', freight_value_mean FROM f
      UNION ALL SELECT 'delivery_time_mean', delivery_time_mean FROM f)
GROUP BY target
""")

TARGET_HISTOGRAM_SQL = _over_features("""
, s AS (SELECT min(delivery_time_mean) AS lo, max(delivery_time_mean) AS hi FROM f),
b AS (SELECT CAST(CASE WHEN s.hi = s.lo THEN 0
                       ELSE least(floor((delivery_time_mean - s.lo) / ((s.hi - s.lo) / 10e0)), 9) END
                  AS INTEGER) AS bin
      FROM f, s)
SELECT g.bin, s.lo + g.bin * (s.hi - s.lo) / 10e0 AS lower,
       s.lo + (g.bin + 1) * (s.hi - s.lo) / 10e0 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(10)) g
CROSS JOIN s
LEFT JOIN (SELECT bin, count(*) AS n FROM b GROUP BY bin) c ON c.bin = g.bin
""")

TABLE_PREVIEW_SQL = _over_features("""
SELECT *, (SELECT count(*) FROM f) AS row_count, CAST(35 AS BIGINT) AS column_count
FROM f ORDER BY customer_unique_id LIMIT 5
""")

STREAMING_ORDER_COUNTS_SQL = FACT_CTES + """
SELECT customer_unique_id, order_count,
       CAST(CASE WHEN order_count > 1 THEN 1 ELSE 0 END AS BIGINT) AS repeat_buyer, last_purchase
FROM sums_means
"""

SELLER_DELIVERY_PERFORMANCE_SQL = FACT_CTES + """
SELECT p.seller_id, count(*) AS order_count, sum(p.items) AS item_count,
       avg(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1e0 ELSE 0e0 END)
         AS late_order_share,
       avg(CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
                      / 86400000000e0) AS BIGINT)) AS mean_delivery_days
FROM (SELECT seller_id, order_id, count(*) AS items FROM mkt_order_items
      WHERE seller_id IS NOT NULL GROUP BY 1, 2) p
JOIN clean o ON o.order_id = p.order_id
GROUP BY p.seller_id
"""

CATEGORY_REVENUE_BY_MONTH_SQL = FACT_CTES + """
SELECT t.product_category_name_english, o.year, o.month,
       count(DISTINCT o.order_id) AS order_count, count(*) AS item_count,
       sum(i.price) AS revenue, sum(i.freight_value) AS freight
FROM clean o
JOIN mkt_order_items i ON i.order_id = o.order_id
JOIN mkt_products p ON p.product_id = i.product_id
LEFT JOIN mkt_category_translation t ON t.product_category_name = p.product_category_name
GROUP BY 1, 2, 3
"""

REVIEW_RESPONSE_TIME_SQL = """
WITH typed AS (""" + TYPED_REVIEW_TIMESTAMPS_SQL + """)
SELECT c.customer_unique_id, count(*) AS review_count,
       avg((epoch_us(r.review_answered) - epoch_us(r.review_created)) / 86400e6) AS mean_response_days
FROM typed r
JOIN mkt_orders o ON o.order_id = r.order_id
JOIN mkt_customers c ON c.customer_id = o.customer_id
WHERE r.review_created IS NOT NULL AND r.review_answered IS NOT NULL
GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION_SQL = FACT_CTES + """
, person_orders AS (
  SELECT c.customer_unique_id, o.order_purchase_timestamp AS ts
  FROM clean o JOIN mkt_customers c ON c.customer_id = o.customer_id
), firsts AS (
  SELECT customer_unique_id, min(ts) AS first_purchase FROM person_orders GROUP BY 1
), flags AS (
  SELECT f.customer_unique_id, f.first_purchase,
         max(CASE WHEN epoch_us(p.ts) - epoch_us(f.first_purchase) > 0
                   AND epoch_us(p.ts) - epoch_us(f.first_purchase) <= 90 * 86400000000 THEN 1 ELSE 0 END) AS b90,
         max(CASE WHEN epoch_us(p.ts) - epoch_us(f.first_purchase) > 0
                   AND epoch_us(p.ts) - epoch_us(f.first_purchase) <= 180 * 86400000000 THEN 1 ELSE 0 END) AS b180
  FROM firsts f JOIN person_orders p ON p.customer_unique_id = f.customer_unique_id
  GROUP BY 1, 2
)
, cohorts AS (
  SELECT date_trunc('month', first_purchase) AS month, count(*) AS persons, avg(b90) AS b90, avg(b180) AS b180
  FROM flags GROUP BY 1
), data_end AS (SELECT max(ts) AS ts FROM person_orders)
SELECT strftime(month, '%Y-%m') AS cohort_month, persons,
       CASE WHEN ts >= month + INTERVAL 1 MONTH + INTERVAL 90 DAY THEN b90 END AS repeat_within_90d_share,
       CASE WHEN ts >= month + INTERVAL 1 MONTH + INTERVAL 180 DAY THEN b180 END AS repeat_within_180d_share
FROM cohorts, data_end
"""

ORDERS_LEFT_OUT_SQL = """
SELECT order_id, order_status, order_status IS DISTINCT FROM 'delivered' AS not_delivered,
       (order_id IS NULL OR customer_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL
        OR order_approved_at IS NULL OR order_delivered_carrier_date IS NULL
        OR order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL) AS value_missing,
       order_id NOT IN (SELECT i.order_id FROM mkt_order_items i JOIN mkt_products p ON p.product_id = i.product_id
                        WHERE i.order_id IS NOT NULL) AS no_known_product,
       order_id NOT IN (SELECT order_id FROM mkt_payments WHERE order_id IS NOT NULL) AS no_payment,
       order_id NOT IN (SELECT order_id FROM mkt_reviews WHERE order_id IS NOT NULL) AS no_review,
       customer_id NOT IN (SELECT customer_id FROM mkt_customers WHERE customer_id IS NOT NULL) AS no_customer
FROM mkt_orders
WHERE order_id NOT IN (
  SELECT o.order_id
  FROM mkt_orders o
  JOIN mkt_order_items i ON i.order_id = o.order_id
  JOIN mkt_products p ON p.product_id = i.product_id
  JOIN mkt_payments y ON y.order_id = o.order_id
  JOIN mkt_reviews r ON r.order_id = o.order_id
  JOIN mkt_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_approved_at IS NOT NULL
    AND o.order_delivered_carrier_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL)
"""

CUSTOMER_VALUE_SQL = FACT_CTES + """
, person AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, round(sum(i.price), 2) AS spend,
         min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
  FROM clean o JOIN mkt_order_items i ON i.order_id = o.order_id JOIN mkt_customers c ON c.customer_id = o.customer_id
  GROUP BY 1
)
SELECT *, CASE WHEN orders > 1 THEN (epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400e6 / (orders - 1) END
            AS days_between_orders,
       orders > 1 AS loyal, (rank() OVER (ORDER BY spend DESC) - 1) * 5 < count(*) OVER () AS high_value
FROM person
"""

CITY_SPELLINGS_SQL = """
WITH place AS (
  SELECT customer_state AS state, customer_city AS spelling FROM mkt_customers
  UNION ALL SELECT seller_state, seller_city FROM mkt_sellers
  UNION ALL SELECT geolocation_state, geolocation_city FROM mkt_geolocation
), counted AS (
  SELECT state, spelling, count(*) AS row_count, trim(lower(strip_accents(spelling)), chr(32) || chr(9) || chr(10) || chr(13)) AS plain
  FROM place WHERE state IS NOT NULL AND spelling IS NOT NULL GROUP BY ALL
)
SELECT state, spelling, first_value(spelling) OVER (PARTITION BY state, plain ORDER BY row_count DESC, spelling) AS city, row_count
FROM counted
"""

FEATURE_TARGET_RELATIONS_SQL = _over_features("\nUNION ALL ".join(f"""
SELECT '{c}' AS feature,
       CASE WHEN min({c}) < max({c}) AND min(freight_value_mean) < max(freight_value_mean)
            THEN corr({c}, freight_value_mean) END AS freight_correlation,
       CASE WHEN min({c}) < max({c}) AND min(delivery_time_mean) < max(delivery_time_mean)
            THEN corr({c}, delivery_time_mean) END AS delivery_correlation,
       avg({c}) FILTER (repeat_buyer = 1) AS repeat_mean, avg({c}) FILTER (repeat_buyer = 0) AS single_mean
FROM f""" for c in DOUBLE_FEATURES + LONG_FEATURES))
