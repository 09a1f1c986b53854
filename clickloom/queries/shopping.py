"""Shopper behavior queries: funnels, carts, session paths, and product and user graphs."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import baskets, commerce, identity, journeys, sequences, walks
from clickloom.queries import definitions as sql
from clickloom.queries.dataset import read_events, read_table

_WITH_MOVES = f"""{sql.WITH_SESSIONS},
views AS (
    SELECT product_id, lead(product_id) OVER (PARTITION BY session_id ORDER BY t, product_id) AS next_product_id
    FROM clicks WHERE event_type = 'view' AND product_id IS NOT NULL),
links AS (
    SELECT *, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS move_share
    FROM views WHERE product_id <> next_product_id GROUP BY 1, 2)"""


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by distinct users for each week and department.

    Ranking by distinct users prevents a single bot from inflating a product's rank. Ties go to the lower id.
    """
    return commerce.top_products(read_events(spark, data_dir))


WEEKLY_TOP_PRODUCTS_SQL = f"""{sql.WITH_EVENTS}
SELECT week_start_kst, department,
       (row_number() OVER (PARTITION BY week_start_kst, department ORDER BY users DESC, product_id))::INT AS place,
       product_id, users, events, purchases
FROM (SELECT week_start_kst, department, product_id, count(DISTINCT user_id) AS users, count(*) AS events,
             count(*) FILTER (event_type = 'purchase') AS purchases
      FROM usable WHERE product_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly view-to-cart-to-purchase funnel within sessions.

    Shows where sessions drop off. A session counts in the week it starts and must complete the steps in
    order, though not necessarily for the same product. `conversion` is `purchased` / `viewed`.
    """
    return commerce.funnel(read_events(spark, data_dir))


SESSION_FUNNEL_SQL = f"""{sql.WITH_SESSIONS},
views AS (SELECT session_id, min(t) AS view_t FROM clicks WHERE event_type = 'view' GROUP BY ALL),
carts AS (
    SELECT session_id, min(t) AS cart_t FROM clicks JOIN views USING (session_id)
    WHERE event_type = 'cart' AND t >= view_t GROUP BY ALL),
purchases AS (
    SELECT session_id, min(t) AS purchase_t FROM clicks JOIN carts USING (session_id)
    WHERE event_type = 'purchase' AND t >= cart_t GROUP BY ALL)
SELECT week_start_kst, count(*) AS sessions, count(view_t) AS viewed, count(cart_t) AS carted,
       count(purchase_t) AS purchased, purchased / nullif(viewed, 0) AS conversion
FROM visits LEFT JOIN views USING (session_id) LEFT JOIN carts USING (session_id) LEFT JOIN purchases USING (session_id)
GROUP BY week_start_kst"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products left in the cart at session end, and whether the user bought them within a week.

    One row per session and product with no purchase or removal after its last cart event. Rows with a
    null `bought_at_utc` are candidates for a reminder.
    """
    return commerce.abandoned(read_events(spark, data_dir))


ABANDONED_CARTS_SQL = f"""{sql.WITH_SESSIONS},
carts AS (
    SELECT session_id, product_id, user_id, max(event_time_utc) AS carted_at_utc, max(t) AS cart_t
    FROM clicks WHERE event_type = 'cart' AND product_id IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (cart_t),
       (SELECT min(event_time_utc) FROM clicks WHERE user_id = c.user_id AND product_id = c.product_id
        AND event_type = 'purchase' AND t - cart_t BETWEEN 1 AND 604800) AS bought_at_utc
FROM carts c
WHERE NOT EXISTS (FROM clicks WHERE session_id = c.session_id AND product_id = c.product_id
                  AND event_type IN ('purchase', 'remove_from_cart') AND t >= cart_t)"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its first-touch and last-touch sessions, using a 7-day lookback window.

    These are the sessions in which the user first and last viewed the product. Both are null if there
    is no view in the window.
    """
    return commerce.attribution(read_events(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = f"""{sql.WITH_SESSIONS},
purchases AS (
    SELECT DISTINCT user_id, product_id, event_time_utc, session_id, t
    FROM clicks WHERE event_type = 'purchase' AND product_id IS NOT NULL)
SELECT p.user_id, p.product_id, p.event_time_utc AS purchased_at_utc, p.session_id, count(v.t) AS view_count,
       arg_min(v.session_id, v.t) AS first_session_id, arg_max(v.session_id, v.t) AS last_session_id
FROM purchases p LEFT JOIN (FROM clicks WHERE event_type = 'view') v
ON v.user_id = p.user_id AND v.product_id = p.product_id AND v.t BETWEEN p.t - 604800 AND p.t
GROUP BY ALL"""


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common session paths (sequences of event types).

    A path such as view>cart>purchase covers the whole session, with consecutive repeats collapsed, so
    the result reflects typical usage patterns.
    """
    return journeys.common_paths(read_events(spark, data_dir))


TOP_SESSION_PATHS_SQL = f"""{sql.WITH_SESSIONS},
actions AS (
    SELECT session_id, t, event_type,
           list_position(['view', 'cart', 'remove_from_cart', 'purchase'], event_type) AS turn
    FROM clicks WHERE turn IS NOT NULL
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER (PARTITION BY session_id ORDER BY t, turn)),
paths AS (SELECT string_agg(event_type, '>' ORDER BY t, turn) AS session_path FROM actions GROUP BY session_id)
SELECT (row_number() OVER (ORDER BY count(*) DESC, session_path))::INT AS place, session_path, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS session_share
FROM paths GROUP BY session_path QUALIFY place <= 50"""


def products_viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 products viewed immediately after each product.

    These are the alternatives shoppers compare it with. Only transitions to a different product within
    a session count; `move_share` is the fraction of all such transitions from the product.
    """
    return journeys.viewed_next(read_events(spark, data_dir))


PRODUCTS_VIEWED_NEXT_SQL = f"""{_WITH_MOVES}
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY moves DESC, next_product_id))::INT AS place,
       next_product_id, moves, move_share
FROM links QUALIFY place <= 5"""


def products_carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift.

    A basket is the set of products carted or purchased in one session. A `lift` above 1 means the pair
    co-occurs more often than expected if independent, making it a candidate for a bundle.
    """
    return baskets.carted_together(read_events(spark, data_dir))


PRODUCTS_CARTED_TOGETHER_SQL = f"""{sql.WITH_SESSIONS},
items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held
    FROM (SELECT DISTINCT session_id, product_id FROM clicks
          WHERE event_type IN ('cart', 'purchase') AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, a.held AS baskets_a,
       b.held AS baskets_b, count(*) * (SELECT count(DISTINCT session_id) FROM items) / (a.held * b.held) AS lift
FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2"""


def frequent_department_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequential patterns of two to four departments that occur in at least 0.1% of sessions.

    The patterns suggest which departments to cross-link. Steps need not be consecutive events, and a
    pattern also needs a minimum support of 10 sessions.
    """
    return sequences.department_sequences(read_events(spark, data_dir))


FREQUENT_DEPARTMENT_SEQUENCES_SQL = f"""{sql.WITH_SESSIONS},
stops AS MATERIALIZED (SELECT DISTINCT session_id, department, t FROM clicks WHERE department <> 'unknown'),
held AS (
    SELECT session_id, department AS pattern, department AS final, 1 AS pattern_length, min(t) AS done
    FROM stops GROUP BY ALL
    UNION ALL
    SELECT session_id, pattern || '.' || department, department, pattern_length + 1, min(t)
    FROM held JOIN stops USING (session_id) WHERE pattern_length < 4 AND department <> final AND t > done GROUP BY ALL)
SELECT pattern, pattern_length, count(*) AS sessions FROM held WHERE pattern_length > 1
GROUP BY ALL HAVING count(*) >= 10 AND count(*) * 1000 >= (SELECT count(*) FROM visits)"""


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the browsing graph.

    `score` is the PageRank after 20 iterations over transitions between consecutively viewed products.
    Scores sum to 1.
    """
    return walks.browse_rank(read_events(spark, data_dir))


PRODUCT_BROWSE_RANK_SQL = f"""{_WITH_MOVES},
products AS MATERIALIZED (SELECT product_id, count(*) OVER () AS n FROM views GROUP BY product_id),
flows AS MATERIALIZED (
    SELECT product_id, next_product_id, move_share FROM links UNION ALL SELECT product_id, product_id, 0 FROM products),
scores AS (
    SELECT 0 AS step, n, product_id, 1 / n AS score FROM products
    UNION ALL
    SELECT step + 1, n, next_product_id, 0.15 / n + 0.85 * (inflow + (1 - sum(inflow) OVER ()) / n)
    FROM (SELECT step, n, next_product_id, sum(score * move_share) AS inflow
          FROM scores JOIN flows USING (product_id) WHERE step < 20 GROUP BY ALL))
SELECT product_id, score FROM scores WHERE step = 20"""


def purchase_chance_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that browsing from each product ends in a purchase.

    Models a random walk of up to 20 steps over observed transitions, ending at a purchase or an exit.
    This also credits products that lead to the purchase of a different product.
    """
    return walks.purchase_chance(read_events(spark, data_dir))


PURCHASE_CHANCE_BY_PRODUCT_SQL = f"""{sql.WITH_SESSIONS},
steps AS MATERIALIZED (
    SELECT product_id AS viewed, lead(event_type) OVER w AS next_type,
           CASE WHEN lead(event_type) OVER w = 'view' THEN lead(product_id) OVER w ELSE product_id END AS next_id
    FROM clicks WHERE event_type IN ('view', 'purchase') AND product_id IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY t, event_type DESC, product_id) QUALIFY event_type = 'view'),
chances AS (
    SELECT 0 AS step, viewed AS product_id, count(*) AS view_count, 0::DOUBLE AS purchase_chance FROM steps GROUP BY 2
    UNION ALL
    SELECT step + 1, viewed, count(*),
           avg(CASE next_type WHEN 'purchase' THEN 1 WHEN 'view' THEN purchase_chance ELSE 0 END)
    FROM chances JOIN steps ON next_id = product_id WHERE step < 20 GROUP BY ALL)
SELECT * EXCLUDE (step) FROM chances WHERE step = 20"""


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of user ids linked by shared session tokens, to measure user overcounting.

    One row per user. Links are transitive; `group_id` is the smallest id in the component, and an
    unlinked user forms a component of size 1.
    """
    return identity.link_users(read_table(spark, data_dir, "shop_events"))


LINKED_USERS_SQL = """
WITH RECURSIVE holders AS (SELECT DISTINCT user_id, user_session FROM shop_events WHERE user_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.user_id AS one, b.user_id AS other FROM holders a JOIN holders b USING (user_session)
    WHERE user_session <> '' AND one <> other),
reach AS (
    SELECT user_id, user_id AS reached FROM holders
    UNION SELECT user_id, other FROM reach JOIN links ON reached = one)
SELECT user_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY ALL"""
