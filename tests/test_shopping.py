"""Example-based tests for the shopping analyses, with brute-force checks for the optimized algorithms."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from clickloom.operators import baskets, commerce, identity, journeys, sequences, walks
from tests.rows import DAY, make_click, events, create_df, session_id, utc, values

WEEK = 7 * DAY


def make_session_clicks(user: int, *event_types: str) -> list[dict]:
    """Build a single session with the given event types, spanning multiple time slots."""
    return [
        make_click(200 * step, user, event_type)
        for step, event_type in enumerate(event_types)
    ]


def make_product_views(user: int, *products: int | None) -> list[dict]:
    return [
        make_click(200 * step, user, product=product)
        for step, product in enumerate(products)
    ]


def test_top_products_ranks_by_user_count_then_product_id(spark):
    rows = make_product_views(1, 9, 9, 9, 5, 7) + make_product_views(2, 7)
    result_df = commerce.top_products(events(spark, rows), places=2)
    assert values(result_df, "place", "product_id", "users") == [(1, 7, 2), (2, 5, 1)]


def test_funnel_requires_steps_in_order(spark):
    rows = [
        *make_session_clicks(1, "cart", "view", "purchase"),
        *make_session_clicks(2, "view", "purchase", "cart"),
        *make_session_clicks(3, "cart", "purchase"),
        *(make_click(0, 4, event_type) for event_type in ("purchase", "cart", "view")),
    ]
    assert values(commerce.funnel(events(spark, rows))) == [
        ("2019-09-30", 4, 3, 2, 1, 1 / 3)
    ]


def test_cart_is_abandoned_unless_last_add_is_purchased_or_removed_in_session(spark):
    rows = [
        *make_session_clicks(1, "cart", "remove_from_cart"),
        *make_session_clicks(2, "cart", "purchase", "cart"),
        make_click(400 + WEEK, 2, "purchase"),
        make_click(0, 3, "cart"),
        make_click(WEEK + 1, 3, "purchase"),
    ]
    actual = values(
        commerce.abandoned(events(spark, rows)),
        "user_id",
        "carted_at_utc",
        "bought_at_utc",
    )
    assert actual == [(2, utc(400), utc(400 + WEEK)), (3, utc(0), None)]


def test_attribution_looks_back_exactly_one_week(spark):
    rows = [make_click(second) for second in (-1, 0, 0, WEEK, WEEK + 1)]
    rows += [
        make_click(WEEK, kind="purchase", product=product) for product in (1, 1, 2)
    ]
    assert values(commerce.attribution(events(spark, rows))) == [
        (1, 1, utc(WEEK), session_id(WEEK), 3, session_id(-1), session_id(WEEK)),
        (1, 2, utc(WEEK), session_id(WEEK), 0, None, None),
    ]


def test_path_covers_full_session_and_collapses_consecutive_duplicates(spark):
    long_path = ["view", "cart"] * 150
    rows = make_session_clicks(
        1, "view", "other", "view", "cart"
    ) + make_session_clicks(2, "view", "cart")
    rows += make_session_clicks(3, *long_path) + make_session_clicks(4, "other")
    assert values(journeys.common_paths(events(spark, rows))) == [
        (1, "view>cart", 2, 2 / 3),
        (2, ">".join(long_path), 1, 1 / 3),
    ]


def test_transitions_skip_null_products_and_stay_within_session(spark):
    rows = (
        make_product_views(1, 1, 1, None, None, None, 2)
        + make_product_views(2, 1, 2)
        + make_product_views(3, 1, 3)
        + [make_click(DAY, 3, product=4)]
    )
    assert values(journeys.viewed_next(events(spark, rows))) == [
        (1, 1, 2, 2, 2 / 3),
        (1, 2, 3, 1, 1 / 3),
    ]


@pytest.mark.parametrize("products_per_block", [3, 500])
def test_basket_pair_counts_match_brute_force(spark, products_per_block):
    rng = Random(7)
    basket_contents = [
        sorted(rng.sample(range(40), size))
        for size in [38, 25, 25, *rng.choices(range(1, 6), k=40)]
    ]
    rows = [
        make_click(0, user, "cart", product)
        for user, products in enumerate(basket_contents)
        for product in products
    ]
    pair_counts = Counter(
        pair for products in basket_contents for pair in combinations(products, 2)
    )

    result_df = baskets.carted_together(
        events(spark, rows), products_per_block=products_per_block
    )

    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )
    assert values(result_df, "product_a", "product_b", "baskets") == expected


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    large_basket_df = spark.range(100_000).selectExpr(
        "0L user_id", "0L event_second", "'cart' event_type", "id product_id"
    )
    small_basket_df = events(
        spark, [make_click(0, 1, "cart", 5), make_click(0, 1, "purchase", 6)]
    ).select(*large_basket_df.columns)
    assert values(baskets.carted_together(large_basket_df.union(small_basket_df))) == [
        (5, 6, 2, 2, 2, 1)
    ]


def test_sequential_patterns_match_brute_force(spark):
    rng = Random(11)
    sessions = [
        sorted((rng.randrange(6), rng.choice("abcd")) for _ in range(rng.randrange(9)))
        for _ in range(60)
    ]
    pattern_counts = Counter()
    for session_events in sessions:
        subsequences = (
            seq for length in (2, 3, 4) for seq in combinations(session_events, length)
        )
        valid_subsequences = (
            seq
            for seq in subsequences
            if all(a[0] < b[0] and a[1] != b[1] for a, b in pairwise(seq))
        )
        pattern_counts.update(
            {
                ".".join(department for _, department in seq)
                for seq in valid_subsequences
            }
        )
    rows = [
        make_click(second, user, category_code=code)
        for user, session_events in enumerate(sessions)
        for second, code in session_events
    ]

    result_df = sequences.department_sequences(events(spark, rows), min_sessions=2)

    assert dict(values(result_df, "pattern", "sessions")) == {
        pattern: count for pattern, count in pattern_counts.items() if count >= 2
    }


def test_browse_rank_redistributes_dangling_node_score(spark):
    scores = dict(
        values(
            walks.browse_rank(events(spark, make_product_views(1, 1, 2)), iterations=1)
        )
    )
    assert scores == pytest.approx({1: 0.075 + 0.85 * 0.25, 2: 0.075 + 0.85 * 0.75})


@pytest.mark.parametrize(
    ("steps", "chances"), [(1, {1: 0, 2: 1 / 3}), (2, {1: 1 / 3, 2: 1 / 3 + 1 / 9})]
)
def test_purchase_probability_respects_step_limit(spark, steps, chances):
    rows = [
        *make_product_views(1, 1, 2),
        make_click(400, kind="purchase"),
        *make_product_views(2, 2) * 2,
    ]
    result_df = walks.purchase_chance(events(spark, rows), steps)
    assert dict(values(result_df, "product_id", "purchase_chance")) == pytest.approx(
        chances
    )


def test_link_users_resolves_long_chain_to_one_component_and_ignores_empty_tokens(
    spark,
):
    chain = Random(2).sample(range(10, 310), 300)
    rows = [
        make_click(None, user, user_session=str(edge))
        for edge in pairwise(chain)
        for user in edge
    ]
    rows += [
        make_click(0, user, user_session=token)
        for user in (1, 2, None)
        for token in ("", None)
    ]
    expected = [(1, 1, 1), (2, 2, 1), *((user, 10, 300) for user in sorted(chain))]
    assert values(identity.link_users(create_df(spark, rows))) == expected
