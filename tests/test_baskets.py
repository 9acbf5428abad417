"""Tests for basket analysis against a brute-force reference, with and without wide baskets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from orderflow.operators.affinity import (
    find_product_families,
    find_frequent_itemsets,
    pairs_with_lift,
)
from orderflow.operators.baskets import Baskets
from tests.support import assert_rows_equal, make_history_df, order


def create_orders_from_baskets(spark, contents):
    rows = [
        order(customer=customer, product=product)
        for customer, products in enumerate(contents)
        for product in products
    ]
    null_key_rows = [order(customer=None), order(product=None), order(created=None)]
    return make_history_df(spark, *rows, *rows[:50], *null_key_rows)


def count_itemsets(contents, size):
    return Counter(
        itemset
        for products in contents
        for itemset in combinations(sorted(products), size)
    )


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(2)
    products = ["", "\uff5e", "\U0001f33f", *(f"p{index}" for index in range(120))]
    weights = [1 / rank for rank in range(1, len(products) + 1)]
    sizes = [rng.randint(1, 4) for _ in range(300)] + [30] * 8
    return [set(rng.choices(products, weights, k=size)) for size in sizes]


@pytest.fixture(scope="module", params=[4, 1000], ids=["some wide", "all narrow"])
def baskets(request, spark, contents):
    baskets = Baskets.of(
        create_orders_from_baskets(spark, contents), narrow_limit=request.param
    )
    assert (baskets.wide is None) == (request.param == 1000)
    return baskets


def test_pairs_with_lift_match_brute_force(baskets, contents):
    item_counts = count_itemsets(contents, 1)
    expected = [
        (
            a,
            b,
            count,
            item_counts[a,],
            item_counts[b,],
            count * len(contents) / (item_counts[a,] * item_counts[b,]),
        )
        for (a, b), count in count_itemsets(contents, 2).items()
        if count >= 3
    ]
    assert_rows_equal(pairs_with_lift(baskets), expected)


def test_frequent_itemsets_match_brute_force(baskets, contents):
    expected = [
        (list(itemset), size, count, count / len(contents))
        for size in (2, 3, 4)
        for itemset, count in count_itemsets(contents, size).items()
        if count * 100 >= len(contents)
    ]
    assert {size for _, size, *_ in expected} == {2, 3, 4}
    assert_rows_equal(find_frequent_itemsets(baskets, one_in=100), expected)


def test_product_families_match_brute_force(baskets, contents):
    item_counts = count_itemsets(contents, 1)
    families = {product: {product} for (product,) in item_counts}
    for (a, b), count in count_itemsets(contents, 2).items():
        if count >= 2 and 6 * count >= item_counts[a,] + item_counts[b,] - count:
            merged = families[a] | families[b]
            families.update(dict.fromkeys(merged, merged))
    expected = [
        (product, min(members), len(members)) for product, members in families.items()
    ]
    assert len({size for *_, size in expected}) > 2
    assert_rows_equal(find_product_families(baskets, one_in=6), expected)


def test_wide_baskets_are_counted_without_enumerating_pairs(spark):
    # Two customers buy all 40,000 products; another 20,000 buy one pair each.
    orders = spark.range(40_000).selectExpr(
        "explode(array(-1, -2, id DIV 2)) AS customer_id",
        "format_string('p%05d', id) AS product_name",
        "TIMESTAMP '2026-04-01' AS created_at",
    )
    expected = [
        (f"p{index:05d}", f"p{index + 1:05d}", 3) for index in range(0, 40_000, 2)
    ]
    pairs = pairs_with_lift(Baskets.of(orders))
    assert_rows_equal(pairs.select("product_a", "product_b", "pair_baskets"), expected)
