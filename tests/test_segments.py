"""Customer segments: k-means over order count and spend recovers well separated groups."""

from kestrel.plans import purchases


def test_segments_recover_separated_groups_in_spend_order(spark):
    # Made-up order lines: four groups of five customers, from one small order each to a
    # hundred large ones, with a little variation inside each group.
    groups = [(1, 1.0), (3, 10.0), (20, 100.0), (100, 1000.0)]
    rows, expected = [], {}
    for g, (lines, amount) in enumerate(groups):
        for c in range(5):
            customer = 100 * g + c
            expected[customer] = g
            rows += [(customer, 7, round(amount * (1 + 0.01 * c), 2)) for _ in range(lines)]
    df = spark.createDataFrame(rows, "customer_id bigint, item_id bigint, amount double")
    got = {r.customer_id: (r.segment, r.n_orders) for r in purchases.customer_segments(df).collect()}
    assert set(got) == set(expected)
    assert {c: s for c, (s, _) in got.items()} == expected
    assert all(n == groups[expected[c]][0] for c, (_, n) in got.items())
