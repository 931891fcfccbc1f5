"""Test graph topologies unlikely to appear in sample data: long chains, high-degree hubs and alternative paths."""

import random
from datetime import date

from ledgerhouse.network.cycles import find_round_trips
from ledgerhouse.network.groups import connected_components
from ledgerhouse.network.tracing import trace_funds
from ledgerhouse.schemas import MONEY
from tests.support import assert_rows_equal, create_df

TRANSFERS_SCHEMA = {
    "oper_date": "date",
    "amount": MONEY,
    "sender": "bigint",
    "receiver": "bigint",
}


def move(sender, receiver, day=1, amount=1):
    return (date(2018, 1, day), amount, sender, receiver)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(3000), 3000)
    edges = [*zip(chain, chain[1:]), *((-1, leaf) for leaf in range(-2000, -1))]
    components_df = connected_components(
        create_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert_rows_equal(
        components_df.groupBy("leader").count().select("count"), [(3000,), (2000,)]
    )


def test_trace_funds_finds_earliest_arrival_and_min_hops_independently_on_chronological_paths(
    spark,
):
    transfers = [
        move(0, 3, day=9),
        move(0, 1, day=2),
        move(1, 2, day=2),
        move(2, 3, day=3),
        move(3, 4, day=5),
        move(3, 5, day=1),
    ]
    reachable_df = trace_funds(
        create_df(spark, TRANSFERS_SCHEMA, transfers),
        create_df(spark, {"account_rk": "bigint"}, zip(range(1, 6))),
    )
    assert_rows_equal(
        reachable_df,
        [
            (1, "2018-01-02", 1),
            (2, "2018-01-02", 2),
            (3, "2018-01-03", 1),
            (4, "2018-01-05", 4),
        ],
    )


def test_trace_funds_matches_reference_bfs_on_long_chain_with_shortcuts_and_cycles(
    spark,
):
    rng = random.Random(0)
    transfers = [
        move(account, account + 1, day=1 + account // 40) for account in range(400)
    ]
    for source in rng.sample(range(20, 350), 6):
        transfers.append(
            move(
                source,
                source + rng.choice([-9, 7, 45]),
                day=source // 40 + rng.choice([1, 1, 2]),
            )
        )

    earliest_arrival, min_hops, frontier = {}, {}, {0: date.min}
    for depth in range(1, 401):
        arrivals = [
            (day, receiver)
            for day, _, sender, receiver in transfers
            if day >= frontier.get(sender, date.max)
        ]
        frontier = {
            receiver: day
            for day, receiver in sorted(arrivals, reverse=True)
            if day < earliest_arrival.get(receiver, date.max)
        }
        earliest_arrival, min_hops = (
            earliest_arrival | frontier,
            dict.fromkeys(frontier, depth) | min_hops,
        )
    reachable_df = trace_funds(
        create_df(spark, TRANSFERS_SCHEMA, transfers),
        create_df(spark, {"account_rk": "bigint"}, zip(range(1, 401))),
    )
    assert_rows_equal(
        reachable_df,
        [
            (account, earliest_arrival[account], min_hops[account])
            for account in range(1, 401)
        ],
    )


def test_finds_round_trips_through_hub_without_join_explosion(spark):
    hub_transfers_df = spark.range(100, 200_100).selectExpr(
        "DATE '2018-01-01'",
        f"CAST(1 AS {MONEY})",
        "stack(2, id, 50L, 50L, id) AS (sender, receiver)",
    )
    leaf_transfers = [
        move(100, 101),
        move(101, 100),
        move(100, 101),
        move(102, 103, amount=2),
        move(102, 103, day=2),
    ]
    round_trips_df = find_round_trips(
        create_df(spark, TRANSFERS_SCHEMA, leaf_transfers).union(hub_transfers_df)
    )
    assert_rows_equal(
        round_trips_df.select("account_a", "account_b", "account_c"),
        [(50, 100, 101), (50, 101, 100)],
    )
