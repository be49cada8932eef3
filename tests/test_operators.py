"""Test operators against sequential implementations, using a hot key that spans many partitions."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.operators.balance import (
    PartitionTail,
    Simulation,
    chain_partition_tails,
    with_guarded_balance,
    simulate_nearby_balances,
)
from daybook.operators.components import connected_components
from daybook.operators.joins import update_rows
from daybook.operators.matching import match_in_order
from daybook.operators.next_free import match_next_free
from daybook.operators.ranges import balanced_range_predicates
from daybook.operators.rows import conform_to_table, validate_requests
from daybook.operators.timeline import PARTITION_ID_COLUMN, Timeline, assign_ids
from daybook.schemas import SHOP_ORDERS
from tests.support import NOON, to_multiset, make_shuffled_df, to_tuples


def generate_skewed_rows(seed, count, *choices):
    """Generate (key, seq, *values) rows in seq order, one value per choice list. Most have key 1."""
    rng = random.Random(seed)
    keys = [1] * 9 + [None, 0, 2, 3]
    seqs = sorted(rng.sample(range(-(2**61), 2**61), count))
    return [(rng.choice(keys), seq, *map(rng.choice, choices)) for seq in seqs]


def apply_balance_event(balance, required, delta):
    insufficient = None not in (balance, required) and balance < required
    return insufficient, (
        balance
        if insufficient
        else None if None in (balance, delta) else balance + delta
    )


def test_hot_key_is_spread_across_partitions(scattered):
    df = make_shuffled_df(
        scattered, generate_skewed_rows(1, 3000), "key long, seq long"
    )
    hot_key_df = Timeline.of(df, ["key"], ["seq"]).rows.where("key = 1")
    assert max(to_multiset(hot_key_df, PARTITION_ID_COLUMN).values()) < 3000 * 0.3


def test_running_sums_and_maxima_carry_across_partitions(scattered):
    rows = generate_skewed_rows(2, 400, [None, None, -5, 0, 3, 8, 2**40])
    timeline = Timeline.of(
        make_shuffled_df(scattered, rows, "key long, seq long, x long"),
        ["key"],
        ["seq"],
    )

    values_by_key = defaultdict(list)
    sums = {}
    maxima = {}
    for key, seq, value in rows:
        values_by_key[key] += [] if value is None else [value]
        sums[seq], maxima[seq] = sum(values_by_key[key]), max(
            values_by_key[key], default=None
        )
    assert dict(to_tuples(timeline.running_sums(y=F.col("x")), "seq", "y")) == sums
    assert dict(to_tuples(timeline.running_maxima(y=F.col("x")), "seq", "y")) == maxima


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_assign_ids_continues_from_last_id_without_gaps(request, session):
    rows = generate_skewed_rows(3, 300, [True, True, False, None])
    source_df = make_shuffled_df(
        request.getfixturevalue(session), rows, "key long, seq long, ok boolean"
    )

    numbered_df = assign_ids(source_df, ["seq"], F.col("ok"), a=2**40, b=-3)

    ranks = {seq: n for n, seq in enumerate((seq for _, seq, ok in rows if ok), 1)}
    assert to_multiset(numbered_df, "seq", "a", "b") == to_multiset(
        [
            (s, 2**40 + ranks[s], ranks[s] - 3) if ok else (s, None, None)
            for _, s, ok in rows
        ]
    )


@pytest.mark.parametrize(
    "opening, events",
    [
        pytest.param(10**6, [(3, -3), (1, -1)], id="ample"),
        pytest.param(400, [(9, -9), (3, -3), (1, -1), (-1, 1), (4, 0)], id="sells out"),
        pytest.param(
            3, [(6, -6), (6, -6), (None, 5), (None, 1)], id="never forgets its start"
        ),
        pytest.param(300, [(5, -10), (2, -4), (-1, 2)], id="deducted twice"),
        pytest.param(50, [(2, -2)] * 200 + [(None, None)], id="becomes unknown"),
        pytest.param(
            2**60, [(2**n + 1, -(2**n) - 1) for n in range(59)], id="beyond doubles"
        ),
        pytest.param(None, [(2, -2)], id="never known"),
    ],
)
def test_guarded_balance_matches_sequential_processing(scattered, opening, events):
    rows = [
        (key, seq, *event) for key, seq, event in generate_skewed_rows(4, 600, events)
    ]
    source_df = make_shuffled_df(
        scattered, rows, "key long, seq long, need long, change long"
    )

    timeline = Timeline.of(source_df, ["key"], ["seq"])
    result_df = with_guarded_balance(
        timeline, F.lit(opening), F.col("need"), F.col("change")
    )

    balances = defaultdict(lambda: opening)
    expected = []
    for key, seq, required, delta in rows:
        insufficient, balances[key] = apply_balance_event(
            balances[key], required, delta
        )
        expected.append((seq, insufficient, balances[key]))
    assert sorted(to_tuples(result_df, "seq", "short", "balance")) == expected


@pytest.mark.parametrize("packs", [(12,), (1000,), (12, 18)])
def test_fixed_pack_sizes_converge_in_few_passes_regardless_of_partition_count(
    spark, caplog, packs
):
    rng = random.Random(10)
    orders = [(pack_size, -pack_size) for pack_size in packs]
    events = [
        rng.choice(orders) if seq % 4 else (None, rng.randint(1, packs[0]))
        for seq in range(40_000)
    ]
    balance, expected = 0, []
    for seq, event in enumerate(events):
        insufficient, balance = apply_balance_event(balance, *event)
        expected.append((seq, insufficient, balance))

    for num_partitions in (16, 64):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        rows = [(1, seq, *event) for seq, event in enumerate(events)]
        source_df = make_shuffled_df(
            session, rows, "key long, seq long, need long, change long"
        )
        timeline = Timeline.of(source_df, ["key"], ["seq"])
        caplog.clear()
        with caplog.at_level("INFO", "daybook.operators.balance"):
            result_df = with_guarded_balance(
                timeline, F.lit(0), F.col("need"), F.col("change")
            )
        assert 1 <= len(caplog.records) <= 3
        assert sorted(to_tuples(result_df, "seq", "short", "balance")) == expected


def test_partition_waits_for_exact_balance_after_repeated_failed_estimates():
    tails = {
        partition_id: PartitionTail(1, 5, [Simulation(0, 0, 7)], retries=4)
        for partition_id in range(9)
    }
    assert chain_partition_tails(tails)[1] == {0: 5}


AMOUNTS = st.integers(-6, 9)


@given(AMOUNTS, st.lists(st.tuples(st.none() | AMOUNTS, AMOUNTS | st.none())))
def test_nearby_simulations_are_valid_for_every_balance_in_range(estimate, events):
    simulations = simulate_nearby_balances(
        estimate, [required for required, _ in events], [delta for _, delta in events]
    )
    assert simulations[0].nearest(estimate) == estimate
    for simulation in simulations:
        for start_balance in range(
            max(simulation.lowest, -30), min(simulation.highest, 30) + 1
        ):
            balance = start_balance
            for event in events:
                _, balance = apply_balance_event(balance, *event)
            assert balance == (
                None if simulation.effect is None else start_balance + simulation.effect
            )


@given(
    AMOUNTS,
    st.lists(st.lists(st.tuples(st.none() | AMOUNTS, AMOUNTS)), min_size=2, max_size=8),
)
def test_chained_simulations_reach_exact_balances_within_one_pass_per_partition(
    opening, partitions
):
    tails = {
        partition_id: PartitionTail(1, opening, [])
        for partition_id in range(len(partitions))
    }
    pending = dict.fromkeys(tails, 0)
    for _ in partitions:
        for partition_id, start_balance in pending.items():
            simulation, events = Simulation(), partitions[partition_id]
            simulation.follow(
                start_balance,
                [required for required, _ in events],
                [delta for _, delta in events],
            )
            tails[partition_id].trials.append(simulation)
        carries, pending = chain_partition_tails(tails)

    assert not pending
    balance = opening
    for partition_id, events in enumerate(partitions[:-1]):
        for event in events:
            _, balance = apply_balance_event(balance, *event)
        assert carries[partition_id + 1] == (1, balance)


@pytest.mark.parametrize("offered", [0, 150, 600])
def test_match_in_order_assigns_lowest_offer_ids_first(scattered, offered):
    claims, offers = generate_skewed_rows(
        5, 300, [True, True, False, None]
    ), generate_skewed_rows(6, offered)
    offers = [offer for offer in offers if offer[0] is not None]

    matched_df = match_in_order(
        make_shuffled_df(scattered, claims, "key long, seq long, ok boolean"),
        make_shuffled_df(scattered, offers, "key long, offer long"),
        keys=["key"],
        order=["seq"],
        offer_id="offer",
        eligible=F.col("ok"),
    )

    expected = []
    for key, seq, ok in claims:
        available = [offer for offer in offers if offer[0] == key]
        expected.append(
            (seq, available[0][1] if available and ok else None, bool(available))
        )
        if available and ok:
            offers.remove(available[0])
    assert sorted(to_tuples(matched_df, "seq", "offer", "available")) == expected


@pytest.mark.parametrize("offered", [120, 330])
def test_match_next_free_prioritizes_earlier_claims_across_partitions(
    scattered, offered
):
    claims = generate_skewed_rows(7, 400, [None, *range(25)], [True] * 5 + [False])
    offers = [
        offer
        for offer in generate_skewed_rows(8, offered, range(0, 24, 2))
        if offer[0] is not None
    ]

    matched_df = match_next_free(
        make_shuffled_df(
            scattered, claims, "key long, seq long, time long, eligible boolean"
        ),
        make_shuffled_df(scattered, offers, "key long, offer long, time long"),
        keys=["key"],
        order="seq",
        offer_id="offer",
    )

    available = sorted((time, offer, key) for key, offer, time in offers)
    expected = []
    for key, seq, requested_time, eligible in claims:
        candidates = [
            o
            for o in available
            if o[2] == key and requested_time is not None and o[0] >= requested_time
        ]
        expected.append(
            (
                seq,
                candidates[0][1] if candidates and eligible else None,
                bool(candidates),
            )
        )
        if candidates and eligible:
            available.remove(candidates[0])
    assert sorted(to_tuples(matched_df, "seq", "offer", "available")) == expected


def test_connected_components_on_shuffled_chain_star_and_random_edges(scattered):
    rng = random.Random(9)
    chain = rng.sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *((300, n) for n in range(200, 300)), (400, 400)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(50)]

    components_df = connected_components(
        make_shuffled_df(scattered, edges, "a long, b long")
    )

    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    assert to_multiset(components_df) == to_multiset(
        [(n, min(group)) for n, group in groups.items() if n != min(group)]
    )


def test_update_rows_can_set_null_and_does_not_insert(spark):
    target_df = make_shuffled_df(
        spark, [(1, "a"), (2, "b"), (None, "c")], "id long, x string"
    )
    changes_df = make_shuffled_df(
        spark, [(1, None), (3, "z"), (None, "z")], "id long, x string"
    )
    updated_df = update_rows(target_df, changes_df, "id", flag="hit")
    assert to_multiset(updated_df) == to_multiset(
        [(1, None, True), (2, "b", False), (None, "c", False)]
    )


def test_rejection_reason_is_first_failed_check(spark):
    conditions = [(1, True, True), (2, None, True), (3, None, False)]
    df = make_shuffled_df(spark, conditions, "n int, a boolean, b boolean")
    validated_df = validate_requests(df, first=F.col("a"), second=F.col("b"))
    assert dict(to_tuples(validated_df, "n", "reason")) == {
        1: "first",
        2: "second",
        3: None,
    }


def test_default_applies_to_missing_column_but_not_explicit_null(spark):
    df = spark.range(1).select(
        F.lit(str(NOON)).cast("timestamp_ntz").alias("called_at")
    )
    assert to_tuples(conform_to_table(SHOP_ORDERS, df)) == [
        (None, None, NOON, "Placed")
    ]
    null_status_df = df.withColumn("order_status", F.lit(None).cast("string"))
    assert to_tuples(conform_to_table(SHOP_ORDERS, null_status_df)) == [
        (None, None, NOON, None)
    ]


@pytest.mark.parametrize(
    "values, parts", [([], 0), ([5], 1), ([1, 1, 1, 2], 2), (range(90), 3)]
)
def test_balanced_ranges_are_contiguous_and_cover_all_rows(spark, values, parts):
    df = make_shuffled_df(spark, [(value,) for value in values], "x long")
    splits = [
        sorted(to_tuples(df.where(predicate)))
        for predicate in balanced_range_predicates(df, F.col("x"), 3)
    ]
    assert len(splits) == parts and all(splits)
    assert [x for split in splits for (x,) in split] == list(values)
