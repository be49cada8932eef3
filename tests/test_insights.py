"""Compare approximate aggregates with exact results and backtest predictions on held-out data."""

import copy
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest

from daybook.plans.insights import recommendations, sketches
from daybook.plans.insights.forecast import forecast_category_demand
from daybook.plans.insights.predictions import predict_cancellations, predict_ratings
from daybook.plans.insights.recommendations import recommend_products
from daybook.plans.marketplace.sql import VALID_REVIEWS
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Tables
from tests.support import make_request, run_sql, to_tuples, write_tables

SALES_JOIN = (
    "order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)"
)
APRIL = datetime(2025, 4, 1)
JUNE = datetime(2025, 6, 1)


@pytest.fixture(params=["large_sample", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def query_rows(folder, statement):
    return to_tuples(run_sql(folder, statement))


def by_key(rows):
    """Return a dict of each row's last column, keyed by a tuple of its other columns."""
    return {row[:-1]: row[-1] for row in rows}


def test_approx_distinct_buyers_are_close_to_exact_counts(spark, source):
    exact = query_rows(
        source,
        f"""
        SELECT vendor_id, coalesce(month, 'all'), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM {SALES_JOIN})
        WHERE customer_id IS NOT NULL AND month IS NOT NULL AND vendor_id IS NOT NULL
        GROUP BY vendor_id, ROLLUP (month)
        """,
    )
    estimated = by_key(to_tuples(sketches.approx_vendor_buyers(spark, source)))
    assert estimated == pytest.approx(by_key(exact), rel=0.05, abs=2)


def test_cost_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    matched_treatments = (
        "treatments SEMI JOIN treatment_types USING (treatment_type_id)"
    )
    sorted_costs = "list(treatment_cost ORDER BY treatment_cost)"
    costs_by_type = dict(
        query_rows(
            source,
            f"SELECT treatment_type_id, {sorted_costs} FROM {matched_treatments} GROUP BY 1",
        )
    )

    estimated = to_tuples(sketches.approx_treatment_cost_quantiles(spark, source))

    assert {row[0]: row[2] for row in estimated} == {
        key: len(c) for key, c in costs_by_type.items()
    }
    for type_id, _, count, *estimates in estimated:
        costs = costs_by_type[type_id]
        for quantile, cost in zip((0.5, 0.9, 0.99), estimates):
            indices = range(bisect_left(costs, cost), bisect_right(costs, cost))
            assert any(
                abs(index + 1 - quantile * count) <= 0.005 * count + 1
                for index in indices
            )


def assert_hot_products(spark, folder):
    order_requests = "requests WHERE kind = 'place_order' AND product_id IS NOT NULL"
    exact = dict(
        query_rows(
            folder, f"SELECT product_id, count(*) FROM {order_requests} GROUP BY 1"
        )
    )
    total_count = sum(exact.values())

    estimated = dict(to_tuples(sketches.approx_hot_products(spark, folder)))

    assert {key for key, count in exact.items() if count > total_count / 500} <= set(
        estimated
    )
    for product_id, estimated_count in estimated.items():
        assert exact[product_id] >= total_count / 1000
        assert abs(estimated_count - exact[product_id]) <= math.ceil(total_count / 1000)


def test_detects_hot_products(spark, source):
    assert_hot_products(spark, source)


def test_detects_hot_products_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    product_ids = [
        1 if n % 3 == 0 else 2 if n % 331 == 0 else -n for n in range(90_000)
    ]
    requests = [
        make_request(seq, "place_order", product_id=key)
        for seq, key in enumerate(product_ids)
    ]
    assert_hot_products(spark, write_tables(tmp_path, requests=requests))


def test_cancellation_probabilities_meet_auc_and_calibration_thresholds(
    spark, large_sample
):
    holdout = "appointments WHERE appointment_date >= '2025-04-01'"
    is_cancelled = "lower(appointment_status) = 'cancelled'"
    labels = dict(
        query_rows(
            large_sample, f"SELECT appointment_id, {is_cancelled} FROM {holdout}"
        )
    )

    probabilities = dict(to_tuples(predict_cancellations(spark, large_sample)))

    assert probabilities.keys() == labels.keys()
    positives, negatives = (
        sorted(probabilities[k] for k in probabilities if labels[k] is label)
        for label in (True, False)
    )
    area_under_curve = fmean(
        bisect_left(negatives, probability) for probability in positives
    ) / len(negatives)
    assert area_under_curve >= 0.65
    assert fmean(positives + negatives) == pytest.approx(
        len(positives) / len(positives + negatives), abs=0.02
    )


def test_predicted_ratings_beat_global_mean_baseline(spark, large_sample):
    reviews = query_rows(
        large_sample, f"SELECT seq, called_at, rating FROM ({VALID_REVIEWS})"
    )
    train_mean = fmean(
        rating for _, called_at, rating in reviews if rating and called_at < APRIL
    )
    holdout = {seq: rating for seq, called_at, rating in reviews if called_at >= APRIL}

    predicted = dict(
        to_tuples(predict_ratings(spark, large_sample), "seq", "predicted_rating")
    )

    def rmse(predictions):
        return math.sqrt(
            fmean(
                (predictions[seq] - holdout[seq]) ** 2
                for seq in holdout
                if holdout[seq]
            )
        )

    assert predicted.keys() == holdout.keys()
    assert rmse(predicted) <= 0.9 * rmse(dict.fromkeys(holdout, train_mean))


def test_forecast_beats_four_week_mean_baseline(spark, large_sample):
    daily_sql = f"SELECT category, order_date::DATE, sum(quantity)::INT FROM {SALES_JOIN} WHERE quantity > 0"
    demand = Counter(by_key(query_rows(large_sample, f"{daily_sql} GROUP BY ALL")))
    lookback_days = [date(2025, 6, 1) - timedelta(days) for days in range(1, 29)]

    forecast = by_key(to_tuples(forecast_category_demand(spark, large_sample)))

    baseline = {
        key: fmean(demand[key[0], day] for day in lookback_days) for key in forecast
    }
    errors = [
        sum(abs(predicted[key] - demand[key]) for key in predicted)
        for predicted in (forecast, baseline)
    ]
    assert errors[0] <= 0.85 * errors[1]


def test_forecast_extrapolates_trend_with_weekly_seasonality(spark, tmp_path):
    def daily_units(day):
        return (500 + day) * (3 if day % 7 == 0 else 1)

    days = [*range(-364, 0), -40_000]
    source = write_tables(
        tmp_path,
        products=[{"product_id": 1, "category": "Toys"}],
        shop_orders=[(day, 1, JUNE + timedelta(day)) for day in days],
        order_items=[(day, day, 1, max(daily_units(day), 1)) for day in days],
    )
    forecast = sorted(to_tuples(forecast_category_demand(spark, source)))
    assert [row[2] for row in forecast] == pytest.approx(
        list(map(daily_units, range(28))), rel=0.02
    )


def test_forecast_is_stable_with_one_extra_day_of_history(spark, tmp_path):
    last_day_forecasts = []
    for history_length in (55, 56):
        days = range(-history_length, 0)
        source = write_tables(
            tmp_path / str(history_length),
            products=[{"product_id": 1, "category": "Toys"}],
            shop_orders=[(day, 1, JUNE + timedelta(day)) for day in days],
            order_items=[(day, day, 1, 60 + day) for day in days],
        )
        last_day_forecasts.append(
            max(to_tuples(forecast_category_demand(spark, source)))[2]
        )
    assert last_day_forecasts[0] == pytest.approx(last_day_forecasts[1], rel=0.02)
    assert last_day_forecasts[0] == pytest.approx(87, rel=0.1)


@pytest.mark.parametrize(
    "job, table, dated_by, cutoff, change, bounds",
    [
        (
            predict_cancellations,
            "appointments",
            "appointment_date",
            APRIL,
            {"appointment_status": "Cancelled"},
            (0, 1),
        ),
        (predict_ratings, "requests", "called_at", APRIL, {"rating": 1}, (1, 5)),
        (
            forecast_category_demand,
            "shop_orders",
            "order_date",
            JUNE,
            {"order_date": None},
            (0, 1e18),
        ),
    ],
    ids=["cancellations", "ratings", "demand"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, odd, odd_rows, tmp_path, job, table, dated_by, cutoff, change, bounds
):
    altered_rows = copy.deepcopy(odd_rows)
    for row in altered_rows[table]:
        if row[dated_by] and row[dated_by] >= cutoff:
            row.update(change)

    baseline = by_key(to_tuples(job(spark, odd)))
    actual = by_key(to_tuples(job(spark, write_tables(tmp_path, **altered_rows))))

    assert baseline and all(
        bounds[0] <= value <= bounds[1] for value in baseline.values()
    )
    assert {key: actual[key] for key in baseline} == pytest.approx(baseline)


def test_recommendations_match_brute_force_top_k(scattered, odd, odd_rows, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_ROW", 2)
    affinities = query_rows(
        odd,
        f"""
        SELECT customer_id, product_id, coalesce(round(avg(rating) / 3, 3), 1)
        FROM (SELECT DISTINCT customer_id, product_id FROM {SALES_JOIN} WHERE customer_id IS NOT NULL)
        LEFT JOIN ({VALID_REVIEWS}) USING (customer_id, product_id)
        GROUP BY ALL
        """,
    )
    products = odd_rows["products"]
    categories = {
        p["product_id"]: (p["category"] or "").strip(" ").lower() for p in products
    }
    popularity = dict.fromkeys(categories, recommendations.NEW_PRODUCT_AFFINITY)
    preferences = defaultdict(Counter)
    for customer_id, product_id, affinity in affinities:
        popularity[product_id] += affinity
        preferences[customer_id][categories[product_id]] += affinity

    def score(customer_id, product_id):
        smoothing = recommendations.PREFERENCE_SMOOTHING
        category = categories[product_id]
        category_popularity = sum(
            popularity[other] for other in popularity if categories[other] == category
        )
        smoothed_preference = preferences[customer_id][
            category
        ] + smoothing * category_popularity / sum(popularity.values())
        return (
            smoothed_preference
            / (preferences[customer_id].total() + smoothing)
            * popularity[product_id]
            / category_popularity
        )

    expected = {}
    for customer_id in {order["customer_id"] for order in odd_rows["shop_orders"]} - {
        None
    }:
        in_stock = [p["product_id"] for p in products if (p["stock_qty"] or 0) > 0]
        candidates = [
            key for key in in_stock if (customer_id, key) not in by_key(affinities)
        ]
        candidates.sort(key=lambda key: (-round(score(customer_id, key), 12), key))
        for rank, key in enumerate(candidates[:2], 1):
            expected[customer_id, rank, key] = score(customer_id, key)
    assert by_key(to_tuples(recommend_products(scattered, odd, k=2))) == pytest.approx(
        expected
    )


def test_recommendations_beat_best_seller_baseline(spark, large_sample, output):
    tables = Tables(spark, large_sample)
    train_tables = {
        "shop_orders": tables["shop_orders"].where("order_date < '2025-04-01'"),
        "requests": tables["requests"].where("called_at < '2025-04-01'"),
    }
    publish(spark, output, Changes(whole=train_tables))
    purchases_sql = (
        f"SELECT DISTINCT customer_id, product_id FROM {SALES_JOIN} WHERE stock_qty > 0"
    )
    train_purchases = set(
        query_rows(large_sample, f"{purchases_sql} AND order_date < '2025-04-01'")
    )
    holdout_purchases = set(
        query_rows(large_sample, f"{purchases_sql} AND order_date >= '2025-04-01'")
    )

    recommendations_df = recommend_products(spark, [large_sample, output])

    recommended = to_tuples(recommendations_df, "customer_id", "product_id")
    best_sellers = [
        key for key, _ in Counter(key for _, key in train_purchases).most_common(100)
    ]
    baseline = {
        pair
        for customer_id in dict(recommended)
        for pair in [
            (customer_id, key)
            for key in best_sellers
            if (customer_id, key) not in train_purchases
        ][:5]
    }
    assert len(holdout_purchases.intersection(recommended)) > 1.05 * len(
        holdout_purchases & baseline
    )


@pytest.mark.parametrize(
    "job",
    [
        sketches.approx_vendor_buyers,
        sketches.approx_treatment_cost_quantiles,
        sketches.approx_hot_products,
        predict_cancellations,
        predict_ratings,
        forecast_category_demand,
        recommend_products,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert to_tuples(job(spark, empty)) == []


@pytest.mark.parametrize("past", [[], ["Cancelled"], ["Cancelled", "Completed", None]])
def test_short_history_returns_valid_cancellation_probability(spark, tmp_path, past):
    history = [(n, 1, 1, datetime(2025, 1, 6), status) for n, status in enumerate(past)]
    source = write_tables(tmp_path, appointments=[*history, (9, 2, 2, APRIL)])
    [(appointment_id, probability)] = to_tuples(predict_cancellations(spark, source))
    assert appointment_id == 9 and 0 <= probability <= 1
