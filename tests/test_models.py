"""Tests for demand models: holdout accuracy on sample feeds and known results on synthetic series."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tests.builders import at
from tests.compare import (
    assert_same_rows,
    create_duckdb_with_feeds,
    collect_sorted_rows,
)
from wardcast.forecasting import (
    arima,
    backtest,
    features,
    jobs,
    seasonal_effects,
    selection,
    window_model,
)
from wardcast.forecasting.early_stopping import SHARED_MODEL, train_shared_model
from wardcast.queries import forecasts
from wardcast.queries.common_sql import select
from wardcast.queries.context import REPORTING_TIME, create_live_marts
from wardcast.queries.series_sql import FILL_ER_WAIT_GAPS
from wardcast.session import create_literal_df

POINT_COLUMNS = ["entity", "ts", "actual"]
FORECAST_COLUMNS = ["yhat", "yhat_lower", "yhat_upper"]


def table(data_dir, sql):
    result = create_duckdb_with_feeds(data_dir).sql(select(sql))
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def held_out(forecast_df, points):
    """Assert the forecast covers exactly the holdout set, then add each entity's training mean."""
    holdout = forecast_df.toDF(*POINT_COLUMNS, "yhat", "lower", "upper")
    assert_same_rows(
        collect_sorted_rows(holdout, *POINT_COLUMNS),
        points[points.held][POINT_COLUMNS].itertuples(index=False),
    )
    holdout = holdout.toPandas()
    train_means = points[~points.held].groupby("entity").actual.mean()
    return holdout.assign(usual=holdout.entity.map(train_means))


def assert_beats_mean_with_calibrated_intervals(holdout):
    assert (holdout.actual - holdout.yhat).abs().mean() < (
        holdout.actual - holdout.usual
    ).abs().mean()
    assert 0.8 <= holdout.actual.between(holdout.lower, holdout.upper).mean() <= 0.97
    assert (
        (holdout.lower >= 0) & holdout.yhat.between(holdout.lower, holdout.upper)
    ).all()


@pytest.fixture(scope="module")
def rates(sample_dir):
    return table(
        sample_dir,
        """FROM (
            SELECT *, ts > max(ts) OVER (PARTITION BY entity) - INTERVAL 14 DAY AS held
            FROM (SELECT hospital_id AS entity, date_trunc('hour', snapshot_ts) AS ts,
                avg(rate) AS actual FROM snapshots GROUP BY ALL))
        QUALIFY count_if(NOT held) OVER (PARTITION BY entity) >= 168""",
    )


def test_occupancy_forecast_is_accurate(spark, sample_dir, rates):
    holdout = held_out(forecasts.forecast_occupancy(spark, sample_dir), rates)
    assert_beats_mean_with_calibrated_intervals(holdout)


def test_seasonal_effects_reconstruct_forecast_and_are_accurate(
    spark, sample_dir, rates
):
    components_df = forecasts.occupancy_seasonal_effects(spark, sample_dir)
    forecast_df = components_df.where("is_holdout").select(
        "hospital_id", "ts", "actual", *FORECAST_COLUMNS
    )
    assert_beats_mean_with_calibrated_intervals(held_out(forecast_df, rates))
    points = components_df.toPandas()
    effects = points[["daily", "weekly", "yearly", "holiday", "winter", "temperature"]]
    assert len(points) == len(rates)
    assert np.allclose(points.yhat, points.level * (1 + effects.sum(axis=1)))
    assert (effects.groupby(points.ts).nunique() == 1).all(axis=None)


def test_each_holiday_has_separate_coefficient(spark, warehouse, make_feeds):
    timestamps = pd.date_range(at(0), periods=24 * 70, freq="h")
    days = timestamps.strftime("%m-%d")
    holiday_effects = 0.3 * (days == "02-16") - 0.2 * (days == "01-19")
    factor = 1 + 0.1 * np.sin(timestamps.hour * math.pi / 12) + holiday_effects
    marts = build_hourly_marts(spark, small=40 * factor, large=80 * factor)
    with warehouse.change() as txn:
        seasonal_effects.train(txn, marts, make_feeds().read("weather"))
    effects_df = warehouse.read(seasonal_effects.EFFECTS).where(
        "abs(coefficient) > 0.001"
    )
    expected = {
        "sin_1": 0.1,
        "martin_luther_king_day": -0.2,
        "washingtons_birthday": 0.3,
    }
    assert dict(
        collect_sorted_rows(effects_df, "term", "coefficient")
    ) == pytest.approx(expected, abs=0.001)
    levels = dict(
        collect_sorted_rows(
            warehouse.read(seasonal_effects.LEVELS), "hospital_id", "level"
        )
    )
    assert levels == pytest.approx({"small": 40, "large": 80}, rel=0.001)


@pytest.fixture(scope="module")
def waits(sample_dir):
    return table(
        sample_dir,
        f"""SELECT hospital_id AS entity, ts, avg_wait_minutes AS actual, is_filled,
            row_number() OVER (PARTITION BY entity ORDER BY ts DESC) <= 168 AS held
        FROM ({FILL_ER_WAIT_GAPS}) QUALIFY count(*) OVER (PARTITION BY entity) >= 336""",
    )


def test_wait_forecast_is_accurate(spark, sample_dir, waits):
    holdout = held_out(forecasts.forecast_er_wait(spark, sample_dir), waits)
    assert_beats_mean_with_calibrated_intervals(holdout)


def test_forecasts_with_selected_arima_orders_are_accurate(spark, sample_dir, waits):
    forecast_df = forecasts.forecast_er_wait_chosen_orders(spark, sample_dir)
    holdout = held_out(
        forecast_df.select("hospital_id", "ts", "actual", *FORECAST_COLUMNS), waits
    )
    assert holdout.actual.between(holdout.lower, holdout.upper).mean() >= 0.75

    lagged = waits.sort_values("ts").groupby("entity")[["actual", "is_filled"]].shift()
    points = waits.assign(
        previous=lagged.actual, is_bridged=waits.is_filled | lagged.is_filled.eq(True)
    )
    one_step = forecast_df.selectExpr(
        "hospital_id AS entity", "ts", "yhat_next"
    ).toPandas()
    holdout = (
        holdout.merge(one_step).merge(points.drop(columns="actual")).sort_values("ts")
    )
    assert holdout.yhat_next.isna().equals(holdout.is_bridged)

    def compute_mae(predicted, rows=holdout):
        return (rows.actual - predicted).abs().mean()

    assert compute_mae(holdout.yhat) < compute_mae(
        holdout.groupby("entity").previous.transform("first")
    )
    observed = holdout[~holdout.is_bridged]
    assert compute_mae(observed.yhat_next, observed) < min(
        compute_mae(observed.previous, observed), compute_mae(observed.usual, observed)
    )


@pytest.mark.parametrize("differences", [0, 1])
def test_arima_recovers_coefficients_and_forecasts_known_process(differences):
    innovations = np.random.default_rng(11).normal(size=6000)
    series = [0.0]
    for prev_innovation, innovation in zip(innovations, innovations[1:]):
        series.append(0.5 * series[-1] + innovation + 0.3 * prev_innovation)
    y = np.cumsum(series) if differences else 50 + np.array(series)
    model = arima.fit(
        y, np.ones(len(y), bool), arima.Orders(0, differences, 1, 1, 0, 0)
    )
    assert model.ar == pytest.approx(
        [1, -1.5, 0.5] if differences else [1, -0.5], abs=0.06
    )
    assert model.ma == pytest.approx([1, 0.3], abs=0.06)
    yhat, std_errors = model.forecast(y[:-1], 100)
    assert yhat[0] == pytest.approx(y[-1] - model.shocks(y)[-1])
    assert std_errors[0] == pytest.approx(1, abs=0.05)
    assert (
        std_errors[-1] > 20 if differences else yhat[-1] == pytest.approx(50, abs=0.2)
    )


@pytest.fixture(scope="module")
def demand(sample_dir):
    return table(
        sample_dir,
        """SELECT zone AS entity, hour_bucket AS ts, dispatch_count AS actual,
            row_number() OVER (PARTITION BY zone ORDER BY ts) - 168 AS example,
            count(*) OVER (PARTITION BY zone) - 168 AS examples,
            example > examples * 85 // 100 AS held
        FROM zone_hours QUALIFY example > 0 AND examples >= 20""",
    )


def test_ambulance_forecast_is_accurate(spark, sample_dir, demand):
    holdout = held_out(forecasts.forecast_ambulance(spark, sample_dir), demand)
    errors = holdout.actual - holdout.yhat
    assert (errors**2).sum() < 0.95 * ((holdout.actual - holdout.usual) ** 2).sum()
    margins = 1.645 * errors.groupby(holdout.entity).transform("std", ddof=0)
    assert np.allclose(holdout.upper - holdout.yhat, margins)
    assert np.allclose(holdout.yhat - holdout.lower, margins)


def test_window_tree_model_is_accurate_and_can_be_reloaded(
    spark, sample_dir, demand, warehouse
):
    with warehouse.change() as txn:
        windows_df = features.store_sequence_windows(
            txn, create_live_marts(spark, sample_dir).zone_hours()
        )
        scored_df = window_model.train(txn)
    holdout = held_out(scored_df, demand)
    errors = holdout.actual - holdout.yhat
    assert (errors**2).sum() < 0.95 * ((holdout.actual - holdout.usual) ** 2).sum()
    assert np.allclose(
        holdout.upper - holdout.yhat,
        1.645 * errors.groupby(holdout.entity).transform("std", ddof=0),
    )
    rescored_df = window_model.predict(
        warehouse, windows_df.join(scored_df, ["zone", "target_ts"], "semi")
    )
    assert_same_rows(
        rescored_df.collect(), scored_df.select(rescored_df.columns).collect()
    )


def test_early_stopping_saves_model_from_best_epoch(
    spark, sample_dir, demand, warehouse
):
    marts = create_live_marts(spark, sample_dir)
    with warehouse.change() as txn:
        epochs = train_shared_model(txn, marts).toPandas()
    (best,) = epochs[epochs.is_best].itertuples()
    assert list(epochs.epoch) == list(range(1, min(best.epoch + 5, 40) + 1))
    assert best.validation_mse <= epochs.validation_mse.min() + 1e-5
    assert (best.train_examples, best.validation_examples) == (
        sum(~demand.held),
        sum(demand.held),
    )

    validation_df = jobs.AMBULANCE.examples(marts).where("is_holdout")
    holdout = held_out(
        jobs.AMBULANCE.score(warehouse.read(SHARED_MODEL), validation_df), demand
    )
    assert ((holdout.actual - holdout.yhat) ** 2).mean() == pytest.approx(
        best.validation_mse
    )
    assert best.validation_mse < ((holdout.actual - holdout.usual) ** 2).mean()


def test_outlook_tracks_level_and_daily_seasonality_per_ward(spark, sample_dir):
    history = table(
        sample_dir,
        f"""SELECT hospital_id, department_id, snapshot_ts AS ts, rate FROM snapshots
        WHERE ts < '{REPORTING_TIME}'
        QUALIFY count(*) OVER (PARTITION BY hospital_id, department_id) >= 336""",
    )
    ward_columns = ["hospital_id", "department_id"]
    outlook = (
        forecasts.occupancy_30_day_outlook(spark, sample_dir)
        .toPandas()
        .groupby(ward_columns)
    )
    assert outlook.size().to_dict() == dict.fromkeys(
        history.groupby(ward_columns).groups, 720
    )
    ward_checks = []
    for ward_key, ward_history in history.sort_values("ts").groupby(ward_columns):
        ward_forecast = outlook.get_group(ward_key)
        daily_profile = ward_forecast.groupby(
            ward_forecast.forecast_ts.dt.hour
        ).yhat.mean()
        is_correlated = (
            daily_profile.corr(
                ward_history.groupby(ward_history.ts.dt.hour).rate.mean()
            )
            > 0
        )
        ward_checks.append(
            is_correlated
            and abs(ward_forecast.yhat.mean() - ward_history.rate[-336:].mean()) < 0.1
        )
    assert np.mean(ward_checks) >= 0.9


def build_hourly_marts(spark, **series):
    """Build stub marts exposing each named series as ER waits, occupancy and zone dispatch counts."""
    rows = [
        (name, at(n), float(y)) for name in series for n, y in enumerate(series[name])
    ]
    rows = [row for row in rows if not math.isnan(row[2])]
    points_df = create_literal_df(
        spark, rows, "name string, ts timestamp_ntz, y double"
    ).selectExpr(
        *[f"name AS {column}" for column in ("hospital_id", "zone")],
        *[f"ts AS {column}" for column in ("hour_bucket", "snapshot_ts")],
        *[
            f"y AS {column}"
            for column in ("avg_wait_minutes", "occupancy_rate", "dispatch_count")
        ],
        "double(NULL) AS avg_temp_c",
        "0D AS total_precip_mm",
    )
    return SimpleNamespace(
        **dict.fromkeys(("er_waits", "occupancy", "zone_hours"), lambda: points_df)
    )


@pytest.mark.parametrize(
    ("forecaster", "unseen"),
    [(jobs.OCCUPANCY, 336), (jobs.WAITS, 168), (jobs.AMBULANCE, 1)],
)
def test_forecasts_have_no_target_leakage(spark, make_feeds, forecaster, unseen):
    baseline = (
        30
        + 10 * np.sin(np.arange(800) * math.pi / 12)
        + np.random.default_rng(1).random(800)
    )
    perturbed = np.append(baseline[:-unseen], np.full(unseen, 1000.0))
    marts = build_hourly_marts(
        spark, usual=baseline, shocked=perturbed, idle=[0] * 800, short=baseline[:100]
    )
    examples_df = forecaster.examples(marts, make_feeds().read("weather"))
    models_df = forecaster.fit(examples_df.where("NOT is_holdout"))
    scored = forecaster.score(models_df, examples_df.where("is_holdout")).toPandas()
    yhat = scored.pivot(index="ts", columns="entity", values="yhat")
    assert list(yhat) == ["idle", "shocked", "usual"]
    assert np.allclose(yhat.shocked, yhat.usual)
    assert np.allclose(yhat.usual, baseline[-len(yhat) :], atol=1.5)
    assert np.allclose(yhat.idle, 0)


def test_stored_windows_are_complete_across_block_boundaries(spark, warehouse):
    counts = np.random.default_rng(2).poisson(5, 1200)
    with warehouse.change() as txn:
        features.store_sequence_windows(
            txn, build_hourly_marts(spark, zone=counts).zone_hours()
        )
    windows = warehouse.read(features.SEQUENCE_WINDOWS).orderBy("target_ts").toPandas()
    scaled = (counts - counts.mean()) / counts.std(ddof=1)
    assert np.allclose(
        np.stack(windows.y), [scaled[n - 168 : n] for n in range(168, 1200)]
    )
    assert np.allclose(windows.target, scaled[168:])
    feature_sums = sum(np.stack(windows[name]) for name in features.STEP_FEATURES)
    assert np.allclose(windows.weighted_sum, feature_sums @ np.arange(1, 169))


def test_forecast_stays_bounded_for_exponential_series(spark):
    examples_df = jobs.WAITS.examples(
        build_hourly_marts(spark, climbing=1.018 ** np.arange(400))
    )
    week_forecast = jobs.WAITS.predict(
        jobs.WAITS.fit(examples_df), at(400), 168
    ).toPandas()
    assert len(week_forecast) == 168
    assert week_forecast.yhat.max() < 1440


def reference_order_search(values):
    target_idx = np.arange(48, len(values) - 168)

    def compute_aic(p, s):
        lags = [*range(1, p + 1), *range(24, 24 * s + 1, 24)]
        design_matrix = np.column_stack(
            [np.ones(len(target_idx)), *[values[target_idx - lag] for lag in lags]]
        )
        residuals = (
            values[target_idx]
            - design_matrix @ np.linalg.lstsq(design_matrix, values[target_idx])[0]
        )
        return len(target_idx) * math.log(max(np.mean(residuals**2), 1e-12)) + 2 * (
            p + s + 1
        )

    grid = [(compute_aic(p, s), p, s) for p in range(4) for s in range(3)]
    search_path = [(compute_aic(2, 1), 2, 1)]
    while True:
        score, p, s = search_path[-1]
        best_neighbour = min(
            candidate
            for candidate in grid
            if abs(candidate[1] - p) + abs(candidate[2] - s) == 1
        )
        if best_neighbour[0] >= score:
            return len(target_idx), p, s, score, len(search_path) - 1
        search_path.append(best_neighbour)


def test_order_search_matches_reference_implementation(spark, odd_dir):
    points = table(odd_dir, FILL_ER_WAIT_GAPS).sort_values("ts")
    expected = [
        (hospital_id, *reference_order_search(series.to_numpy()))
        for hospital_id, series in points.groupby("hospital_id").avg_wait_minutes
        if len(series) >= 336
    ]
    assert len(expected) > 3
    assert_same_rows(forecasts.er_wait_order_search(spark, odd_dir).collect(), expected)


def test_differencing_and_order_selection_recover_known_processes(spark, warehouse):
    noise = np.random.default_rng(5).normal(size=2400)
    marts = build_hourly_marts(
        spark,
        constant=np.full(400, 30.1),
        walk=noise.cumsum(),
        seasonal_walk=noise.reshape(-1, 24).cumsum(axis=0).ravel(),
        moving_average=noise[1:] + 0.7 * noise[:-1],
    )
    with warehouse.change() as txn:
        orders_df = selection.select_arima_orders(txn, marts.er_waits())
    assert collect_sorted_rows(
        orders_df, "hospital_id", "differences", "seasonal_differences"
    ) == [
        ("constant", 0, 0),
        ("moving_average", 0, 0),
        ("seasonal_walk", 0, 1),
        ("walk", 1, 0),
    ]
    ma_model = orders_df.where("hospital_id = 'moving_average'").first()
    first_ma_idx = 1 + ma_model.ar_order + ma_model.seasonal_ar_order
    assert ma_model.ma_order >= 1
    assert ma_model.coefficients[first_ma_idx] == pytest.approx(0.7, abs=0.1)


def test_kpss_matches_reference_formula(spark):
    values = np.random.default_rng(6).normal(size=300).cumsum()
    waits_df = (
        build_hourly_marts(spark, walk=values)
        .er_waits()
        .withColumnRenamed("hour_bucket", "ts")
    )
    deviations = values - values.mean()
    count = len(values)
    variance = deviations @ deviations + 2 * sum(
        (1 - lag / 24) * deviations[lag:] @ deviations[:-lag] for lag in range(1, 24)
    )
    expected = np.sum(deviations.cumsum() ** 2) / (count * variance)
    actual = selection.with_kpss(waits_df, "avg_wait_minutes", "kpss").first().kpss
    assert actual == pytest.approx(expected)


@pytest.fixture
def replayed(spark, warehouse, make_feeds):
    def run_backtest(forecaster, **series):
        marts = build_hourly_marts(spark, **series)
        weather_df = make_feeds().read("weather")
        with warehouse.change() as txn:
            return backtest.replay_policies(txn, forecaster, marts, weather_df)

    return run_backtest


def test_backtest_retrains_all_entities_when_pooled_error_drifts(replayed):
    noise = np.random.default_rng(7).normal(size=24 * 150)
    stable = 0.5 + 0.01 * noise
    drifted = np.append(0.4 + 0.06 * noise[: 24 * 16], 0.6 + 0.01 * noise[24 * 16 :])

    def evaluate_policies(**series):
        daily_df = replayed(jobs.OCCUPANCY, **series)
        training_counts_df = (
            daily_df.where("trained AND policy = 'retrain_on_drift'")
            .groupBy("entity")
            .count()
        )
        summary_df = backtest.compare_policies(daily_df, [jobs.OCCUPANCY])
        return dict(training_counts_df.collect()), summary_df.toPandas().set_index(
            "policy"
        )

    training_counts, summary = evaluate_policies(
        moved=drifted, a=stable, b=stable, c=stable
    )
    assert set(training_counts.values()) == {1}
    assert summary.training_count.always_retrain == 4 * (150 - 14)
    assert set(summary.pair_count) == {4 * 24 * (150 - 14)}

    training_counts, summary = evaluate_policies(a=drifted, b=drifted, steady=stable)
    assert training_counts["steady"] == training_counts["a"] > 1
    mape = summary.mape
    assert mape.always_retrain < mape.retrain_on_drift < 0.15 < mape.never_retrain


@pytest.mark.parametrize(
    "forecaster", jobs.FORECASTERS, ids=lambda forecaster: forecaster.name
)
def test_backtest_has_no_lookahead_bias(replayed, forecaster):
    baseline = 5 + 20 * np.random.default_rng(8).random(24 * 40)
    baseline[24 * 30 - 3 : 24 * 30] = np.nan
    perturbed = np.append(baseline[: 24 * 30], 40 * baseline[24 * 30 :])
    before_cutoff = f"date_from_unix_date(day) < '{at(24 * 30).date()}'"
    baseline_df, perturbed_df = (
        replayed(forecaster, series=values).where(before_cutoff)
        for values in (baseline, perturbed)
    )
    assert baseline_df.where("pair_count > 0").select("day").distinct().count() > 7
    assert_same_rows(baseline_df.collect(), perturbed_df.collect())


def test_gap_filling_does_not_understate_backtest_error(replayed):
    noise = 20 + 60 * np.random.default_rng(9).random(1200)
    gapped = np.pad(noise[:, None], [(0, 0), (0, 3)], constant_values=np.nan).ravel()
    results_by_entity = (
        replayed(jobs.WAITS, dense=noise, gapped=gapped).toPandas().groupby("entity")
    )
    mean_errors = results_by_entity.error_sum.sum() / results_by_entity.pair_count.sum()
    assert mean_errors.gapped > 0.95 * mean_errors.dense


def test_stale_wait_model_forecasts_from_last_training_observation(spark):
    random_walk = 100 + np.random.default_rng(10).normal(size=600).cumsum()
    model_df = jobs.WAITS.fit(
        jobs.WAITS.examples(build_hourly_marts(spark, walk=random_walk))
    )
    last_day_df = jobs.WAITS.predict(model_df, at(600), 720).where(
        f"ts >= '{at(1296)}'"
    )
    assert_same_rows(
        jobs.WAITS.predict(model_df, at(1296), 24).collect(), last_day_df.collect()
    )


def test_backtest_covers_every_model_and_policy(spark, odd_dir):
    summary = forecasts.drift_policy_backtest(spark, odd_dir).toPandas()
    assert len(summary) == 9
    assert (summary.groupby("model_name").pair_count.nunique() == 1).all()
    assert summary.training_count.between(
        summary.promotion_count, summary.check_count
    ).all()
