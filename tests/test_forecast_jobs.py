import json

import pandas as pd
import pytest

from tests.builders import at
from tests.compare import create_duckdb_with_feeds, collect_sorted_rows
from wardcast.forecasting import jobs, registry
from wardcast.plans.marts import LiveMarts
from wardcast.plans.staging import FeedStaging
from wardcast.queries import forecasts
from wardcast.queries.forecasts_sql import CHAMPION_CHALLENGER, FORECAST_DRIFT_CHECK
from wardcast.queries.series_sql import (
    EMERGENCY_TRAINING_SERIES,
    OCCUPANCY_TRAINING_SERIES,
)


def test_registry_keeps_one_active_version_across_runs(make_feeds, warehouse):
    scores = [0.3, 0.2, 0.2, None, 0.9]
    feeds = make_feeds(
        model_versions=[{"metrics": json.dumps({"mape": s})} for s in scores]
    )

    def register_and_get_active_ids(max_model_id, **options):
        with warehouse.change() as txn:
            candidates_df = feeds.read("model_versions").where(
                f"model_id <= {max_model_id}"
            )
            registry.register(txn, candidates_df, **options)
        return collect_sorted_rows(
            registry.get_model_versions(warehouse).where("is_active"), "model_id"
        )

    assert register_and_get_active_ids(2) == register_and_get_active_ids(4) == [(2,)]
    assert register_and_get_active_ids(5, promote_always=True) == [(5,)]
    assert warehouse.read(registry.REGISTRY).count() == 5


def test_drift_triggers_retraining_and_reruns_are_idempotent(make_feeds, warehouse):
    visits = [
        {
            "arrival_ts": at(hour),
            "landed_at": at(hour),
            "wait_minutes": 30.0 + 60 * (hour >= 400),
        }
        for hour in range(410)
    ]
    feeds = make_feeds(er_visits=visits)

    def build_job_args(hour):
        marts = LiveMarts(
            FeedStaging(feeds.landed_by(at(hour - 1), "er_visits"), at(hour))
        )
        return marts, feeds.read("weather"), warehouse, at(hour)

    assert jobs.retrain(*build_job_args(400), forecasters=[jobs.WAITS]).count() == 1
    assert jobs.retrain(*build_job_args(400), forecasters=[jobs.WAITS]).count() == 0
    for _ in range(2):
        assert (
            jobs.run_forecast_cycle(*build_job_args(400), horizon_hours=6).drifting
            == []
        )
    predictions = collect_sorted_rows(
        warehouse.read(jobs.PREDICTIONS), "forecast_ts", "yhat"
    )
    assert predictions == [(at(hour), pytest.approx(30)) for hour in range(400, 406)]

    assert jobs.run_forecast_cycle(*build_job_args(410)).drifting == ["er_wait"]
    versions = collect_sorted_rows(
        registry.get_model_versions(warehouse), "trained_at", "is_active"
    )
    assert versions == [(at(400), True), (at(410), False)]


def test_retraining_compares_challenger_with_best_previous_version(spark, odd_dir):
    best_mape_sql = f"SELECT model_name, entity, min(mape) FROM ({CHAMPION_CHALLENGER}) GROUP BY ALL"
    champion_mapes = {
        row[:2]: row[2]
        for row in create_duckdb_with_feeds(odd_dir).sql(best_mape_sql).fetchall()
    }
    trained_models = forecasts.retrain_all_models(spark, odd_dir).collect()
    assert {row.model_name for row in trained_models} == {
        forecaster.name for forecaster in jobs.FORECASTERS
    }
    for row in trained_models:
        assert row.model_version == "202602010000"
        assert row.champion_mape == champion_mapes.get((row.model_name, row.entity))
        beats_champion = (
            row.champion_mape is None or (row.mape or 0) < row.champion_mape
        )
        assert row.promoted == (row.mape is not None and beats_champion)


def test_network_models_are_evaluated_on_network_series(spark, sample_dir):
    hourly_sql = (
        f"SELECT ts, avg_wait_minutes FROM ({EMERGENCY_TRAINING_SERIES}) ORDER BY ts"
    )
    observed = pd.Series(
        dict(create_duckdb_with_feeds(sample_dir).sql(hourly_sql).fetchall())
    ).dropna()
    waits = observed.asfreq("1h").interpolate(limit=3).dropna()
    trained_models = (
        forecasts.retrain_network_models(spark, sample_dir)
        .toPandas()
        .set_index("model_name")
    )
    assert list(trained_models.entity) == ["ALL"] * 3
    assert trained_models.mean_actual.er_wait == pytest.approx(waits.iloc[-168:].mean())
    assert trained_models.mape.bed_occupancy < 0.15
    assert trained_models.pi_coverage.between(0.75, 1).all()


def test_network_forecast_tracks_recent_mean_and_daily_seasonality(spark, sample_dir):
    def load_series(sql, column):
        hourly = create_duckdb_with_feeds(sample_dir).sql(
            f"SELECT ts, {column} FROM ({sql}) ORDER BY ts"
        )
        return pd.Series(dict(hourly.fetchall())).dropna()

    waits = (
        load_series(EMERGENCY_TRAINING_SERIES, "avg_wait_minutes")
        .asfreq("1h")
        .interpolate(limit=3)
    )
    series = {
        "ALL": load_series(OCCUPANCY_TRAINING_SERIES, "occupancy_rate"),
        "ED": waits.dropna(),
    }
    forecasts_by_entity = (
        forecasts.publish_network_forecast(spark, sample_dir)
        .toPandas()
        .groupby("entity")
    )
    assert forecasts_by_entity.size().to_dict() == {"ALL": 24, "ED": 24}
    for entity, forecast in forecasts_by_entity:
        history = series[entity].iloc[-336:]
        yhat = forecast.set_index(forecast.forecast_ts.dt.hour).yhat
        assert forecast.recent_mean.to_numpy() == pytest.approx(history.mean())
        assert yhat.mean() == pytest.approx(history.mean(), rel=0.3)
        assert yhat.corr(history.groupby(history.index.hour).mean()) > 0.5


def test_forecast_cycle_predicts_24_hours_for_every_active_model(spark, odd_dir):
    drifting_models = create_duckdb_with_feeds(odd_dir).sql(
        f"FROM ({FORECAST_DRIFT_CHECK}) WHERE needs_retrain"
    )
    forecast = forecasts.hourly_forecast_cycle(spark, odd_dir).toPandas()
    assert set(forecast.retrain_triggered) == {bool(drifting_models.fetchall())}
    assert set(forecast.groupby(["model_name", "entity"]).forecast_ts.nunique()) == {24}
    assert set(forecast.target) == {"occupancy_rate", "avg_wait_minutes"}
    assert (
        (forecast.yhat_lower >= 0)
        & forecast.yhat.between(forecast.yhat_lower, forecast.yhat_upper)
    ).all()
