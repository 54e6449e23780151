from tests.builders import at
from tests.compare import collect_sorted_rows
from wardcast import Warehouse, cli
from wardcast.forecasting.jobs import PREDICTIONS
from wardcast.plans import serving


def test_end_to_end_from_backfill_to_rollback(
    spark, make_feeds, warehouse, tmp_path, capsys
):
    history = {
        "er_visits": [{"arrival_ts": at(-hour)} for hour in range(400)],
        "utilization": [{}],
    }
    full_occupancy_row = {
        "landed_at": at(1),
        "snapshot_ts": at(1),
        "beds_occupied": 20,
        "batch_id": "bad",
    }
    feeds = make_feeds(**history)

    def run_cli(hour, *command):
        path_args = ["--feeds", feeds.folder, "--warehouse", warehouse.folder.location]
        return cli.main(
            [*path_args, "--run-time", at(hour).isoformat(), *command], spark
        )

    assert run_cli(0, "backfill") == 0
    feeds = make_feeds(**history | {"utilization": [{}, full_occupancy_row]})
    assert [run_cli(1, command) for command in ("load", "build-marts", "alerts")] == [
        0,
        0,
        3,
    ]
    assert "FIRED critical_capacity 1.0 0.0" in capsys.readouterr().out

    assert run_cli(1, "retrain") == run_cli(1, "forecast", "--horizon-hours", "3") == 0
    assert collect_sorted_rows(warehouse.read(PREDICTIONS), "forecast_ts") == [
        (at(1),),
        (at(2),),
        (at(3),),
    ]

    assert (
        run_cli(2, "retrain", "--network")
        == run_cli(2, "forecast", "--horizon-hours", "1")
        == 0
    )
    assert set(collect_sorted_rows(warehouse.read(PREDICTIONS), "entity")) == {
        ("H1",),
        ("ED",),
    }
    assert run_cli(2, "freshness") == 3
    assert "er_visits facts: pass raw: pass" in capsys.readouterr().out

    assert (
        run_cli(2, "roll-back", "bad")
        == run_cli(2, "build-marts", "--full-refresh")
        == 0
    )
    assert run_cli(2, "publish", str(tmp_path / "serving")) == 0
    published_df = Warehouse(spark, str(tmp_path / "serving")).read(serving.V_OCCUPANCY)
    assert collect_sorted_rows(published_df, "snapshot_ts", "occupancy_rate") == [
        (at(0), 0.5)
    ]
