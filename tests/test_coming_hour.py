"""Test that a forecast with no saved model reuses the training timeline for inference."""

from docktide.plans import forecasting
from docktide.sources.schemas import READINGS_SCHEMA
from docktide.sources.warehouse import WAREHOUSE_SETTING
from tests import builders as b
from tests import messy
from tests.builders import HOUR, NOON
from tests.comparing import rows_of


def test_first_forecast_builds_same_inference_inputs_without_shuffle(
    spark, warehouse, set_conf, monkeypatch, capsys, tmp_path
):
    rows = [
        *(b.reading(n, NOON + k * HOUR, n + k) for n in (1, 1, 2, 3) for k in range(4)),
        b.reading(1, NOON + 3.5 * HOUR, 2, temperature=float("nan"), weather_code=61),
        b.reading(2, NOON + 4 * HOUR, -1),
        b.reading(3, NOON + 6 * HOUR, 9, temperature=None, weather_code=None),
        b.reading(None),
    ]
    messy.write_table_slices(
        {"processed_readings": b.arrow_table(READINGS_SCHEMA, rows)}, tmp_path
    )
    inference_dfs = []
    build_inputs = forecasting.coming_hour_cases

    def spy_build_inputs(readings):
        inference_dfs.append(build_inputs(readings))
        return inference_dfs[-1]

    monkeypatch.setattr(forecasting, "coming_hour_cases", spy_build_inputs)
    set_conf(WAREHOUSE_SETTING, warehouse.root)
    first_df, second_df = (
        forecasting.forecast_coming_hour(spark, str(tmp_path)) for _ in range(2)
    )
    inference_dfs[0].explain()
    assert "Exchange" not in capsys.readouterr().out
    assert rows_of(inference_dfs[0]) == rows_of(inference_dfs[1])
    assert rows_of(first_df) == rows_of(second_df)
    assert rows_of(first_df.select("station_id", "bikes")) == [(1, 2), (2, 5), (3, 9)]
