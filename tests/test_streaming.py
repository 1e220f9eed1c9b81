"""Tests that streaming jobs match batch results regardless of micro-batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelcast.plans.features_sql import FEATURE_GRID
from panelcast.plans.fitting import fit_segment_ridge
from panelcast.sources import folders
from panelcast.sources.outputs import Outputs
from panelcast.sources.tables import (
    FEED,
    PANEL,
    PUBLISHED,
    REPLIES,
    TRAINING,
    table_path,
)
from panelcast.spec import FOUR_WEEKS, PANEL_KEY
from panelcast.streaming import models, monitoring, panel, results_sql, tables
from panelcast.streaming.batches import open_live_table
from panelcast.streaming.tables import Batch
from tests import awkward_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    job_name,
    count_rows_read,
    read_output_table,
    write_tables,
)

STREAMS = [
    (panel.stream_panel_upsert, PANEL, results_sql.CURRENT_PANEL),
    (panel.stream_feature_grid, PANEL, FEATURE_GRID),
    (panel.stream_forecast_refresh, PANEL, results_sql.NEXT_ROWS_FORECAST),
    (models.stream_score_rows, TRAINING, results_sql.ROW_SCORES),
    (monitoring.stream_forecast_accuracy, FEED, results_sql.DAILY_ACCURACY),
    (monitoring.stream_scoring_health, REPLIES, results_sql.SCORING_HEALTH),
]


def run_with_batch_replay(spark, job, table, base_dir: Path):
    """Stream a table as three files, replaying the second micro-batch to simulate a crash."""
    inputs = awkward_tables.build()
    rows = inputs[table.name]
    data_dir = write_tables(base_dir / "data", inputs | {table.name: rows[0::3]})
    out_dir = base_dir / "out"
    append_parquet_file(data_dir, table, rows[1::3])
    job(spark, data_dir, str(out_dir), files_per_batch=1)
    commit_files = [
        *out_dir.glob("checkpoints/*/commits/1"),
        *out_dir.glob("checkpoints/*/commits/.1.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    append_parquet_file(data_dir, table, rows[2::3])
    return job(spark, data_dir, str(out_dir), files_per_batch=1)


@pytest.mark.parametrize(("job", "table", "sql"), STREAMS, ids=job_name)
def test_single_file_stream_matches_reference_sql(spark, small_dir, job, table, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize(("job", "table", "sql"), STREAMS, ids=job_name)
def test_restarted_stream_writes_rows_exactly_once(
    spark, awkward_dir, tmp_path, job, table, sql
):
    assert_matches_sql(
        run_with_batch_replay(spark, job, table, tmp_path), sql, awkward_dir
    )


def test_streaming_models_match_batch_fit(spark, awkward_dir, tmp_path):
    models_df = run_with_batch_replay(
        spark, models.stream_update_models, TRAINING, tmp_path
    )
    assert_same_rows(
        models_df, fit_segment_ridge(spark, awkward_dir).select(models_df.columns)
    )


def test_partially_committed_batch_completes_on_restart(
    spark, awkward_dir, out_dir, monkeypatch
):
    original_write_text = folders.write_text

    def failing_write_text(session, path, text):
        if "scoring_health/commits/0000000001" in path:
            raise InterruptedError
        original_write_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "write_text", failing_write_text)
        monitoring.stream_scoring_health(spark, awkward_dir, out_dir, files_per_batch=1)
    result_df = monitoring.stream_scoring_health(
        spark, awkward_dir, out_dir, files_per_batch=1
    )
    assert_matches_sql(result_df, results_sql.SCORING_HEALTH, awkward_dir)


def test_late_row_rewrites_only_dependent_feature_rows(spark, tmp_path, out_dir):
    rows = [
        {"row_id": step, "sku": sku, "sale_date": FOUR_WEEKS.day(step), "qty": 1.0}
        for sku, steps in (("a", range(100)), ("b", range(100, 110)))
        for step in steps
    ]
    data_dir = write_tables(tmp_path / "data", {PANEL.name: rows[:10] + rows[11:]})
    panel.stream_feature_grid(spark, data_dir, out_dir)
    append_parquet_file(data_dir, PANEL, rows[10:11])
    panel.stream_feature_grid(spark, data_dir, out_dir)
    feature_table = open_live_table(Outputs(spark, out_dir), "live_features", PANEL_KEY)
    rewritten_df = feature_table.read("batch").where("batch = 1")
    assert sorted(row.row_id for row in rewritten_df.collect()) == list(range(10, 66))


def test_forecast_is_retracted_once_all_sales_are_known(spark, tmp_path, out_dir):
    def make_row(row_id, step, qty):
        sale_date = FOUR_WEEKS.day(step)
        return {
            "row_id": row_id,
            "sku": "a",
            "cluster_id": 1,
            "sale_date": sale_date,
            "qty": qty,
        }

    inputs = awkward_tables.build() | {
        PANEL.name: [make_row(1, 0, 5.0), make_row(2, 1, None)]
    }
    data_dir = write_tables(tmp_path / "data", inputs)
    assert panel.stream_forecast_refresh(spark, data_dir, out_dir).count() == 1
    append_parquet_file(data_dir, PANEL, [make_row(3, 1, 6.0)])
    assert panel.stream_forecast_refresh(spark, data_dir, out_dir).count() == 0


def test_streams_quarantine_unprocessable_rows(spark, awkward_dir, out_dir):
    outputs = Outputs(spark, out_dir)
    panel.stream_panel_upsert(spark, awkward_dir, out_dir)
    null_key_sql = (
        "SELECT DISTINCT * FROM predict_data WHERE sku IS NULL OR sale_date IS NULL"
    )
    assert_matches_sql(
        open_live_table(outputs, "keyless_rows", ["row_id"]).read(),
        null_key_sql,
        awkward_dir,
    )
    monitoring.stream_forecast_accuracy(spark, awkward_dir, out_dir)
    invalid_df = open_live_table(outputs, "invalid_messages", ["message_id"]).read()
    assert invalid_df.where("payload = 'ping'").count() == 1
    models.stream_score_rows(spark, awkward_dir, out_dir)
    assert set(
        read_output_table(out_dir, "rows_without_model")["cluster_id"].fillna(-1)
    ) == {-1, 3, 4, 5}


@pytest.mark.parametrize(
    ("job", "table"), [stream[:2] for stream in STREAMS], ids=job_name
)
def test_single_row_batch_scans_small_fraction_of_stored_rows(
    spark, medium_dir, tmp_path, out_dir, job, table
):
    rows = pq.read_table(table_path(medium_dir, table.name)).to_pylist()
    inputs = awkward_tables.build() | {table.name: rows, PUBLISHED.name: []}
    data_dir = write_tables(tmp_path / "data", inputs)
    job(spark, data_dir, out_dir)
    files = Path(out_dir).rglob("part-*.parquet")
    stored_row_count = sum(pq.read_metadata(file).num_rows for file in files)
    append_parquet_file(
        data_dir, table, [rows[len(rows) // 2] | {next(iter(table.columns)): 10**12}]
    )
    scanned_row_count = count_rows_read(
        spark, tmp_path, lambda: job(spark, data_dir, out_dir)
    )
    assert scanned_row_count <= stored_row_count / 5


def test_live_table_matches_reference_dict_and_compacts_only_affected_partitions(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 2)
    table, expected = open_live_table(Outputs(spark, out_dir), "table", ["key"]), {}
    for batch_id in range(5):
        keys = range(batch_id, batch_id + 3) if batch_id else range(20)
        df = spark.range(keys.start, keys.stop).selectExpr(
            "id AS key", f"{batch_id} AS value"
        )
        batch = Batch.of(df, batch_id, "key div 10")
        deleted_key = (3 * batch_id) % 5
        table.upsert(
            df, batch, retract=spark.range(deleted_key, deleted_key + 1).toDF("key")
        )
        table.upsert(df.selectExpr("key", "-1 AS value"), batch)
        if batch_id:
            partition_rows = [
                entry for entry in sorted(expected.items()) if entry[0] < 10
            ]
            assert sorted(table.before(batch).collect()) == partition_rows
        expected.pop(deleted_key, None)
        expected |= dict.fromkeys(keys, batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(list(Path(table.path).glob("*/part=1"))) == 1
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
