"""Tests for declared schemas, file formats, versioned tables and quarantined rows."""

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from panelcast.plans import exchange, exchange_sql, quality, scoring, scoring_sql
from panelcast.plans.chain import run_chain, table_job
from panelcast.sources import versioned
from panelcast.sources.formats import FORMAT_OPTIONS, read_files, write_files
from panelcast.sources.outputs import Outputs
from panelcast.sources.tables import ARTIFACTS, DEPLOYMENTS, PANEL, TRAINING, TableError
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas,
    read_output_table,
    write_tables,
)

# Synthetic values that exercise CSV quoting, escaping and null handling.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " 007 ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "\\N",
    "null",
    "#a",
    "\n",
    "\r\n",
    "a\r",
]


def test_schema_validation_reports_missing_and_mistyped_columns(
    spark, small_dir, out_dir
):
    invalid_df = PANEL.read(spark, small_dir).drop("qty").withColumn("onad", lit("yes"))
    Outputs(spark, out_dir).write(PANEL.name, invalid_df)
    with pytest.raises(
        TableError, match="'qty' is absent; column 'onad' is string, not int"
    ):
        quality.load_panel(spark, out_dir)
    with pytest.raises(TableError, match="'modelling_data' does not exist"):
        quality.validate_training_data(spark, out_dir)


def test_narrower_stored_types_are_widened(spark, small_dir, out_dir):
    panel_df = PANEL.read(spark, small_dir).withColumn("qty", lit(0.5))
    narrow_types = {"row_id": "int", "onad": "tinyint", "qty": "float"}
    cast_exprs = {name: col(name).cast(dtype) for name, dtype in narrow_types.items()}
    Outputs(spark, out_dir).write(PANEL.name, panel_df.withColumns(cast_exprs))
    assert_same_rows(PANEL.read(spark, out_dir), panel_df)


def test_registry_supports_legacy_segment_column(spark, small_dir, out_dir):
    segment = coalesce("cluster_id", "segmentation_value")
    legacy_df = DEPLOYMENTS.read(spark, small_dir).withColumn(
        "segmentation_value", segment
    )
    Outputs(spark, out_dir).write_all(
        deployments=legacy_df.drop("cluster_id"),
        model_artifacts=ARTIFACTS.read(spark, small_dir),
    )
    scores_df = scoring.score_first_deployment(spark, small_dir, registry_dir=out_dir)
    assert_matches_sql(scores_df, scoring_sql.SCORE_FIRST_DEPLOYMENT, small_dir)


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_format_conversion_is_lossless_and_overwrites_previous_output(
    spark, awkward_dir, out_dir, file_format
):
    for _ in range(2):
        df = exchange.convert_series_format(
            spark, awkward_dir, out_dir, file_format=file_format
        )
    assert_matches_sql(df, exchange_sql.CONVERT_SERIES_FORMAT, awkward_dir)


def test_compaction_does_not_overwrite_its_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, {PANEL.name: [{"row_id": 1}]})
    with pytest.raises(ValueError, match="would replace the job's own input"):
        exchange.compact_panel(spark, data_dir, f"file:{data_dir}/./")
    assert PANEL.read(spark, data_dir).count() == 1


def test_unknown_format_is_rejected(spark, small_dir):
    with pytest.raises(ValueError, match="unknown format 'xls'"):
        exchange.convert_series_format(spark, small_dir, file_format="xls")


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text('ab ,"\\\n\r\t#é\ufeff\u2028\U0001f600'), min_size=50, max_size=80
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    numbers = [None, math.nan, math.inf, -0.0, 1 / 3, 1e-300]
    rows = [
        {
            "first": text,
            "place": index,
            "number": numbers[index % len(numbers)],
            "day": date(2018, 10, 1),
            "last": text,
        }
        for index, text in enumerate([*EDGE_CASE_STRINGS, *texts])
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    path = tmp_path_factory.mktemp("csv")
    write_files(df, f"{path}/copy", "csv")
    assert_same_rows(read_files(spark, f"{path}/copy", "csv", df.schema), df)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_types_are_inferred_without_a_schema(spark, out_dir, file_format):
    df = spark.createDataFrame([(1.5, "a")], "qty double, sku string")
    write_files(df, out_dir, file_format)
    assert_same_rows(read_files(spark, out_dir, file_format), df)


def test_requests_are_partitioned_by_deployment_with_unquoted_headers(
    spark, small_dir, out_dir
):
    requests_df = exchange.export_scoring_requests(spark, small_dir, out_dir)
    files = list(Path(out_dir, "requests.csv").glob("*/*.csv"))
    partitions = {
        f"deployment={name}" for name in to_pandas(requests_df)["deployment_id"]
    }
    assert {file.parent.name for file in files} == partitions
    assert {file.read_text().splitlines()[0] for file in files} == {
        ",".join(requests_df.columns)
    }


def test_passthrough_columns_are_configurable(spark, awkward_dir):
    scores_df = scoring.batch_score_passthrough(
        spark, awkward_dir, passthrough=["cat", "loaded_at"]
    )
    assert scores_df.columns == ["cat", "loaded_at", "qty_prediction"]
    assert isinstance(scores_df.first().loaded_at, datetime)
    callable_scores_df = scoring.score_with_callable(
        spark, awkward_dir, passthrough=["cat", "onad"]
    )
    input_df = TRAINING.read(spark, awkward_dir).select("row_id", "cat", "onad")
    assert_same_rows(callable_scores_df.drop("qty_prediction"), input_df)


@pytest.mark.usefixtures("tight_limits")
def test_sorted_export_is_globally_ordered_across_files(spark, awkward_dir, out_dir):
    row_count = exchange.export_sorted_forecast(spark, awkward_dir, out_dir).count()
    files = sorted(Path(out_dir, "sorted_forecast.parquet").glob("part-*"))
    line_numbers = [
        n for file in files for n in pq.read_table(file)["line_number"].to_pylist()
    ]
    assert len(files) > 1
    assert line_numbers == list(range(1, row_count + 1))


def test_rejected_responses_and_lines_record_rejection_reason(
    spark, awkward_dir, out_dir
):
    exchange.import_scoring_responses(spark, awkward_dir, out_dir)
    rejected_pdf = read_output_table(out_dir, "rejected_lines")
    expected_reasons = {
        "bad_status",
        "bad_header",
        "bad_quoting",
        "wrong_field_count",
        "no_sku",
        "bad_date",
    }
    assert set(rejected_pdf["problem"]) == expected_reasons
    assert list(rejected_pdf.query("problem == 'bad_quoting'")["text"]) == [
        'a,2018-10-01,"2'
    ]
    assert not rejected_pdf.duplicated(["response_id", "line_number"]).any()


def test_invalid_messages_are_quarantined_with_payload(spark, awkward_dir, out_dir):
    messages_df = exchange.parse_actuals_feed(spark, awkward_dir, out_dir)
    quarantine_pdf = read_output_table(out_dir, "messages").query(
        "status == 'quarantine'"
    )
    assert len(quarantine_pdf) == messages_df.where("NOT is_valid").count()
    assert {"ping", "{}", None} <= set(quarantine_pdf["payload"])


def test_duplicate_or_unexpected_extra_fields_do_not_invalidate_message(
    spark, tmp_path
):
    extra_fields = [
        '"note":1,"note":2',
        '"origin":{"store":"s","note":{"a":1,"a":2},"note":2}',
        '"origin":[1,{"store":"s"}]',
        '"origin":"shop","_digest":"made up"',
    ]
    payloads = [
        f'{{"SKU":"a",{extra},"Date":"2018-10-01","Qty":4}}' for extra in extra_fields
    ]
    feed = [
        {"message_id": index, "payload": payload}
        for index, payload in enumerate(payloads)
    ]
    parsed_df = exchange.parse_actuals_feed(
        spark, write_tables(tmp_path, {"actuals_feed": feed})
    )
    rows = parsed_df.orderBy("message_id").select("sku", "qty", "store").collect()
    assert rows == [("a", 4, None), ("a", 4, "s"), ("a", 4, None), ("a", 4, None)]


def test_load_panel_splits_and_counts_accepted_and_quarantined_rows(
    spark, awkward_dir, out_dir
):
    quality.load_panel(spark, awkward_dir, out_dir)
    panel_pdf = read_output_table(out_dir, "panel")
    accepted_pdf = panel_pdf[panel_pdf["status"] == "accepted"]
    assert set(accepted_pdf["verdict"]) == {"accepted"}
    assert not accepted_pdf.duplicated(["sku", "sale_date"]).any()
    assert panel_pdf[panel_pdf["status"] == "quarantine"]["verdict"].nunique() == 5
    counts_pdf = read_output_table(out_dir, "verdict_counts")
    assert counts_pdf["loaded_rows"].sum() == PANEL.read(spark, awkward_dir).count()


def test_rows_excluded_from_training_are_saved_with_reason(spark, awkward_dir, out_dir):
    report_pdf = to_pandas(quality.validate_training_data(spark, awkward_dir, out_dir))
    excluded_pdf = read_output_table(out_dir, "unfit_rows")
    assert set(excluded_pdf["reason"]) == {
        "no_date",
        "after_cutoff",
        "no_target",
        "no_segment",
    }
    train_row_count = report_pdf.dropna(subset="cluster_id")["train_rows"].sum()
    assert len(excluded_pdf) == report_pdf["total_rows"].sum() - train_row_count


def test_versioned_table_upserts_match_reference_dict(spark, out_dir, monkeypatch):
    monkeypatch.setattr(versioned, "UPSERTS_PER_FULL_VERSION", 3)
    table = Outputs(spark, out_dir).versioned("table", ["key"])
    assert table.read_before(0) is None
    snapshots = [{}]
    for version in range(6):
        keys, deleted_key = range(version, version + 3), (3 * version) % 5
        df = spark.range(keys.start, keys.stop).selectExpr(
            "id AS key", f"{version} AS value"
        )
        table.upsert(
            df, version, retract=spark.range(deleted_key, deleted_key + 1).toDF("key")
        )
        table.upsert(df.withColumn("value", lit(-1)), version)
        retained = {
            key: value for key, value in snapshots[-1].items() if key != deleted_key
        }
        snapshots.append(retained | dict.fromkeys(keys, version))
        assert sorted(table.read().collect()) == sorted(snapshots[-1].items())
    assert sorted(table.read_before(3).collect()) == sorted(snapshots[3].items())
    assert len(list(Path(table.path).glob("*-full"))) == 2


@table_job("sizes", rows="predict_data")
def count_by_item(rows):
    return rows.groupBy("item").count()


@table_job("total", sizes="sizes")
def add_up(sizes):
    return sizes.agg(F.sum("count").alias("loaded_rows"))


def test_chain_writes_every_output(spark, small_dir, out_dir):
    outputs = run_chain(spark, [count_by_item, add_up], small_dir, out_dir)
    assert (
        outputs["total"].first().loaded_rows
        == read_output_table(out_dir, "sizes")["count"].sum()
    )


def test_chain_fails_fast_on_missing_input(spark, small_dir, out_dir):
    with pytest.raises(
        TableError, match="cannot make 'total': table 'sizes' does not exist"
    ):
        run_chain(spark, [add_up, count_by_item], small_dir, out_dir)
    assert not Path(out_dir).exists()
