"""Tests for file sources, job outputs and stored tables."""

import math
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tabwright.cli import main
from tabwright.plans import load_job_sql
from tabwright.plans.exploration import wide_profile_export
from tabwright.plans.files import (
    load_regression_files,
    repair_csv_round_trip,
    ride_csv_load,
    ride_feed_upsert,
    rides_sorted_export,
)
from tabwright.plans.refresh import CarSummaryStore, car_summary_incremental_refresh
from tabwright.plans.scores import prediction_blend
from tabwright.sources.buckets import Buckets
from tabwright.sources.csv_files import (
    CsvLocation,
    read_csv,
    read_first_available,
    write_csv,
)
from tabwright.sources.csv_records import parse_records
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.tables import SCHEMAS, read_table
from tabwright.storage import get_shared_dir
from tests.support import (
    assert_same_rows,
    read_pandas,
    read_report,
    run_sql,
    to_pandas,
    collect_sorted_rows,
)


def test_csv_round_trip_preserves_free_text(spark, table, tmp_path):
    # Synthetic edge cases for CSV serialization.
    texts = [
        'a,"b"',
        '"',
        "back\\",
        '\\"',
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "  padded ",
        "\n",
    ]
    texts += ["#", "NaN", "点検 🔧", "x" * 50_000]
    rows = [(row_id, text, "2024-1-2 3:04", 2.0) for row_id, text in enumerate(texts)]
    df = table(
        "id bigint, text string, typed_time string, hours double",
        [*rows, (None, "", None, math.nan)],
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    loaded_df = read_csv(spark, str(tmp_path / "out"))
    assert loaded_df.dtypes == df.dtypes
    assert collect_sorted_rows(loaded_df) == [*rows, (None, None, None, None)]


@pytest.mark.parametrize("declared", [None, "id bigint, kind string"])
def test_reads_first_available_location_and_drops_index(spark, tmp_path, declared):
    schema = declared and StructType.fromDDL(declared)
    local = tmp_path / "local.csv"
    fallback = tmp_path / "fallback.csv"
    locations = [
        CsvLocation("local", str(local), has_index=True),
        CsvLocation("fallback", str(fallback)),
    ]
    with pytest.raises(FileNotFoundError, match="local.csv.*fallback.csv"):
        read_first_available(spark, locations, schema)
    for path, text in ((fallback, "id,kind\n7,a\n"), (local, ",id,kind\n0,7,a\n")):
        path.write_text(text)
        df, location = read_first_available(spark, locations, schema)
        assert (location.path, df.columns, collect_sorted_rows(df)) == (
            str(path),
            ["id", "kind"],
            [(7, "a")],
        )


def test_regression_files_load_with_declared_schema(spark, dirty_dir, tmp_path):
    cars_df = read_table(spark, dirty_dir, "quickstart_cars")
    write_csv(cars_df, str(tmp_path / "cars"))
    loaded_df = load_regression_files(
        spark, {"train": [CsvLocation("archive", str(tmp_path / "cars"))]}
    )
    assert collect_sorted_rows(
        loaded_df.select("source", "loaded_from").distinct()
    ) == [("train", "archive")]
    assert_same_rows(
        loaded_df.drop("source", "loaded_from"), cars_df.replace("", None).toArrow()
    )


def test_strict_parsing_quarantines_invalid_lines_with_reason(table):
    valid_records = {
        "1,2024-02-29,2.5": (1, date(2024, 2, 29), 2.5),
        '"2","",NaN': (2, None, None),
        '-3,"NaN",1e3': (-3, None, 1000),
    }
    # Synthetic malformed lines, grouped by expected rejection reason.
    invalid_lines = {
        "wrong number of fields": ["4,", "4,,,", "4,,2,5", "#" * 100_000],
        "missing id": [",,1", "NaN,,1"],
        "unreadable id": ["id,day,x", "4.0,,", " 4,,", "9223372036854775808,,"],
        "unreadable day": ["4,2023-02-29,", "4,2024-2-9,", "4,nan,"],
        "unreadable x": [
            '4,,"2,5"',
            '4,,"2.5',
            "4,,Infinity",
            "4,,1e999",
            "4,,1d",
            "4,,1 ",
            "4,,1\n",
            "4,,.",
        ],
    }
    df = table(
        "text string",
        zip(
            [
                *valid_records,
                *(line for lines in invalid_lines.values() for line in lines),
            ]
        ),
    )
    parsed = parse_records(
        df, "text", StructType.fromDDL("id bigint, day date, x double"), required=["id"]
    )
    assert collect_sorted_rows(parsed.good) == sorted(valid_records.values())
    assert dict(parsed.bad.collect()) == {
        line: reason for reason, lines in invalid_lines.items() for line in lines
    }


def test_valid_invalid_and_skipped_counts_sum_to_input_count(spark, data_dir, outputs):
    valid_count = ride_csv_load(spark, data_dir, outputs.folder).count()
    lines = read_pandas(data_dir, "ride_lines")
    invalid_lines = pd.read_parquet(outputs.latest("bad_lines"))
    assert len(invalid_lines.merge(lines)) == len(invalid_lines) > 0
    assert valid_count + len(invalid_lines) + (
        (lines.line_no == 1) | (lines.line_text == "")
    ).sum() == len(lines)


def test_output_is_replaced_only_after_successful_write(table, outputs):
    for value in (1.5, 2.5):
        outputs.write_predictions(
            table("id int, guess double, other int", [(7, value, 0)]),
            "id",
            "guess",
            "days",
        )

    def interrupted_write(path):
        Path(path).mkdir()
        raise InterruptedError

    with pytest.raises(InterruptedError):
        outputs.publish("predictions", interrupted_write)
    assert read_report(outputs, "predictions").to_dict("list") == {
        "id": [7],
        "days": [2.5],
    }


def test_keyed_table_upserts_deletes_and_compacts(spark, table, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    schema = "key int, x string"
    store = KeyedTable(
        spark, str(tmp_path), ["key"], StructType.fromDDL(schema), compact_after=2
    )
    assert store.read().isEmpty()
    steps = [
        ([(1, "a"), (2, "b"), (9, "gone")], [(1, "a"), (2, "b")]),
        ([(1, None), (3, "c")], [(1, None), (2, "b"), (3, "c")]),
        ([(2, "gone")], [(1, None), (3, "c")]),
        ([(2, "back"), (3, "gone")], [(1, None), (2, "back")]),
    ]
    for step, (changes, expected) in enumerate(steps):
        store.upsert(table(schema, changes), f"step-{step}", remove=col("x") == "gone")
        assert collect_sorted_rows(store.read()) == expected
    assert store.labels() == ["step-0", "step-1", "step-2", "step-3"]
    assert {Path(file).parents[1].name for file in store.read().inputFiles()} == {
        "v000004-snapshot",
        "v000005-step-3",
    }


def test_small_upsert_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, configure
):
    df = spark.range(100).withColumn("x", lit(0))
    KeyedTable(spark, str(tmp_path), ["id"], df.schema).upsert(df, "all")
    configure({"spark.sql.shuffle.partitions": "3"})
    store = KeyedTable(spark, str(tmp_path), ["id"], df.schema, compact_after=1)
    (bucket,) = store.buckets.touched_by(
        store.upsert(df.where("id = 7").withColumn("x", lit(1)), "one")
    )

    rewritten_dirs = [
        Path(folder) for folder in store.live_folders() if "-all" not in folder
    ]
    assert (
        rewritten_dirs == [tmp_path / "v000003-snapshot" / f"_bucket={bucket}"]
        and len(store.live_folders()) == 8
    )
    assert [Path(file).parent.name for file in store.read([bucket]).inputFiles()] == [
        f"_bucket={bucket}"
    ]
    assert collect_sorted_rows(store.read()) == [
        (row_id, row_id == 7) for row_id in range(100)
    ]


@pytest.mark.parametrize(
    ("job", "name"),
    [(prediction_blend, "predictions"), (wide_profile_export, "column_summary")],
)
def test_stable_output_path_resolves_to_latest_export(
    spark, data_root, data_dir, outputs, job, name
):
    job(spark, data_dir, outputs.folder)
    first_export = read_report(outputs, name)
    returned = to_pandas(job(spark, str(data_root / "sf0.001"), outputs.folder))
    assert not read_report(outputs, name).equals(first_export)
    results = read_report(outputs, name), returned
    written, returned = (
        pdf.sort_values(first_export.columns[0], ignore_index=True) for pdf in results
    )
    pd.testing.assert_frame_equal(written, returned)


def test_ride_feed_upsert_is_idempotent(spark, data_dir, outputs):
    ride_feed_upsert(spark, data_dir, outputs.folder)
    rerun_df = ride_feed_upsert(spark, data_dir, outputs.folder)
    assert_same_rows(rerun_df, run_sql(data_dir, load_job_sql("ride_feed_upsert")))


def test_car_summary_applies_each_batch_exactly_once(
    spark, data_root, tmp_path, monkeypatch
):
    input_dir = str(data_root / "sf0.001")
    rides_df = read_table(spark, input_dir, "rides_info")
    early_df = rides_df.where("loaded_at < '2024-02-15'")
    late_df = rides_df.where("loaded_at >= '2024-02-15'")
    CarSummaryStore(spark, str(tmp_path)).apply("early", early_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", Mock(side_effect=InterruptedError))
        CarSummaryStore(spark, str(tmp_path)).apply("late", late_df)

    resumed_store = CarSummaryStore(spark, str(tmp_path))
    for name, batch_df in (("early", early_df), ("late", late_df), ("late", late_df)):
        resumed_store.apply(name, batch_df)
    assert resumed_store.applied() == {
        "early": early_df.count(),
        "late": late_df.count(),
    }
    assert_same_rows(
        resumed_store.read(),
        run_sql(input_dir, load_job_sql("car_summary_incremental_refresh")),
    )


def test_refresh_includes_late_arriving_rides_with_equal_or_earlier_load_times(
    spark, data_root, tmp_path, outputs
):
    rides = pd.read_parquet(
        data_root / "sf0.001" / "rides_info.parquet", dtype_backend="numpy_nullable"
    )
    rides = rides.assign(loaded_at=rides.loaded_at.dt.floor("D")).query(
        "loaded_at >= '2024-03-01'"
    )
    for snapshot in (rides[::2], rides, rides):
        snapshot.to_parquet(tmp_path / "rides_info.parquet", index=False)
        summary_df = car_summary_incremental_refresh(
            spark, str(tmp_path), outputs.folder
        )
    assert_same_rows(
        summary_df, run_sql(tmp_path, load_job_sql("car_summary_incremental_refresh"))
    )
    assert (
        len(list(Path(outputs.folder, "cars").glob("v*")))
        == 2 * rides.loaded_at.dt.month.nunique()
    )


def test_single_car_batch_reads_only_affected_bucket(spark, records, tmp_path):
    def make_rides(*cars):
        return records(
            SCHEMAS["rides_info"],
            [{"car_id": car, "user_id": 1, "deviation_normal": 2.0} for car in cars],
        )

    store = CarSummaryStore(spark, str(tmp_path))
    store.apply("first", make_rides(*range(40)))
    (bucket,) = Buckets(spark, str(tmp_path / "cars"), ["car_id"]).touched_by(
        make_rides(7)
    )
    # Corrupt the other buckets' files while the batch is applied, so that any attempt to read them fails.
    backups = {
        file: file.read_bytes()
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != f"_bucket={bucket}"
    }
    for file in backups:
        file.write_bytes(b"unreadable")
    store.apply("second", make_rides(7, 7))
    for file, content in backups.items():
        file.write_bytes(content)
    assert collect_sorted_rows(
        store.read().where("ride_count > 1").select("car_id", "ride_count", "user_uniq")
    ) == [(7, 3, 1)]

    store.apply("first", make_rides(1))
    assert collect_sorted_rows(store.read().select("car_id", "ride_count")) == [
        (1, 1),
        (7, 2),
    ]


def test_only_all_null_columns_fall_back_to_source_type(spark, records, tmp_path):
    repairs_df = records(
        SCHEMAS["fix_info"],
        [{"car_id": 1, "fix_date": "soon", "work_type": "a", "remark": "b"}],
    )
    repairs_df.write.parquet(str(tmp_path / "fix_info.parquet"))
    assert_same_rows(repair_csv_round_trip(spark, str(tmp_path)), repairs_df.toArrow())


def test_export_is_globally_sorted_when_read_in_filename_order(
    spark, dirty_dir, outputs, cluster_limits
):
    rides_sorted_export(spark, dirty_dir, outputs.folder)
    files = sorted(Path(outputs.latest("rides")).glob("*.parquet"))
    assert len(files) > 1
    expected = read_pandas(dirty_dir, "rides_info").sort_values(
        ["car_id", "ride_date", "ride_id"], ignore_index=True
    )
    pd.testing.assert_frame_equal(
        pd.concat(map(pd.read_parquet, files), ignore_index=True), expected
    )


def test_cluster_requires_configured_shared_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.conf.get.return_value = "hdfs:///scratch/"
    assert get_shared_dir(session) == "hdfs:///scratch"


def test_cli_lists_jobs_and_runs_job_on_csv_input(outputs, tmp_path, capsys):
    main(["list"])
    assert "radial_labels_by_side: The labels" in capsys.readouterr().out
    (tmp_path / "radial_points.csv").write_text(
        "point_id,feature_1,feature_2,label\n1,3,4,0\n2,0,1,1\n"
    )
    main(["run", "radial_feature_table", str(tmp_path), outputs.folder])
    assert pd.read_parquet(outputs.latest("result")).radius.tolist() == [5, 1]
    assert outputs.has("correlations")
