"""Test raw zones backed by files on disk. The corrupted files are synthetic."""

import gzip
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.awkward import EDGE_CASE_RAW_FILES
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    write_files,
    write_table,
)
from tillhouse import Lakehouse, open_raw_zone
from tillhouse.errors import RawZoneError, SchemaError
from tillhouse.plans import bronze, refresh
from tillhouse.quality import raw_files
from tillhouse.sources.feeds import AISLES, FEEDS, SALES, feeds_with_layout
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import scratch_scope
from tillhouse.streaming import ingest

FILE_JOBS = [
    bronze.bronze_sales_load,
    bronze.bronze_orders_load,
    bronze.bronze_products_load,
    bronze.bronze_inferred_load,
    refresh.full_refresh,
    raw_files.delimiter_detection,
    raw_files.header_cleaning,
    raw_files.csv_type_inference,
    raw_files.ragged_line_report,
    raw_files.schema_drift_report,
    raw_files.copied_raw_files,
    ingest.stream_bronze_ingest,
]


@pytest.fixture(scope="module")
def raw_folder(tmp_path_factory) -> str:
    return write_files(
        tmp_path_factory.mktemp("files") / "raw [1] é", EDGE_CASE_RAW_FILES
    )


@pytest.fixture(scope="module")
def small_blocks(spark):
    """Return a session with 1000-byte input partitions and 7-row Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.mark.parametrize("job", FILE_JOBS, ids=lambda job: job.__name__)
def test_folder_and_raw_lines_table_give_same_result(
    job, spark, raw_folder, awkward_dir
):
    assert_same_rows(job(spark, raw_folder), job(spark, awkward_dir))


def test_inventory_lists_files_of_any_size(scattered, tmp_path):
    folder = write_files(tmp_path, {**EDGE_CASE_RAW_FILES, "misc/nothing.csv": []})
    files = {
        row.file_path: row
        for row in bronze.raw_zone_inventory(scattered, folder).collect()
    }
    assert {path: file.size_bytes for path, file in files.items()} == {
        str(path.relative_to(tmp_path)): path.stat().st_size
        for path in tmp_path.rglob("*.*")
    }
    assert all(
        files[path].line_count == len(lines)
        for path, lines in EDGE_CASE_RAW_FILES.items()
    )
    assert (
        files["readme.txt"].folder is None
        and files["ecommerce_sales/old/nested.csv"].file_name == "nested.csv"
    )
    assert abs(
        files["readme.txt"].landed_ts.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(hours=1)


def test_file_split_across_partitions_preserves_records_and_line_numbers(
    small_blocks, tmp_path
):
    records = [f"{n};aisle {n}" if n % 97 else f"{n}" for n in range(1, 1000)]
    folder = write_files(
        tmp_path / "raw", {"grocery_aisles/big.csv": ["", "aisle_id;aisle", *records]}
    )
    lake = Lakehouse(small_blocks, str(tmp_path / "lake"))
    bronze.load_bronze(lake, open_raw_zone(small_blocks, folder), [AISLES])
    assert collect_sorted_rows(lake.read(AISLES.table).select("aisle_id")) == [
        (n,) for n in range(1, 1000)
    ]
    ragged_df = raw_files.ragged_line_report(small_blocks, folder).select(
        "line_no", "line_text"
    )
    assert collect_sorted_rows(ragged_df) == [
        (n + 2, str(n)) for n in range(97, 1000, 97)
    ]


def test_loads_file_with_crlf_and_no_trailing_newline(spark, lake, tmp_path):
    (tmp_path / "raw/grocery_aisles").mkdir(parents=True)
    (tmp_path / "raw/grocery_aisles/a.csv").write_bytes(
        b'"aisle_id","aisle"\r\n1,tins\r\n\r\n2,"jam"'
    )
    bronze.load_bronze(lake, open_raw_zone(spark, str(tmp_path / "raw")), [AISLES])
    assert collect_sorted_rows(lake.read(AISLES.table).select(*AISLES.columns)) == [
        (1, "tins"),
        (2, "jam"),
    ]


def test_load_is_idempotent_with_one_ingest_timestamp_per_run(spark, lake, raw_folder):
    def run_load():
        bronze.load_bronze(lake, bronze.prepare_ingestion(lake, raw_folder))
        tables = [lake.read(feed.table) for feed in FEEDS]
        timestamps = {
            ts
            for table in tables
            for ts in collect_sorted_rows(table.select("_ingest_ts"))
        }
        return timestamps, [
            collect_sorted_rows(table.drop("_ingest_ts")) for table in tables
        ]

    (first_timestamps, first_rows), (second_timestamps, second_rows) = (
        run_load(),
        run_load(),
    )
    assert (
        len(first_timestamps) == len(second_timestamps) == 1
        and first_timestamps != second_timestamps
    )
    assert first_rows == second_rows


def test_empty_folder_loads_empty_tables(spark, tmp_path):
    assert {
        row.row_count for row in refresh.full_refresh(spark, str(tmp_path)).collect()
    } == {0}
    assert bronze.raw_zone_inventory(spark, str(tmp_path)).count() == 0
    assert ingest.stream_bronze_ingest(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("place", ["{}/missing", "{}/file.csv", "nowhere://host/raw"])
def test_unreadable_raw_zone_fails_before_creating_lakehouse(lake, tmp_path, place):
    write_files(tmp_path, {"file.csv": ["a"]})
    with pytest.raises(RawZoneError, match="can't be read"):
        bronze.prepare_ingestion(lake, place.format(tmp_path))
    assert not lake.root.exists()


def test_prepare_ingestion_preserves_existing_layers(spark, lake, raw_folder):
    lake.write("silver.kept", spark.range(3))
    bronze.prepare_ingestion(lake, raw_folder)
    assert (
        lake.root.names() == ["bronze", "gold", "silver"]
        and lake.read("silver.kept").count() == 3
    )


def test_layout_overrides_feed_file_patterns_and_headers(spark, lake, tmp_path):
    files = {
        "shop/export, final.csv": ["Date;Price", "2024-01-05;2"],
        "store/other.csv": ["x"],
    }
    folder = write_files(tmp_path / "raw", files)
    (tmp_path / "raw/store/aisles.csv.gz").write_bytes(
        gzip.compress(b"aisle_id,aisle\n1,tins\n")
    )
    layout = {
        SALES.name: {
            "files": "shop/export, *.csv",
            "header_names": {"sale_date": "date"},
        },
        AISLES.name: {"files": "store/aisles.csv.gz"},
    }
    bronze.load_bronze(lake, open_raw_zone(spark, folder), feeds_with_layout(layout))
    assert collect_sorted_rows(lake.read(SALES.table).select("sale_date", "price")) == [
        ("2024-01-05", "2")
    ]
    assert collect_sorted_rows(
        lake.read(AISLES.table).select("aisle", "_source_file")
    ) == [("tins", "store/aisles.csv.gz")]
    with pytest.raises(SchemaError, match="no setting or column day"):
        feeds_with_layout({SALES.name: {"header_names": {"day": "date"}}})


def test_file_matching_two_patterns_is_read_once(spark, tmp_path):
    zone = open_raw_zone(spark, write_files(tmp_path, {"a/b.csv": ["x"]}))
    assert collect_sorted_rows(zone.lines(["a/*.csv", "a/b*"])) == [("a/b.csv", 1, "x")]


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    files = {
        "stores/a.csv": [
            "Store Id,Opened,Area (m²),Open?,%,Code",
            "1,2024-02-29,80,true,x,7",
            "2,,NaN,,x,",
        ],
        "stores/b.csv": ["code;store-id;Note;Store ID", "A7;3000000000;;ignored"],
    }
    loaded_df = bronze.bronze_inferred_load(
        spark, write_files(tmp_path, files), "stores/*.csv"
    ).drop("_source_file")
    assert loaded_df.dtypes == [
        ("store_id", "bigint"),
        ("opened", "date"),
        ("area_m²", "double"),
        ("open", "boolean"),
        ("code", "string"),
        ("note", "string"),
    ]
    assert collect_sorted_rows(loaded_df) == [
        (1, date(2024, 2, 29), 80.0, True, "7", None),
        (2, None, None, None, None, None),
        (3_000_000_000, None, None, None, "A7", None),
    ]


def test_hidden_files_are_listed_and_batch_loaded_but_rejected_in_streaming(
    spark, lake, tmp_path
):
    names = ["a.csv", "_b.csv", ".c d.csv", "_e=f.csv"]
    feed_files = {
        f"grocery_aisles/{name}": ["aisle_id;aisle", f"{i};x"]
        for i, name in enumerate(names)
    }
    other_files = {"_old/+deep/.g.csv": ["x"], "grocery_aisles/_SUCCESS": []}
    zone = open_raw_zone(spark, write_files(tmp_path / "raw", feed_files | other_files))
    line_counts = dict(
        collect_sorted_rows(bronze.list_files(zone).select("file_path", "line_count"))
    )
    assert line_counts == {
        path: len(lines) for path, lines in (feed_files | other_files).items()
    }

    bronze.load_bronze(lake, zone, [AISLES])
    assert collect_sorted_rows(
        lake.read(AISLES.table).select("aisle_id", "_source_file")
    ) == list(enumerate(feed_files))
    with pytest.raises(RawZoneError, match="_b.csv"):
        zone.line_stream([AISLES.pattern])


def test_hidden_files_are_copied_on_executors_and_reused_unless_stale_or_missing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Location, "copy_to", lambda *_: pytest.fail("copied outside a task")
    )
    zone = open_raw_zone(
        spark,
        write_files(
            tmp_path / "raw [1] é%20", {"a/_b.csv": ["b"], "c/.d e.csv": ["d"]}
        ),
    )
    with scratch_scope():
        assert collect_sorted_rows(zone.lines(["a/*.csv"])) == [("a/_b.csv", 1, "b")]
    staged_files = set(zone.lines().inputFiles())
    assert (
        len(staged_files) == 2
        and set(zone.lines(["a/*.csv", "c/*.csv"]).inputFiles()) == staged_files
    )

    (tmp_path / "raw [1] é%20/a/_b.csv").write_text("changed\n")
    assert collect_sorted_rows(zone.lines()) == [
        ("a/_b.csv", 1, "changed"),
        ("c/.d e.csv", 1, "d"),
    ]
    assert len(staged_files & set(zone.lines().inputFiles())) == 1


def test_hidden_files_are_read_when_executors_cannot_access_storage(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(Location, "store", "unknown://")
    zone = open_raw_zone(spark, write_files(tmp_path, {"a/_b.csv": ["b"]}))
    assert (
        collect_sorted_rows(zone.lines()) == [("a/_b.csv", 1, "b")]
        and "tasks can't copy" in caplog.text
    )


def test_header_is_detected_after_thousands_of_blank_lines(spark, lake, tmp_path):
    path = "grocery_aisles/a.csv"
    lines = [*[" "] * 5000, "aisle;aisle_id", "tins;1"]
    write_table(
        tmp_path / "table",
        "raw_lines",
        [(path, *line, datetime(2024, 1, 1)) for line in enumerate(lines, 1)],
    )
    for folder in (
        write_files(tmp_path / "files", {path: lines}),
        str(tmp_path / "table"),
    ):
        bronze.load_bronze(lake, open_raw_zone(spark, folder), [AISLES])
        assert collect_sorted_rows(lake.read(AISLES.table).select(*AISLES.columns)) == [
            (1, "tins")
        ]


def test_loads_file_with_thousands_of_columns(spark, tmp_path):
    columns = [f"c{i}" for i in range(2001)]
    loaded_df = bronze.bronze_inferred_load(
        spark, write_files(tmp_path, {"a.csv": [",".join(columns)] * 2}), "*.csv"
    )
    assert collect_sorted_rows(loaded_df) == [(*columns, "a.csv")]
