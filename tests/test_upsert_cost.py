"""Check that upserts spread across a large store avoid shuffling unchanged rows."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import pytest

from fundtrail.operators import joins
from fundtrail.plans import ingest, reports
from fundtrail.sources import feeds
from fundtrail.sources.tables import stream_table
from fundtrail.storage import keyed_table
from fundtrail.storage.store import SnapshotStore
from fundtrail.storage.workspace import SPLIT_BYTES, small_splits
from fundtrail.streaming import ingest as streams
from fundtrail.streaming.batches import StreamHome
from tests.support import (
    make_timestamp,
    day,
    append_to_table,
    make_df,
    collect_sorted_rows,
    settings,
)

DAYS, FUNDS, TICKERS = 4, 400, 100
NUM_ROWS = DAYS * FUNDS * TICKERS
# For each date, replace one fund's snapshot with a single position.
CORRECTIONS = [
    (n, make_timestamp(9), f"F{n}", day(n), "NEW", "n", 1, 1, 1)
    for n in range(1, DAYS + 1)
]


@pytest.fixture
def store(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path / "store")
    store.create(
        spark.range(NUM_ROWS).selectExpr(
            f"concat('F', id DIV {DAYS * TICKERS}) AS fund",
            f"date_add(DATE '{day(1)}', int(id % {DAYS})) AS as_of_date",
            f"concat('T', id DIV {DAYS} % {TICKERS}) AS ticker",
            "sha2(string(id), 256) AS name",
            *(f"1D AS {column}" for column in ("shares", "market_value", "weight")),
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield store


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - before


def assert_corrections_applied(store: SnapshotStore) -> None:
    assert collect_sorted_rows(store.holdings().filter("ticker = 'NEW'")) == [
        row[2:] for row in CORRECTIONS
    ]
    assert store.read().count() == NUM_ROWS - DAYS * (TICKERS - 1)


def assert_low_cost_upsert(store: SnapshotStore, job: Callable[[], object]) -> None:
    assert 0 < measure_shuffle_bytes(store.spark, job) < store.folder.size() / 2
    assert_corrections_applied(store)


def test_replace_snapshots_has_low_shuffle_cost(spark, store):
    loads = make_df(spark, "snapshot_loads", CORRECTIONS)
    assert_low_cost_upsert(store, lambda: ingest.replace_snapshots(loads, store))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_compaction_bounds_file_count_after_repeated_upserts(spark, store):
    for _ in range(keyed_table.COMPACT_FILES + 1):
        ingest.replace_snapshots(make_df(spark, "snapshot_loads", CORRECTIONS), store)
    assert len(store.read().inputFiles()) <= keyed_table.COMPACT_FILES * DAYS
    with patch.object(keyed_table, "COMPACT_FILES", 2):
        ingest.replace_snapshots(make_df(spark, "snapshot_loads", CORRECTIONS), store)
    assert len(list(Path(store.folder.path).glob("*/*/*.parquet"))) == DAYS
    assert_corrections_applied(store)


def test_upsert_above_broadcast_limit_gives_same_result(spark, store):
    with patch.object(keyed_table, "MAX_BROADCAST_KEYS", DAYS - 1):
        ingest.replace_snapshots(make_df(spark, "snapshot_loads", CORRECTIONS), store)
    assert_corrections_applied(store)


def test_interrupted_rewrite_of_large_store_is_rolled_back(spark, store):
    loads = make_df(spark, "snapshot_loads", CORRECTIONS)
    with patch.object(store, "_record", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            ingest.replace_snapshots(loads, store)
    store.recover()
    assert (
        store.read().count()
        == store.read().filter("ticker != 'NEW'").count()
        == NUM_ROWS
    )
    ingest.replace_snapshots(loads, store)
    assert_corrections_applied(store)


def test_streaming_upsert_has_low_shuffle_cost(spark, store, tmp_path):
    append_to_table(tmp_path, "snapshot_loads", CORRECTIONS)
    loads = stream_table(spark, str(tmp_path), "snapshot_loads")
    context = StreamHome(spark, str(tmp_path / "home"))
    assert_low_cost_upsert(
        store,
        lambda: streams.replace_snapshots(loads, store, context).awaitTermination(),
    )


def test_feed_upsert_has_low_shuffle_cost(spark, store, tmp_path):
    rows = [
        (n, 1, received_at, str(date), fund, *rest)
        for n, received_at, fund, date, *rest in CORRECTIONS
    ]
    lines = make_df(
        spark, "feed_lines", [(*row[:3], *map(str, row[3:])) for row in rows]
    )
    report_path = str(tmp_path / "report")
    assert_low_cost_upsert(
        store, lambda: ingest.ingest_feed(lines, None, store, report_path)
    )


def test_daily_refresh_has_low_shuffle_cost(spark, store, tmp_path):
    loads = make_df(spark, "snapshot_loads", CORRECTIONS)
    changes = reports.daily_changes_table(spark, tmp_path / "changes")
    assert_low_cost_upsert(
        store, lambda: reports.load_and_refresh_changes(loads, store, changes)
    )
    assert collect_sorted_rows(changes.read(), "n_added", "n_removed") == (
        [(1, TICKERS)] * (DAYS - 1) + [(TICKERS, 1)] * (DAYS - 1)
    )


def write_history_parquet(spark, output_dir: Path, day_offset_expr: str):
    """Write holdings to a single Parquet file and return them as a DataFrame.

    ``day_offset_expr`` is a SQL expression over ``id`` giving each row's offset from day 1.
    """
    spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        f"concat('F', id % {FUNDS}) AS fund",
        f"date_add(DATE '{day(1)}', int({day_offset_expr})) AS as_of_date",
        "concat('T', id) AS ticker",
        "sha2(string(id), 256) AS name",
        *(f"1D AS {column}" for column in ("shares", "market_value", "weight")),
    ).write.parquet(str(output_dir))
    return spark.read.parquet(str(output_dir))


def assert_store_contains(store: SnapshotStore, history) -> None:
    assert store.read().count() == history.count()
    assert history.exceptAll(store.holdings()).isEmpty()


def test_bulk_load_shuffles_only_out_of_order_rows(spark, tmp_path):
    mostly_sorted_expr = f"if(id % 101 = 0, id % 9, id DIV {FUNDS * TICKERS})"
    history = write_history_parquet(spark, tmp_path / "history", mostly_sorted_expr)
    store = SnapshotStore(spark, tmp_path / "store")
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: store.create(history))
        < store.folder.size() / 10
    )
    assert_store_contains(store, history)


def test_unsorted_bulk_load_writes_one_file_per_bucket(spark, tmp_path):
    history = write_history_parquet(spark, tmp_path / "history", f"id % {DAYS}")
    store = SnapshotStore(spark, tmp_path / "store")
    with patch.object(keyed_table, "STRETCH_ROWS", keyed_table.MIN_FILE_ROWS):
        store.create(history)
    assert len(store.read().inputFiles()) == DAYS
    assert_store_contains(store, history)


def test_store_compresses_high_cardinality_strings(store):
    # Each name is 64 hex digits, which encode 32 bytes of data.
    assert store.folder.size() < 48 * NUM_ROWS


def test_first_upsert_after_bulk_load_does_not_trigger_compaction(spark, tmp_path):
    history = write_history_parquet(spark, tmp_path / "history", "0")
    history.repartition(8).write.parquet(str(tmp_path / "parts"))
    store = SnapshotStore(spark, tmp_path / "store")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        store.create(spark.read.parquet(str(tmp_path / "parts")))
    assert len(store.read().inputFiles()) == 8

    loads = make_df(spark, "snapshot_loads", CORRECTIONS[:1])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: ingest.replace_snapshots(loads, store)
    )
    assert 0 < shuffle_bytes < store.folder.size() / 10
    assert store.read().count() == NUM_ROWS - NUM_ROWS // FUNDS + 1


@pytest.mark.parametrize(("chosen", "used"), [("1g", str(SPLIT_BYTES)), ("1m", "1m")])
def test_small_splits_caps_and_restores_max_partition_bytes(spark, chosen, used):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {conf_key: chosen}):
        with small_splits(spark):
            assert spark.conf.get(conf_key) == used
        assert spark.conf.get(conf_key) == chosen


def test_upsert_above_broadcast_limit_has_low_shuffle_cost(spark, store):
    loads = make_df(spark, "snapshot_loads", CORRECTIONS)
    with patch.object(keyed_table, "MAX_BROADCAST_KEYS", DAYS - 1):
        # A Bloom filter this small yields false positives: rows that match but must be retained.
        with patch.object(joins, "SIEVE_BITS", 256):
            assert_low_cost_upsert(
                store, lambda: ingest.replace_snapshots(loads, store)
            )


def test_feed_lines_are_shuffled_about_once(spark, tmp_path):
    history = write_history_parquet(spark, tmp_path / "history", "0").limit(20_000)
    history.selectExpr(
        "1L AS delivery_id",
        "bigint(substr(ticker, 2)) AS line_no",
        f"TIMESTAMP_NTZ '{make_timestamp(1)}' AS received_at",
        "string(as_of_date) AS date_text",
        "fund AS account",
        "ticker AS stock_ticker",
        "concat(sha2(name, 512), sha2(ticker, 512)) AS security_name",
        *(f"'1' AS {column}" for column in ("shares", "market_value", "weightings")),
    ).write.parquet(str(tmp_path / "feed"))
    lines = spark.read.parquet(str(tmp_path / "feed"))
    tracked_funds = lines.selectExpr("account AS fund")
    results = []

    def run_ingest() -> None:
        results.append(
            ingest.ingest_feed(lines, tracked_funds, None, str(tmp_path / "report"))
        )

    single_shuffle_bytes = measure_shuffle_bytes(
        spark, lines.repartition(8).write.format("noop").mode("append").save
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert measure_shuffle_bytes(spark, run_ingest) < 2 * single_shuffle_bytes
    assert (
        collect_sorted_rows(results[0].report, "outcome", "n_rows")
        == [("loaded", 50)] * FUNDS
    )


@pytest.mark.parametrize("bits", [2, joins.SIEVE_BITS])
def test_prefiltered_deduplication_removes_only_duplicate_feed_lines(spark, bits):
    keyed_tickers = [
        (1, 1, "A"),
        (1, 1, "A"),
        (1, 1, "B"),
        (2, 1, "A"),
        (1, None, "C"),
        (1, None, "C"),
    ]
    keyed_tickers += [(None, None, "D")] * 2 + [(3, n, "E") for n in range(20)]
    rows = [
        (*line_key, make_timestamp(1), None, "F", ticker, "n", "1", "1", "1")
        for *line_key, ticker in keyed_tickers
    ]
    feed = make_df(spark, "feed_lines", rows)
    with patch.object(joins, "SIEVE_BITS", bits):
        lines = feeds.normalize_feed_lines(
            feed, repeated=feeds.find_duplicate_line_keys(feed)
        )
    assert collect_sorted_rows(lines) == collect_sorted_rows(
        feeds.normalize_feed_lines(feed)
    )
    assert lines.count() == len(set(keyed_tickers))


def test_daily_refresh_shuffles_only_compared_snapshots(spark, store, tmp_path):
    loads = make_df(spark, "snapshot_loads", CORRECTIONS)
    changes = reports.daily_changes_table(spark, tmp_path / "changes")
    keys = store.read().select("fund", "as_of_date", "ticker").repartition(8, "fund")
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, keys.write.format("noop").mode("append").save
    )
    refresh_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: reports.load_and_refresh_changes(loads, store, changes)
    )
    assert refresh_shuffle_bytes < full_shuffle_bytes / 4
    assert changes.read().count() == 2 * (DAYS - 1)
