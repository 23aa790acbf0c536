"""Tests for table reads, atomic writes and keyed table upserts."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, date_from_unix_date, unix_date

from tests.support import Stopped, utc_timestamp, append_to_tables, collect_rows
from tillroll import Shop
from tillroll.analyses import customer_cohorts, sales_lines
from tillroll.loading import upsert_orders
from tillroll.plans.reuse import precompute
from tillroll.plans.sales import sales
from tillroll.schema import INTEGER, ORDERS, columns
from tillroll.sources import keyed
from tillroll.sources.files import HadoopPath
from tillroll.sources.keyed import KeyedTable, TableStore
from tillroll.sources.pruning import build_range_filter
from tillroll.sources.published import read_published
from tillroll.sources.scratch import materialize, scratch_scope, get_shared_folder
from tillroll.sources.versions import ConcurrentWriteError, new_version, count_versions
from tillroll.streaming import stream_order_upsert
from tillroll.threads import parallel_map

ORDER = (1, 7, "2022-01-10", "completed", "US")
KEY_VALUE_TABLE = KeyedTable(
    "values", columns(key=INTEGER, value=INTEGER), key=("key",)
)


def create_key_value_df(spark, pairs):
    return spark.createDataFrame(list(pairs), KEY_VALUE_TABLE.schema).coalesce(1)


def test_shop_can_be_created_from_dataframes(spark, tmp_path):
    orders_df = Shop(spark, append_to_tables(tmp_path, shop_orders=[ORDER])).orders
    shop = Shop(spark, shop_orders=orders_df)
    assert collect_rows(customer_cohorts(spark, shop)) == [
        (7, "2022-01", "2022-01", 1, 1)
    ]
    with pytest.raises(KeyError, match="shop_products"):
        shop.table("shop_products")


def test_shop_keeps_snapshot_from_first_read(spark, tmp_path):
    shop = Shop(spark, append_to_tables(tmp_path, shop_orders=[ORDER]))
    shop.create_views()
    append_to_tables(tmp_path, shop_orders=[(2, *ORDER[1:])])
    assert shop.orders.schema == ORDERS.schema
    assert (
        collect_rows(spark.sql("SELECT order_id FROM orders"))
        == collect_rows(shop.orders.select("order_id"))
        == [(1,)]
    )


def test_replacing_table_invalidates_precomputed_datasets(spark, tmp_path):
    shop = Shop(
        spark,
        append_to_tables(
            tmp_path, shop_orders=[ORDER], shop_order_items=[(1, 1, 1, 1, "1.00")]
        ),
    )
    precomputed = precompute(shop, sales)
    assert sales(precomputed).count() == 1 and not set(
        sales(precomputed).inputFiles()
    ) & set(sales(shop).inputFiles())
    assert sales(precomputed.with_tables(shop_orders=shop.orders.limit(0))).isEmpty()


def test_streaming_job_accepts_stream_and_rejects_batch_dataframe(spark, tmp_path):
    shop = Shop(
        spark,
        append_to_tables(
            tmp_path,
            order_feed=[
                (1, utc_timestamp("2024-01-01"), utc_timestamp("2024-01-01"), *ORDER)
            ],
        ),
    )
    assert (
        stream_order_upsert(
            spark, Shop(spark, order_feed=shop.stream("order_feed"))
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="needs a stream"):
        stream_order_upsert(
            spark, shop.with_tables(order_feed=shop.table("order_feed"))
        )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = parallel_map(spark, materialize, [spark.range(3)])
        assert scoped_df.count() == 3
    assert (
        not HadoopPath(spark, scoped_df.inputFiles()[0]).exists()
        and unscoped_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_version_is_visible_only_after_commit(spark, output):
    with new_version(spark, output, "numbers") as version:
        first_df = version.write("numbers", spark.range(1))
    with pytest.raises(Stopped), new_version(spark, output, "numbers") as version:
        version.write("numbers", spark.range(2))
        raise Stopped
    assert read_published(spark, output, "numbers").count() == 1

    with new_version(spark, output, "numbers") as version:
        version.write("numbers", spark.range(3))
    assert (
        version.number,
        read_published(spark, output, "numbers").count(),
        first_df.count(),
    ) == (2, 3, 1)


def test_rejects_output_path_used_by_another_job(spark, tmp_path, output):
    with new_version(spark, output, "numbers") as version:
        version.write("numbers", spark.range(1))
    for job in (sales_lines, upsert_orders, stream_order_upsert):
        with pytest.raises(ValueError, match="holds numbers"):
            job(spark, append_to_tables(tmp_path / "shop"), output)
    assert count_versions(spark, output) == 1


def test_stale_writer_fails_to_commit(spark, output):
    stale_store = TableStore(spark, output)
    current_store = TableStore(spark, output)
    with current_store.update([KEY_VALUE_TABLE]) as update:
        update.upsert(KEY_VALUE_TABLE, create_key_value_df(spark, [(1, 1)]))
    with pytest.raises(ConcurrentWriteError), stale_store.update(
        [KEY_VALUE_TABLE]
    ) as update:
        update.upsert(KEY_VALUE_TABLE, create_key_value_df(spark, [(1, 2)]))
    assert collect_rows(TableStore(spark, output).read(KEY_VALUE_TABLE)) == [(1, 1)]


@pytest.mark.parametrize("stray", [-(2**63), 5])
def test_outlier_id_does_not_widen_range_filter(spark, stray):
    lookup_keys = [stray, 90_000_000, 90_000_007, None]
    range_filter = build_range_filter(
        create_key_value_df(spark, [(key, 0) for key in lookup_keys]), "key"
    )
    stored_df = create_key_value_df(
        spark,
        [
            (key, 0)
            for key in [*lookup_keys, stray + 1, stray // 2 + 40_000_000, 90_000_008]
        ],
    )
    assert [
        key for key, _ in collect_rows(stored_df.filter(range_filter))
    ] == lookup_keys[:3]


def test_outlier_date_does_not_widen_range_filter(spark):
    days_df = spark.range(19_000, 20_000).select(
        date_from_unix_date(col("id").cast("int")).alias("day")
    )
    lookup_df = days_df.filter(unix_date("day").isin(19_003, 19_990, 19_991))
    assert collect_rows(
        days_df.filter(build_range_filter(lookup_df, "day"))
    ) == collect_rows(lookup_df)
    assert days_df.filter(build_range_filter(lookup_df.limit(0), "day")).isEmpty()


def test_compaction_preserves_table_when_some_versions_do_not_write_it(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_EVERY", 2)
    store = TableStore(spark, output)
    for version_number in range(1, 7):
        with store.update([KEY_VALUE_TABLE]) as update:
            if version_number == 3:
                update.upsert(KEY_VALUE_TABLE, create_key_value_df(spark, [(1, 1)]))
        assert collect_rows(store.read(KEY_VALUE_TABLE)) == (
            [(1, 1)] if version_number >= 3 else []
        )


def test_compaction_preserves_upserts_and_deletes(spark, output, monkeypatch):
    monkeypatch.setattr(keyed, "FOLD_EVERY", 2)
    rng, expected = Random(8), {}
    for _ in range(11):
        upserts = {
            rng.randrange(12): rng.randrange(100) for _ in range(rng.choice([0, 4, 4]))
        }
        deleted_keys = set(rng.sample(range(12), 3))
        with TableStore(spark, output).update([KEY_VALUE_TABLE]) as update:
            deletes_df = create_key_value_df(spark, [(key, 0) for key in deleted_keys])
            update.upsert(
                KEY_VALUE_TABLE, create_key_value_df(spark, upserts.items()), deletes_df
            )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert sorted(
            collect_rows(TableStore(spark, output).read(KEY_VALUE_TABLE))
        ) == sorted(expected.items())

    store = TableStore(spark, output)
    assert [version.number for version in store.needed_versions()] == [8, 10, 11]
    matched_df = store.lookup(KEY_VALUE_TABLE, spark.range(2, 12, 2).toDF("key"))
    assert dict(collect_rows(matched_df)) == {
        key: value for key, value in expected.items() if key in range(2, 12, 2)
    }


def test_update_writes_only_affected_totals(spark, output):
    store = TableStore(spark, output)
    for increments in ([(1, 5), (1, 2), (2, 3), (3, 9)], [(1, 1), (2, -3)]):
        with store.update([KEY_VALUE_TABLE]) as update:
            update.add(
                KEY_VALUE_TABLE,
                create_key_value_df(spark, increments),
                remove_when=col("value") == 0,
            )
    assert sorted(collect_rows(store.read(KEY_VALUE_TABLE))) == [(1, 8), (3, 9)]
    assert (
        spark.read.parquet(
            str(Path(store.needed_versions()[-1].folder) / "values.parquet")
        ).count()
        == 2
    )
