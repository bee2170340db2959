"""Tests for table storage, the feature and model stores, and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast.plans.common import load_models_and_features, get_or_build_feature_store
from shelfcast.plans.features import build_feature_table, serving_snapshot
from shelfcast.plans.panel import temporal_split
from shelfcast.settings import DEFAULTS
from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import new_scratch_path, get_scratch_dir
from shelfcast.sources.tables import Table
from shelfcast.stores.models import ModelStore
from tests import shop
from tests.faults import stopped_before_commit


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_supports_full_and_partition_overwrite(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id % 3").replace(
        spark.range(6), owner="planning"
    )
    table.replace_partitions(table.read([1]).selectExpr("id + 30 AS id"))
    assert ids(table.read()) == [0, 2, 3, 5, 31, 34] and ids(
        table.read(version=1)
    ) == list(range(6))
    assert table.changed_since(1) == ["1"] and table.has(owner="planning")
    table.replace(spark.range(0))
    assert ids(table.read()) == [] and not table.has(owner="planning")


def test_append_new_skips_existing_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id % 2")
    for batch_df in (spark.range(3), spark.range(5), spark.range(5)):
        table.append_new(batch_df, "id")
    assert ids(table.read()) == list(range(5))


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfcast.sources.tables.MAX_FOLDERS", 3)
    table = Table(spark, str(tmp_path), "id > 0")
    for version in range(9):
        assert table.version() == version
        assert len(table.append(spark.range(version, version + 1)).folders()) <= 4
    assert ids(table.read()) == list(range(9))


def test_interrupted_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/plan")
    with stopped_before_commit("plan"):
        table.replace(spark.range(1))
    with pytest.raises(FileNotFoundError, match="no complete table"):
        table.read()
    with stopped_before_commit("plan", after=1):
        table.replace(spark.range(2)).replace(spark.range(9))
    assert ids(table.read()) == [0, 1] and len(table.stale_folders()) == 2


def test_staged_write_is_visible_only_after_commit_and_fails_on_conflict(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path)).replace(spark.range(1))
    commit_first = table.stage(spark.range(2))
    commit_second = table.stage(spark.range(3))
    assert ids(table.read()) == [0]
    assert ids(commit_first(owner="planning").read()) == [0, 1] and table.has(
        owner="planning"
    )
    with pytest.raises(FileExistsError):
        commit_second()


def test_second_writer_cannot_overwrite_commit_file(spark, tmp_path):
    files.publish_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_each_split_can_be_read_independently(spark, shop_dir, tmp_path):
    temporal_split(spark, shop_dir, tmp_path)
    valid1_df = Table(spark, f"{tmp_path}/splits/valid1").read()
    assert valid1_df.count() == 28 * len(shop.SERIES) and all(
        "valid1" in path for path in valid1_df.inputFiles()
    )


@pytest.mark.parametrize("part", ["dictionary", "series"])
def test_interrupted_rebuild_preserves_previous_feature_store(
    spark, shop_dir, tmp_path, part
):
    store = get_or_build_feature_store(
        Inputs(spark, shop_dir), tmp_path / "out", DEFAULTS.features, indexed=True
    )
    original_identity = store.identity()
    selections = set(store.selections().collect())
    assert Table(spark, f"{tmp_path}/out/features/selections").version() == 1

    tea_sales = {
        key: history
        for key, history in shop.make_sales_histories().items()
        if key == ("S_2", "tea")
    }
    subset_dir = shop.write(
        tmp_path / "in", sales_wide=shop.make_sales_table(tea_sales)
    )
    with stopped_before_commit(part):
        get_or_build_feature_store(
            Inputs(spark, subset_dir), tmp_path / "out", DEFAULTS.features, indexed=True
        )
    assert store.identity() == original_identity and store.load().series.count() == len(
        shop.SERIES
    )
    assert store.load().dictionary.first_labels("cat_id") == ["FOOD", "HOME"]
    assert set(store.selections().collect()) == selections


def test_missing_global_model_raises_clear_error(spark, shop_dir, tmp_path):
    store = ModelStore(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="no global model"):
        store.load()
    models, features = load_models_and_features(Inputs(spark, shop_dir), DEFAULTS)
    with pytest.raises(ValueError, match="global model is missing"):
        store.save(models, features).save(models.only(1, 2), features).load()
    assert store.dictionary().first_labels("cat_id") == ["FOOD", "HOME"]
    with pytest.raises(FileNotFoundError, match="saved_models is missing"):
        serving_snapshot(spark, shop.write(tmp_path / "in", saved_models=None))


def test_scratch_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_scratch_dir(session)
