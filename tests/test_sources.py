"""File listing, landing, scans, lineage and header checks on small trees the tests
write themselves. The file contents are made up for the tests."""

import os

import pytest
from salesmart.sources.files import compare_trees, land_files, list_files
from salesmart.sources.lake import Lake

STORES_CSV = ('StoreID,StoreName,City,State,Region\n'
              '1,"Oak, Ash ""Flagship""",  port ,north,NORTH\n'
              '2,"Line\nBreak",\tbay,south,\n'
              '1,"Oak, Ash ""Flagship""",  port ,north,NORTH\n')


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "src"
    (root / "stores").mkdir(parents=True)
    (root / "stores" / "stores.csv").write_text(STORES_CSV)
    (root / "products").mkdir()
    (root / "products" / "p.json").write_text(
        '[\n  {"ProductID": 1, "Price": 5.5, "UpdatedDate": "2026-01-01 00:00:00"},\n'
        '  {"ProductID": null, "Price": 2.0, "UpdatedDate": null}\n]\n')
    (root / "deep" / "er").mkdir(parents=True)
    (root / "deep" / "er" / "x.csv").write_text("a\n1\n")
    (root / "deep" / "empty.csv").write_text("")
    (root / "deep" / ".hidden.csv").write_text("a\n")
    (root / "deep" / "_tmp.csv").write_text("a\n")
    return str(root)


def test_list_files_skips_empty_and_hidden(spark, tree):
    rows = {r.rel_path: r.length for r in list_files(spark, tree).collect()}
    assert set(rows) == {"stores/stores.csv", "products/p.json", "deep/er/x.csv"}
    assert rows["stores/stores.csv"] == len(STORES_CSV.encode())


def test_land_files_overwrites_and_never_deletes(spark, tree, tmp_path):
    raw = tmp_path / "raw"
    (raw / "stores").mkdir(parents=True)
    (raw / "stores" / "stores.csv").write_text("old")
    (raw / "stale.csv").write_text("keep me")
    manifest = list_files(spark, tree)
    land_files(manifest, tree, str(raw))
    land_files(manifest, tree, str(raw))
    got = {r.rel_path: r.same_as_source for r in compare_trees(spark, tree, str(raw)).collect()}
    assert got == {"stores/stores.csv": True, "products/p.json": True, "deep/er/x.csv": True,
                   "stale.csv": False}
    assert (raw / "stale.csv").read_text() == "keep me"


def test_table_overwrite_replaces_schema(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), prefix="ow_")
    lake.write(spark.createDataFrame([(1, "a", "N")], "StoreID long, StoreName string, "
                                                      "Region string"), "silver", "stores")
    back = lake.write(spark.createDataFrame([(1, "a", 2)], "StoreID long, StoreName string, "
                                                           "RowCount long"), "silver", "stores")
    assert back.columns == ["StoreID", "StoreName", "RowCount"]
    assert back.count() == 1
    assert os.path.isdir(lake.path("silver", "stores"))


def test_file_uris_land_like_paths(spark, tree, tmp_path):
    raw = tmp_path / "raw-uri"
    manifest = list_files(spark, f"file:{tree}")
    land_files(manifest, f"file:{tree}", f"file://{raw}")
    got = {r.rel_path: r.same_as_source for r in
           compare_trees(spark, f"file:{tree}", f"file:{raw}").collect()}
    assert got == {"stores/stores.csv": True, "products/p.json": True, "deep/er/x.csv": True}


def test_hex_keys_take_half_their_length_on_disk(spark, tmp_path):
    keys = spark.range(20_000).selectExpr("sha2(cast(id AS string), 256) AS k").coalesce(1)
    Lake(spark, str(tmp_path), prefix="packed_").write(keys, "gold", "hex_keys")
    size = sum(f.stat().st_size for f in (tmp_path / "gold" / "hex_keys").glob("*.parquet"))
    assert size < 0.6 * 64 * 20_000
