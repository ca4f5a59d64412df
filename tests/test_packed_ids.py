"""Test that ID packing is lossless for any string. All test IDs are synthetic."""

from pyspark.sql import functions as F

from ordermart.operators.categories import categorical_columns, mark_categorical
from ordermart.operators.packed_ids import pack_ids, unpack_ids
from ordermart.sources.parquet import write_table
from tests.support import assert_rows_equal

SAMPLE_IDS = [
    "0f" * 16,
    "0F" * 16,
    "",
    "0",
    "00",
    "a",
    "0a",
    "61",
    "0161",
    "abc\n",
    "\0a",
    "é",
    None,
]


def test_packed_ids_round_trip_without_collisions(spark):
    ids = spark.createDataFrame(
        [(raw_id, raw_id) for raw_id in SAMPLE_IDS], "id string, text string"
    )
    packed = pack_ids(ids, "id")
    assert packed.select("id").distinct().count() == len(SAMPLE_IDS)
    assert_rows_equal(packed.filter(F.col("id").isNull()), [(None, None)])
    assert_rows_equal(unpack_ids(packed, "id"), zip(SAMPLE_IDS, SAMPLE_IDS))


def test_hex_id_packs_to_half_length_plus_one_byte(spark):
    ids = spark.range(50).select(F.md5(F.col("id").cast("string")).alias("id"))
    assert_rows_equal(pack_ids(ids, "id").select(F.length("id")).distinct(), [(17,)])


def test_partitioned_write_preserves_string_ids_and_categorical_metadata(
    spark, tmp_path
):
    rows = [(raw_id, "ab") for raw_id in SAMPLE_IDS]
    df = spark.createDataFrame(rows, "order_id string, shop_id string")
    write_table(
        mark_categorical(df, ["order_id"]), str(tmp_path / "table"), ["shop_id"]
    )
    stored = spark.read.parquet(str(tmp_path / "table"))
    assert_rows_equal(stored, rows)
    assert categorical_columns(stored) == ["order_id"]
