"""Inputs that landed tables rarely hold: null feeds, NaN, trailing text, many changed windows."""

import pytest
from pyspark.sql import functions as F

from tickwise.functions.payloads import decode_record
from tickwise.functions.schemas import ASSETS, MESSAGE_SCHEMA
from tickwise.operators import decode
from tickwise.operators.health import round_summaries
from tickwise.operators.panels import exchange_market_share, fill_board
from tickwise.sources.store import read_store, write_batch
from tickwise.sources.tables import SCHEMAS
from tickwise.streaming.window_stream import print_windows


@pytest.mark.parametrize(("payload", "id"), [
    ('{"id":"a"}', "a"), ('{"id":"a"} {"id":"b"}', None), ('{"id":"a"}}', None), ('{"id":"a"} x}', None),
    ('{"id":"a}","meta":{"x":{}}} ', "a}"), ('{"id":"a"', None),
    ('{"meta":{"id":"x"},"id":5}', None), ('{"id":NaN}', None), ('{"id":"5"}', "5"), ('{"id":"[x"}', "[x"),
    ('{"id":"\\"q"}', '"q')])
def test_only_one_complete_object_decodes(spark, payload, id):
    row = spark.createDataFrame([(payload,)], "t string").select(decode_record(F.col("t"), ASSETS).alias("r")).first()
    assert row.r["id"] == id


@pytest.mark.parametrize(("payload", "reason"), [
    ('{"id":"a"}', None), ('{"id":"7"}', None), ('{"id":"a"} {"id":"b"}', "malformed"), ('{"id":"a"}}', "malformed"),
    ('{"meta":{"id":"x"},"id":5}', "no_key"), ("", "empty")])
def test_reasons_for_quarantine(spark, payload, reason):
    message = spark.createDataFrame([("t", 0, 0, None, 0, None, payload.encode())], MESSAGE_SCHEMA)
    assert decode.classify_messages(message, ASSETS).first().reason == reason


def _log(spark, *calls):
    return spark.createDataFrame([(i, feed, "u", None, None, 200, body) for i, feed, body in calls], SCHEMAS["poll_log"])


def test_a_null_feed_is_no_success(spark):
    log = spark.createDataFrame([(1, None, "u", None, None, 200, '{"data": [{"id": "a"}]}')], SCHEMAS["poll_log"])
    row = round_summaries(log).first()
    assert (row.exchanges_ok, row.assets_ok) == (False, False)


def test_filling_keeps_nan(spark):
    board = spark.createDataFrame([(None, None), ("x", float("nan")), ("y", 2.0)], "name string, percentTotalVolume double")
    filled = fill_board(board)
    assert [str(r[1]) for r in filled.collect()] == ["0.0", "nan", "2.0"]
    assert [r.name for r in exchange_market_share(filled).collect()] == ["y"]


def test_batches_of_one_second_get_different_ids(spark, scratch_dir):
    for batch_id in range(4):
        write_batch(spark.range(30), batch_id, f"{scratch_dir}/store")
    ids = [r[0] for r in read_store(spark, f"{scratch_dir}/store", "_id string").collect()]
    assert len(set(ids)) == 120 and {len(i) for i in ids} == {24}


def test_every_changed_window_is_printed(spark, capsys):
    print_windows(spark.range(1000, 1075), 3)
    assert len(capsys.readouterr().out.splitlines()) == 76
