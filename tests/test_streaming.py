"""The landing streams land exactly what a batch read of the log gives, once per message."""

import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import events as ev
from tessera.session import DATA_NOW
from tessera.streaming import dedup
from tessera.streaming.events import landed_rows, validation
from tessera.streaming.messages import parse_messages

KEY = ["_topic", "_partition", "_offset", "event_id", "event_type", "event_ts", "source", "_event_id",
       "_event_type", "_source", "event_date", "event_hour", "correlation_id"]


def _rows(df):
    return Counter(tuple(r) for r in df.select(*KEY).collect())


def test_stream_equals_batch(spark, data_root):
    data = f"{data_root}/odd"
    streamed = ev.event_landing_stream(spark, data)
    batch = landed_rows(parse_messages(ev.raw_messages(spark, data)))
    assert _rows(streamed) == _rows(batch)
    payloads = {r._offset: r.payload for r in streamed.select("_offset", "payload").collect()}
    assert all(p is None or isinstance(json.loads(p), (dict, list, str, int, float)) for p in payloads.values())


def test_restart_loses_and_repeats_nothing(spark, data_root):
    data = f"{data_root}/odd"
    restarted = ev.event_landing_restart(spark, data)
    batch = landed_rows(parse_messages(ev.raw_messages(spark, data)))
    assert _rows(restarted) == _rows(batch)


def test_validated_landing_masks_and_rejects(spark, data_root):
    data = f"{data_root}/odd"
    landed = ev.event_landing_validated(spark, data)
    checked = validation(parse_messages(ev.raw_messages(spark, data)))
    valid = landed_rows(checked.where("is_valid"))
    assert _rows(landed) == _rows(valid)
    for r in landed.where(F.col("_topic") == "clientes").select("payload").collect():
        cpf = json.loads(r.payload).get("cpf")
        assert cpf is None or cpf.startswith("***.***.***-")


def test_stream_dedup_matches_brute_force(spark, data_root):
    data = f"{data_root}/odd"
    got = ev.stream_event_dedup(spark, data).toPandas()
    msgs = parse_messages(ev.raw_messages(spark, data), DATA_NOW).select(
        *dedup.KEPT_COLUMNS, "timestamp").toPandas()
    keyed = msgs[msgs.event_id.notna() & (msgs.event_id != "")]
    best = keyed.sort_values(["timestamp", "partition", "offset", "path"]).groupby(["topic", "event_id"]).head(1)
    want = set(best.path) | set(msgs[~msgs.index.isin(keyed.index)].path)
    assert Counter(got.path) == Counter(want)


def _log(spark, n):
    """Made-up order messages, one per second."""
    body = F.format_string('{"offset": %d, "value": {"event_id": "e%d", "event_ts": "2026-06-01T00:00:00Z"}}', "id", "id")
    return spark.range(0, n, 1, 1).select(F.format_string("pedidos/partition_0/%012d.json", "id").alias("path"), body.alias("body"),
                                          F.timestamp_seconds("id").alias("_file_modified_at"))
