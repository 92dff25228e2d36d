"""Decoding rules on hand-written frames (all frames are made up for the test)."""

import datetime as dt

import pytest

from tickfeatures.operators import decode

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASE = '{"type": "ticker", "product_id": "ETH-USD", "time": "2024-01-01T00:00:10.123456Z", "price": "2000.5"}'

FRAMES = [
    (1, BASE, "tick"),
    (2, BASE.replace('"ticker"', '"TICKER"'), "tick"),
    (3, BASE.replace("10.123456Z", "10.123456789Z"), "tick"),
    (4, BASE.replace('"2000.5"', "2000.5"), "tick"),
    (5, BASE[:-1] + ', "extra": {"deep": [1, "ü"]}}', "tick"),
    (6, BASE.replace('"ETH-USD"', '"  eth-usd "'), "tick"),
    (7, '{"type":"subscriptions","channels":[]}', None),
    (8, None, None),
    (9, BASE[:40], "malformed_json"),
    (10, BASE.replace('"', "'"), "malformed_json"),
    (11, "[" + BASE + "]", "malformed_json"),
    (12, "", "malformed_json"),
    (13, "   ", "malformed_json"),
    (14, "null", "malformed_json"),
    (15, BASE + "garbage", "malformed_json"),
    (16, BASE + BASE, "malformed_json"),
    (17, '{"product_id": "ETH-USD", "price": "1"}', "missing_type"),
    (18, '{"type": 5, "price": "1"}', "missing_type"),
    (19, BASE.replace('"2024-01-01T00:00:10.123456Z"', '"2024-01-01"'), "bad_time"),
    (20, '{"type": "ticker", "product_id": "ETH-USD", "price": "1"}', "bad_time"),
    (21, BASE.replace('"2000.5"', '"abc"'), "bad_price"),
    (22, BASE.replace('"2000.5"', '"inf"'), "bad_price"),
    (23, BASE.replace('"2000.5"', '"NaN"'), "bad_price"),
    (24, '{"type": "ticker", "product_id": "ETH-USD", "time": "2024-01-01T00:00:10Z"}', "bad_price"),
    (25, BASE.replace('"2000.5"', "NaN"), "malformed_json"),
    (26, '{"type": "ticker", "time": "2024-01-01T00:00:10Z", "price": "1"}', "missing_product"),
    (27, '{"type": "heartbeat"}', None),
    (28, '{}', "missing_type"),
    (29, BASE.replace('"2000.5"', '"0.00000000"'), "tick"),
    (30, '{"type": "ticker", "product_id": "X", "time": "2024-01-01T00:00:10Z", "price": "abc"}', "bad_price"),
    (31, BASE + "]", "malformed_json"),
    (32, BASE + "] junk", "malformed_json"),
    (33, BASE + "],[1", "malformed_json"),
    (34, BASE.replace('123456Z"', '123456Z\\n"'), "bad_time"),
    (35, BASE.replace('"2000.5"', '"2000.5\\n"'), "bad_price"),
]


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame([(i, v) for i, v, _ in FRAMES], "frame_id bigint, value string")


def test_each_frame_gets_its_outcome(frames):
    got = {r.frame_id: r for r in decode.classify_frames(frames).collect()}
    for fid, _, want in FRAMES:
        r = got[fid]
        if want == "tick":
            assert r.outcome == "tick", fid
        elif want is None:
            assert r.outcome == "skip", fid
        else:
            assert (r.outcome, r.reason) == ("reject", want), fid


def test_tick_fields(frames):
    ticks = {r.frame_id: r for r in decode.decode_ticks(frames).collect()}
    want_ts = T0 + dt.timedelta(seconds=10, microseconds=123456)
    for fid in (1, 2, 3, 4, 5, 6):
        r = ticks[fid]
        assert r.ticker == "eth-usd"
        assert r.ts.replace(tzinfo=dt.timezone.utc) == want_ts
        assert r.price == pytest.approx(2000.5)
    assert ticks[29].price == 0.0


def test_copies_decode_once(spark):
    df = spark.createDataFrame([(1, BASE), (1, BASE), (2, "null"), (2, "null")], "frame_id bigint, value string")
    assert decode.decode_ticks(df).count() == 1
    assert decode.rejected_frames(df).count() == 1
    assert decode.redelivered_frames(df).count() == 2


def test_message_types_fold_case(spark):
    df = spark.createDataFrame(
        [(1, '{"type":"TICKER"}'), (2, '{"type":"ticker"}'), (3, '{"type":7}'), (4, "junk"), (5, None)],
        "frame_id bigint, value string",
    )
    got = {r.msg_type: r.frames for r in decode.message_type_counts(df).collect()}
    assert got == {"ticker": 2, None: 1}


def test_select_products(spark, frames):
    ticks = decode.decode_ticks(frames)
    assert decode.select_products(ticks, [" eth-USD "]).count() == 7
    assert decode.select_products(ticks, []).count() == 0
