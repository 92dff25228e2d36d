"""Random frames decoded by Spark against a plain-Python statement of the rules.

All frames are generated for the test; none is real feed data.
"""

import datetime as dt
import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tickfeatures.operators import decode

TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z")
DECIMAL_RE = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def expected_outcome(value):
    """(outcome, reason, ticker, epoch micros, price) by the decoding rules."""
    if value is None:
        return ("skip", None, None, None, None)
    try:
        obj = json.loads(value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return ("reject", "malformed_json", None, None, None)
    if not isinstance(obj, dict):
        return ("reject", "malformed_json", None, None, None)
    t = obj.get("type")
    if not isinstance(t, str):
        return ("reject", "missing_type", None, None, None)
    if t.lower() != "ticker":
        return ("skip", None, None, None, None)
    tm = obj.get("time")
    us = None
    if isinstance(tm, str) and TIME_RE.fullmatch(tm):
        date, rest = tm[:-1].split("T")
        whole, _, frac = rest.partition(".")
        try:
            base = dt.datetime.fromisoformat(f"{date}T{whole}+00:00")
            us = int(base.timestamp()) * 1_000_000 + int((frac + "000000")[:6])
        except ValueError:
            us = None
    if us is None:
        return ("reject", "bad_time", None, None, None)
    p = obj.get("price")
    text = p if isinstance(p, str) else (repr(float(p)) if isinstance(p, (int, float)) and not isinstance(p, bool) else None)
    price = None
    if text is not None and DECIMAL_RE.fullmatch(text):
        import numpy as np

        f = float(np.float32(text))
        price = f if math.isfinite(f) else None
    if price is None:
        return ("reject", "bad_price", None, None, None)
    if obj.get("product_id") is None:
        return ("reject", "missing_product", None, None, None)
    return ("tick", None, str(obj["product_id"]).strip().lower(), us, price)


times = st.sampled_from([
    "2024-03-04T00:00:00.255896Z", "2024-03-04T23:59:59Z", "2024-03-04T00:00:10.123456789Z", "2024-03-04",
    "2024-03-04T00:00:00", "2024-02-30T00:00:00Z", "2024-03-04T00:00:00.5Z", "nope", 17,
])
prices = st.one_of(
    st.sampled_from(["2000.5", "0.00000000", "abc", "NaN", "inf", "-inf", "", " 1", "1e3", "-0.25", ".5", "5."]),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 4)),
    st.just(None),
)
types = st.sampled_from(["ticker", "TICKER", "Ticker", "heartbeat", "subscriptions", 5, None, ["ticker"]])
products = st.sampled_from(["ETH-USD", " btc-usd ", "ÉTH-€", None])


@st.composite
def frame(draw):
    obj = {}
    for key, strat in (("type", types), ("time", times), ("price", prices), ("product_id", products)):
        if draw(st.booleans()) or key == "type":
            v = draw(strat)
            if v is not None or draw(st.booleans()):
                obj[key] = v
    if draw(st.booleans()):
        obj["extra"] = draw(st.text(max_size=30))
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none"] * 6 + ["truncate", "trail", "array", "quotes", "blank", "null", "nan"]))
    if damage == "truncate":
        text = text[: max(1, len(text) // 2)]
    elif damage == "trail":
        text = text + "}x"
    elif damage == "array":
        text = "[" + text + "]"
    elif damage == "quotes":
        text = text.replace('"', "'")
    elif damage == "blank":
        text = draw(st.sampled_from(["", "  ", "\t"]))
    elif damage == "null":
        text = draw(st.sampled_from(["null", "3", '"x"', None]))
    elif damage == "nan" and "price" in obj:
        text = json.dumps({**obj, "price": 0}).replace('"price": 0', '"price": NaN')
    return text


@settings(max_examples=10, deadline=None)
@given(st.lists(frame(), min_size=1, max_size=60))
def test_random_frames_follow_the_rules(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "frame_id bigint, value string")
    got = {}
    for r in decode.classify_frames(df).collect():
        us = None if r.ts is None else int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        got[r.frame_id] = (r.outcome, r.reason, r.ticker, us, r.price)
    for i, v in enumerate(values):
        want = expected_outcome(v)
        g = got[i]
        assert g[:3] == want[:3], (v, g, want)
        if want[0] == "tick":
            assert abs(g[3] - want[3]) <= 1, (v, g, want)
            assert g[4] == want[4], (v, g, want)
