"""Property tests: UTC text and decimal parsing against Python's own implementations."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketstream.functions.json import json_value, parse_frame
from marketstream.functions.time import MAX_RENDERABLE_MS, MIN_RENDERABLE_MS, epoch_ms_to_iso, utc_day

EPOCH = dt.datetime(1970, 1, 1)


def _python_iso(ms):
    t = EPOCH + dt.timedelta(milliseconds=ms)
    return f"{t.year:04d}-{t.month:02d}-{t.day:02d}T{t.hour:02d}:{t.minute:02d}:{t.second:02d}.{t.microsecond // 1000:03d}Z"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=MIN_RENDERABLE_MS, max_value=MAX_RENDERABLE_MS), min_size=50, max_size=200))
def test_iso_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = [(r[0], r[1]) for r in df.select(epoch_ms_to_iso("ms"), utc_day("ms")).collect()]
    assert got == [(_python_iso(v), _python_iso(v)[:10]) for v in values]


decimal_text = st.builds(
    lambda sign, whole, frac: f"{sign}{whole}.{frac}",
    st.sampled_from(["", "-"]),
    st.integers(min_value=0, max_value=10**12),
    st.text(alphabet="0123456789", min_size=1, max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(decimal_text, min_size=20, max_size=100))
def test_decimal_strings_parse_to_the_nearest_double(spark, texts):
    df = spark.createDataFrame([(f'{{"p":"{t}","n":{t}}}',) for t in texts], "value string")
    doc = parse_frame("value")
    got = df.select(json_value(doc, "$.p", "decimal"), json_value(doc, "$.n", "decimal")).collect()
    assert [(r[0], r[1]) for r in got] == [(float(t), float(t)) for t in texts]
