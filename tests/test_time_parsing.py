"""Property test of time-text parsing against Python's calendar rules.

The strings are generated for the test: valid times, out-of-range fields,
wrong separators and junk.
"""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.functions import instant, is_malformed, wallclock

SHAPE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?$")


def expected(text):
    """Python's answer: the zoneless datetime, or None when not a valid time."""
    if text is None:
        return None
    m = SHAPE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(8) or "").ljust(6, "0")
    try:
        return dt.datetime(y, mo, d, h, mi, s, int(frac or 0))
    except ValueError:
        return None


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


near_valid = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}",
    st.sampled_from(["2024", "2025", "2100", "1999"]),
    _two(0, 13),
    _two(0, 32),
    st.sampled_from([" ", "T", "  ", "t", "_"]),
    _two(0, 25),
    _two(0, 61),
    _two(0, 61),
    st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=8).map(lambda f: "." + f), st.just(".")),
)
junk = st.one_of(st.none(), st.sampled_from(["", " ", "N/A", "null", "00/00/0000"]), st.text(max_size=25))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(near_valid, junk), min_size=200, max_size=400))
def test_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", wallclock("t").alias("w"), instant("t").alias("u"), is_malformed("t").alias("bad")).collect()
    for r in rows:
        want = expected(texts[r.i])
        assert r.w == want, (texts[r.i], r.w, want)
        assert (r.u is None) == (want is None)
        assert r.bad == (texts[r.i] is not None and want is None)
