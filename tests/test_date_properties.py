"""The lenient date rule against a plain Python reading of the same rule."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions.clean import lenient_date

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def python_reading(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})([ T]\d{1,2}:\d{2}.*)?", text, flags=re.DOTALL)
    if m and "\n" not in text:
        y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    elif re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text):
        mo, d, y = (int(x) for x in text.split("/"))
    elif m := re.fullmatch(r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", text):
        if m.group(2).upper() not in MONTHS:
            return None
        d, mo, y = int(m.group(1)), MONTHS.index(m.group(2).upper()) + 1, int(m.group(3))
    else:
        return None
    try:
        return dt.date(y, mo, d) if y >= 1 else None
    except ValueError:
        return None


numbers = st.integers(min_value=0, max_value=40)
years = st.integers(min_value=1, max_value=2999)
texts = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m}-{d}", years, numbers, numbers),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d} {m % 24:02d}:{d % 60:02d}:00", years, numbers, numbers),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}T{m % 24}:{d % 60:02d}", years, numbers, numbers),
    st.builds(lambda y, m, d: f"{m}/{d}/{y:04d}", years, numbers, numbers),
    st.builds(lambda y, mon, d, up: f"{d:02d}-{mon.upper() if up else mon.title()}-{y:04d}", years, st.sampled_from(MONTHS + ["ABC"]), numbers, st.booleans()),
    st.builds(lambda y, m, d: f"{y:04d}{m:02d}{d:02d}", years, numbers, numbers),
    st.text(alphabet="0123456789-/: TJANabc", max_size=14),
)

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(texts, min_size=50, max_size=200))
def test_lenient_date_agrees_with_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(lenient_date(F.col("t"))).collect()]
    assert got == [python_reading(t) for t in batch]
