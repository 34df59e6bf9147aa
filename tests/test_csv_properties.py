"""Property test: any field list encoded as a CSV line splits back into the same fields."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starledger.sources import delivery_csv

from . import plain_parsers as plain

# Field text drawn from characters that matter to the format, plus ordinary ones.
FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\\N1.-é')), max_size=8)
FIELD = st.one_of(st.none(), FIELD_TEXT)


def encode(fields, quote_all: bool) -> str:
    out = []
    for f in fields:
        if f is None:
            out.append("\\N")
        elif quote_all or f == "\\N" or any(c in f for c in ',"') or f.startswith('"'):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


LINES = st.lists(
    st.tuples(st.lists(FIELD, min_size=1, max_size=9), st.booleans(), st.booleans()), min_size=1, max_size=60
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_encoded_fields_split_back(spark, cases):
    rows = []
    for i, (fields, quote_all, crlf) in enumerate(cases):
        line = encode(fields, quote_all) + ("\r" if crlf else "")
        rows.append((i, line, fields))
    df = spark.createDataFrame([(i, line) for i, line, _ in rows], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", delivery_csv.split_fields("line").alias("f")).collect()}
    for i, line, fields in rows:
        assert got[i] == fields, (line, got[i], fields)
        assert plain.split_line(line) == fields
