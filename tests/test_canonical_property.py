"""canonical_iri on generated IRIs against a plain-Python percent-decoder (one Spark job per example batch)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mediaflow.functions.iri import canonical_iri
from tests.brute import canonical

_PIECES = st.one_of(
    st.sampled_from(["%C3%A9", "%E2%82%AC", "%2B", "%25", "+", "%", "%G1", "%FF", "%C3", "%e2%82%ac", "_", "é", "�"]),
    st.text(alphabet="abcXYZ019-_.()'", min_size=1, max_size=4),
)
_IRIS = st.lists(st.lists(_PIECES, min_size=1, max_size=6).map(lambda p: "http://kb.example/resource/" + "".join(p)),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(_IRIS)
def test_canonical_iri_matches_python(spark, iris):
    rows = spark.createDataFrame([(i,) for i in iris], "v string").select("v", canonical_iri(F.col("v")).alias("c"))
    got = {r.v: r.c for r in rows.collect()}
    assert got == {i: canonical(i) for i in iris}
