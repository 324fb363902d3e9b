"""Properties of the text functions over generated inputs.

Each generated list is checked in one Spark job, so few jobs cover many
values.
"""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from offerlens.functions.text import format_category_set, offer_id, parse_category_set

# names may hold commas, ampersands, blanks and apostrophes, but not both
# kinds of quote (set text has no escape for that)
NAME = st.text(alphabet=st.sampled_from(list("abcXYZ ,&'-é®")), min_size=1, max_size=12)
LISTS = st.lists(st.lists(NAME, max_size=5), min_size=1, max_size=30)
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LISTS)
def test_set_text_round_trip(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, c array<string>")
    back = df.select("i", "c", parse_category_set(format_category_set("c")).alias("b"))
    for row in back.collect():
        assert row.b == sorted(set(row.c))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, st.one_of(st.none(), TEXT)), min_size=1, max_size=30))
def test_offer_id_is_sha256_of_utf8(spark, pairs):
    df = spark.createDataFrame(pairs, "offer string, retailer string")
    for row in df.select("offer", "retailer", offer_id("offer", "retailer").alias("id")).collect():
        retailer = row.retailer if row.retailer else "Unknown"
        want = hashlib.sha256(f"{row.offer}-{retailer}".encode("utf-8")).hexdigest()
        assert row.id == want
