"""The name functions against their plain-Python definitions on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from obslake.functions.columns import path_safe_name, slug_name

# Text mixing the characters the rules are about with arbitrary ones (no-break and other Unicode spaces
# included, which must be kept).
NAMES = st.text(
    alphabet=st.one_of(st.sampled_from(list(" /\\:\t\n\x0b\x0c\r-_  ŵâ")), st.characters(blacklist_categories=("Cs",))),
    max_size=30,
)


@settings(max_examples=1, deadline=None)
@given(st.lists(NAMES, min_size=50, max_size=50))
def test_names_match_their_definitions(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = df.select("name", path_safe_name("name").alias("safe"), slug_name("name").alias("slug")).collect()
    for r in rows:
        assert r.safe == re.sub(r"[/\\:\t\n\x0b\x0c\r ]", "_", r.name)
        assert r.slug == r.name.replace(" ", "_").lower() or r.slug.casefold() == r.name.replace(" ", "_").lower().casefold()
