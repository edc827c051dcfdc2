"""Story picking, markers, map layers and batched keyword requests."""

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from postlens.sources import sinks


def _posts(spark):
    # Made-up clustered posts (k = 4) for the keyword "rain".
    rows = [(1, "Rain again", 0, 1.0, 2.0), (2, "rain rain rain", 1, 3.0, 4.0), (3, "dry today", 1, 5.0, 6.0),
            (4, "late train", 2, 7.0, 8.0)]
    return spark.createDataFrame(rows, "id long, text string, cluster int, lon double, lat double")


def test_map_layer_round_trip(spark):
    # Made-up markers with quotes, a newline and non-ASCII text in the popup.
    rows = [(1, 10.5, -3.25, "red", 'say "hi",\nthere ☔ {Cluster:1}'), (2, None, None, "blue", "no point")]
    markers = spark.createDataFrame(rows, "id long, lat double, lon double, color string, popup string")
    path = os.path.join(tempfile.mkdtemp(prefix="layer-"), "layer")
    back = sinks.sink_map_layer(spark, markers, path).collect()
    assert [tuple(r) for r in back] == [(1, -3.25, 10.5, "red", 'say "hi",\nthere ☔ {Cluster:1}')]


def test_many_terms_split_into_passes(spark):
    from postlens.functions.matching import match_terms

    # Made-up texts and terms.
    texts = spark.createDataFrame([(1, "abc def"), (2, "xyz")], "id long, text string")
    terms = spark.createDataFrame([("abc",), ("def",), ("xy",), ("q",), ("bc d",)], "term string")
    one = sorted(tuple(r) for r in match_terms(spark, texts, terms, "id").collect())
    many = sorted(tuple(r) for r in match_terms(spark, texts, terms, "id", terms_per_pass=2).collect())
    assert one == many == [(1, "abc"), (1, "bc d"), (1, "def"), (2, "xy")]


def test_matching_unicode_terms(spark):
    from postlens.functions.matching import match_terms

    # Made-up texts with curly quotes, emoji and accents.
    texts = spark.createDataFrame([(1, "I’m here 🔥🔥"), (2, "I'm here"), (3, "café"), (4, None)], "id long, text string")
    terms = spark.createDataFrame([("I’m",), ("I'm",), ("🔥",), ("é",), ("",), (None,)], "term string")
    got = sorted(tuple(r) for r in match_terms(spark, texts, terms, "id").collect())
    assert got == [(1, "I’m"), (1, "🔥"), (2, "I'm"), (3, "é")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=12)), st.floats(-180, 180), st.floats(-90, 90)),
                min_size=1, max_size=8))
def test_map_layer_round_trip_on_generated_markers(spark, markers):
    import os
    import tempfile

    from postlens.sources import sinks

    # Made-up markers with arbitrary popup text.
    rows = [(i, lat, lon, "blue", popup) for i, (popup, lon, lat) in enumerate(markers)]
    df = spark.createDataFrame(rows, "id long, lat double, lon double, color string, popup string")
    back = sinks.sink_map_layer(spark, df, os.path.join(tempfile.mkdtemp(prefix="layer-"), "l")).collect()
    assert sorted(tuple(r) for r in back) == sorted((i, lon, lat, "blue", p) for i, (p, lon, lat) in enumerate(markers))


def test_matching_skips_passes_without_terms(spark):
    from postlens.functions.matching import match_terms

    texts = spark.createDataFrame([(i, f"see t{i}.") for i in range(50)], "id long, text string")
    terms = spark.createDataFrame([(f"t{i}.",) for i in range(50)], "term string")
    assert match_terms(spark, texts, terms, "id", terms_per_pass=3).count() == 50


def test_counts_of_matches_do_not_grow_with_the_posts(spark):
    from postlens.functions.matching import _counts, count_matches

    # Made-up posts: ever more of them, with the same two terms.
    def batches(n):
        import pyarrow as pa

        for _ in range(n):
            yield pa.RecordBatch.from_arrays([pa.array(["rain and sun"] * 100), pa.array([[0, i % 3] for i in range(100)])], names=["text", "places"])

    pairs = [("", 0), ("rain", 0), ("rain", 1), ("sun", 1)]
    for n in (1, 20):
        out = [r for part in _counts(batches(n), pairs) for r in part.to_pylist()]
        assert len(out) == 8 and sum(r["n"] for r in out) == 400 * n
    texts = spark.createDataFrame([("ab", [0]), ("b", [1]), (None, [1])], "text string, places array<int>")
    wanted = spark.createDataFrame([("a", 0), ("b", 0), ("", 0), (None, 0), ("q", 0)], "term string, split int")
    for terms_per_pass in (1, 100):
        got = sorted(tuple(r) for r in count_matches(spark, texts, wanted, terms_per_pass).collect())
        assert got == [("", 0, 0, 1), ("", 0, 1, 1), ("a", 0, 0, 1), ("b", 0, 0, 1), ("b", 0, 1, 1)]
