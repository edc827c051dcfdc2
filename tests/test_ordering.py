"""Running sums in blocks equal a plain running sum per group."""

from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.operators.ordering import running_sum

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.integers(-5, 5)),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.sampled_from([1, 3, 7, 1000]), st.booleans())
def test_running_sum_matches_python(spark, rows, block, inclusive):
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    got = {(r["g"], r["pos"]): r["s"] for r in
           running_sum(df, ["g"], "pos", "v", "s", inclusive=inclusive, block=block).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        total = 0
        for _, pos, v in sorted(r for r in rows if r[0] == g):
            if inclusive:
                total += v
                expected[(g, pos)] = total
            else:
                expected[(g, pos)] = total
                total += v
    assert got == expected
