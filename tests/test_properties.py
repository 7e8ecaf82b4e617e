"""Properties of the cleaning operators on generated tables."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tablesmith.operators import cleaning
from tests.compare import rows_of

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)),
                          st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b", "", "ß"])),
                          st.one_of(st.none(), st.integers(-1000, 1000))),
                min_size=0, max_size=40)
SCHEMA = "k INT, s STRING, n INT"


@settings(max_examples=12, deadline=None)
@given(ROWS)
def test_fills_keep_rows_and_values(spark_session_for_property, rows):
    df = spark_session_for_property.createDataFrame(rows, SCHEMA)
    for out in (cleaning.fill_zero(df), cleaning.fill_mean(df), cleaning.fill_mode(df, ["s", "n"])):
        got = out.collect()
        assert len(got) == len(rows)
        for before, after in zip(rows, got):
            for i, v in enumerate(before):
                if v is not None:
                    assert after[i] == v


@settings(max_examples=12, deadline=None)
@given(ROWS)
def test_dedup_and_standardize_are_idempotent(spark_session_for_property, rows):
    df = spark_session_for_property.createDataFrame(rows, SCHEMA)
    once = cleaning.deduplicate(df, ["k", "s"])
    assert once.count() == len({(r[0], r[1]) for r in rows})
    assert rows_of(cleaning.deduplicate(once, ["k", "s"])) == rows_of(once)
    for op in ("UPPERCASE", "LOWERCASE", "TRIM", "REMOVE_SPECIAL_CHARS"):
        one = cleaning.standardize(df, "s", op)
        assert rows_of(cleaning.standardize(one, "s", op)) == rows_of(one)
