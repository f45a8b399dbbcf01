"""Property tests over generated rows: idempotent cleaning, complete counts, complete splits."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter import rules
from blotter.functions import cleaning as c
from blotter.operators import relational as r

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(
    st.none(),
    st.sampled_from(list(rules.STOP_PLACEHOLDERS) + list(rules.STOP_RACE_RECODE) + list(rules.STOP_PATROL_BOROUGH_RECODE)),
    st.text(alphabet="ABNY (/)#", max_size=6),
)


@SETTINGS
@given(rows=st.lists(st.tuples(values, values, values), min_size=1, max_size=40))
def test_stop_cleaning_steps_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "race string, boro string, flag string")

    def clean(d):
        d = c.recode(d, ["race"], rules.STOP_RACE_RECODE)
        d = c.recode(d, ["boro"], rules.STOP_PATROL_BOROUGH_RECODE)
        d = c.nullify_sentinels(d, rules.STOP_PLACEHOLDERS)
        return c.normalize_flags(d, ["flag"])

    once = clean(df)
    twice = clean(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y", "z", None])),
                     min_size=1, max_size=60))
def test_cross_tab_cells_add_up_to_rows(spark, rows):
    df = spark.createDataFrame(rows, "t string, b string")
    cells = r.dense_counts(r.count_by(df, ["t", "b"]), "t", "b").collect()
    assert sum(x["count"] for x in cells) == len(rows)
    ts, bs = {t for t, _ in rows}, {b for _, b in rows}
    assert len(cells) == len(ts) * len(bs)
