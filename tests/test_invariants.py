"""Property-based tests for dimension invariants after merging arbitrary batches."""

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from dimhist import merge
from tests.helpers import assert_same_rows, day, create_df, collect_tuples
from tests.towns import DIMENSION_SCHEMA, SOURCE_SCHEMA, TOWNS_SPEC

ROW_STRATEGY = st.tuples(
    st.sampled_from(["a", "A", "a ", ""]),
    st.sampled_from(["Ayr", "Ely", "", None]),
    st.sampled_from(["x", None]),
    st.sampled_from([day(0), day(1), None]),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(batches=st.lists(st.lists(ROW_STRATEGY, max_size=12), min_size=3, max_size=3))
def test_merge_preserves_scd2_invariants(spark, batches):
    def merge_batch(target_rows, batch, run_day):
        target_df = create_df(spark, DIMENSION_SCHEMA, target_rows)
        source_df = create_df(spark, SOURCE_SCHEMA, batch)
        return collect_tuples(merge(target_df, source_df, TOWNS_SPEC, day(run_day)))

    history = []
    for run_day, batch in enumerate(batches):
        closed_versions = {row for row in history if not row[-1]}
        history = merge_batch(history, batch, run_day)
        assert closed_versions <= set(history), "closed versions never change"

    for key in {row[0] for batch in batches for row in batch}:
        versions = sorted(
            (row for row in history if row[0] == key), key=lambda row: row[3]
        )
        assert versions[-1][-2:] == (None, True)
        for (_, town, _, _, end, is_current), (
            _,
            next_town,
            _,
            next_start,
            *_,
        ) in pairwise(versions):
            assert (end, is_current) == (next_start, False)
            assert town != next_town
    assert_same_rows(merge_batch(history, batches[-1], len(batches)), history)
