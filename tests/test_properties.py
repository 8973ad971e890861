"""Properties of the forecast on generated registers.

Registers are drawn by hypothesis from made-up students, communes and
residence texts, including unknown ids, missing communes and copies.
"""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortflow.config import DEFAULT_CONFIG
from cohortflow.operators import flows as fl
from cohortflow.operators import history as hi
from cohortflow.operators import panel as pa
from cohortflow.operators import projection as pr
from cohortflow.plans import forecast as fc

from .test_golden import registers

CODES = ["p11", "p21", "p22", "p29", "p31", "p32", "p39", "p41", "p42", "p49", "p99",
         "s7", "s8", "s9", "s10", "s11", "s12", "s13", "s14"]

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 12)),
    st.sampled_from([10, 20, 41, None]),
    st.sampled_from([None, "France", " France", "BELGIQUE", "Lëtzebuerg", ""]),
    st.integers(2018, 2023),
    st.sampled_from(CODES),
)
tables = st.lists(row, min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _report(spark, rows, partitions=None):
    primary, secondary, communes = registers(spark, rows, [(10, "Alpha"), (20, "Beta")])
    if partitions:
        primary, secondary = primary.repartition(partitions), secondary.repartition(partitions)
    rows = fc.enrolment_report(primary, secondary, communes).collect()
    return sorted(rows, key=lambda r: [(v is None, v) for v in r])  # unknown communes have no name


@SETTINGS
@given(rows=tables, seed=st.integers(0, 1000), partitions=st.integers(1, 5))
def test_row_order_and_partitioning_do_not_matter(spark, rows, seed, partitions):
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    assert _report(spark, shuffled, partitions) == _report(spark, rows)


@SETTINGS
@given(rows=tables)
def test_copies_change_history_only(spark, rows):
    primary, secondary, _ = registers(spark, rows)
    doubled_primary, doubled_secondary, _ = registers(spark, rows + rows)

    def totals(p, s):
        return sorted(fc.flow_model(p, s).totals.collect())

    def history(s):
        return {(r.com_id, r.school_year_start): r.tot for r in hi.headcount_history(s).collect()}

    assert totals(doubled_primary, doubled_secondary) == totals(primary, secondary)
    assert history(doubled_secondary) == {k: 2 * v for k, v in history(secondary).items()}


@SETTINGS
@given(rows=tables)
def test_closed_form_equals_year_by_year_balance(spark, rows):
    primary, secondary, _ = registers(spark, rows)
    cells = fl.event_cells(fl.panel_events(pa.panel_rows(primary, secondary)))
    ladder = pr.grade_ladder(fl.flow_cells(cells, DEFAULT_CONFIG))
    closed = sorted(pr.cohort_projection_scaled(ladder).collect())
    iterative = sorted(pr.cohort_projection_iterative_scaled(ladder).collect())
    assert closed == iterative
