"""The forecast pipeline on small hand-built registers with values worked out by hand.

Student ids, communes and residence texts are made up for the tests.
"""

import datetime as dt

import pytest

from cohortflow.config import DEFAULT_CONFIG
from cohortflow.operators import flows as fl
from cohortflow.operators import history as hi
from cohortflow.operators import panel as pa
from cohortflow.operators import projection as pr
from cohortflow.plans import forecast as fc
from cohortflow.sources import COMMUNES_SCHEMA, PRIMARY_SCHEMA, SECONDARY_SCHEMA

LOADED = dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc)


def registers(spark, rows, communes=()):
    """rows: (ele_id, commune id, pays_res, year, 'pNN' or 'sN')."""
    prim, sec = [], []
    for ele, com, pays, year, code in rows:
        if code.startswith("p"):
            prim.append((year, ele, com, pays, int(code[1:]), LOADED))
        else:
            sec.append((year, ele, com, pays, int(code[1:]), LOADED))
    return (
        spark.createDataFrame(prim, PRIMARY_SCHEMA),
        spark.createDataFrame(sec, SECONDARY_SCHEMA),
        spark.createDataFrame(list(communes), COMMUNES_SCHEMA),
    )


GOLDEN_ROWS = [
    (1, 10, None, 2020, "p41"), (1, 10, None, 2021, "p42"), (1, 10, None, 2022, "p49"), (1, 10, None, 2023, "s7"),
    (2, 10, None, 2020, "s7"), (2, 10, None, 2021, "s7"), (2, 10, None, 2022, "s8"), (2, 10, None, 2023, "s8"),
    (3, 10, None, 2023, "p42"),
    (4, 10, None, 2022, "s7"), (4, 10, None, 2023, "s8"),
    (5, 10, None, 2023, "s7"), (5, 10, None, 2023, "s7"),
    (6, 10, None, 2023, "s7"),
    (7, 10, None, 2020, "s7"), (7, 10, None, 2021, "s8"),
    (8, 10, None, 2020, "s7"), (8, 10, None, 2021, "s8"), (8, 10, None, 2022, "s9"), (8, 10, None, 2023, "s10"),
    (9, 10, None, 2023, "s11"),
    (10, 10, None, 2018, "s13"),
    (11, 10, None, 2023, "p11"),
    (12, None, "FRÂNCE", 2023, "s7"),
    (13, None, " France", 2023, "s13"),
    (14, 20, None, 2019, "s9"),
    (15, 30, None, 2023, "s12"),
    (16, 40, None, 2020, "s7"), (17, 40, None, 2020, "s7"), (18, 40, None, 2020, "s7"),
    (19, 40, None, 2023, "s7"),
]
GOLDEN_COMMUNES = [(1, "Shadowed"), (10, "Alpha"), (20, "Beta"), (40, "Delta")]


@pytest.fixture(scope="module")
def golden(spark):
    return registers(spark, GOLDEN_ROWS, GOLDEN_COMMUNES)


def test_events(golden):
    prim, sec, _ = golden
    cells = fl.event_cells(fl.panel_events(pa.panel_rows(prim, sec)))
    rep = {(r.com_id, r.grade, r.school_year_start): r.number_repeating for r in fl.repeater_counts(cells).collect()}
    arr = {(r.com_id, r.grade, r.school_year_start): r.number_immigrant for r in fl.inflow_counts(cells).collect()}
    dep = {(r.com_id, r.grade, r.school_year_start): r.number_emigrant for r in fl.outflow_counts(cells).collect()}
    assert rep == {(10, 6, 2022): 1, (10, 7, 2021): 1, (10, 8, 2023): 1}
    assert arr == {
        (1, 7, 2023): 1, (4, 13, 2023): 1, (10, 6, 2023): 1, (10, 7, 2022): 1, (10, 7, 2023): 2,
        (10, 11, 2023): 1, (30, 12, 2023): 1, (40, 7, 2023): 1,
    }
    assert dep == {(10, 8, 2021): 1, (40, 7, 2020): 3}


def test_ladder_and_projection(golden):
    prim, sec, _ = golden
    model = fc.flow_model(prim, sec)
    ladder = {
        (r.com_id, r.grade): (r.stock, r.avg_repeating, r.avg_immigrant, r.avg_emigrant)
        for r in pr.grade_ladder_view(model.ladder).collect()
    }
    assert ladder == {
        (1, 7): (1, None, 1.0, None),
        (4, 13): (1, None, 1.0, None),
        (10, 6): (1, 1.0, 1.0, None),
        (10, 7): (3, 1.0, 1.5, None),
        (10, 8): (2, 1.0, None, 1.0),
        (10, 11): (1, None, 1.0, None),
        (30, 12): (1, None, 1.0, None),
        (40, 7): (1, None, 1.0, 3.0),
    }
    stock = {(r.com_id, r.grade): r.tot for r in pr.base_stock(model.flows).collect()}
    assert stock[(10, 10)] == 1 and (10, 10) not in ladder
    proj = {(r.com_id, r.grade): tuple(r)[2:] for r in pr.cohort_projection_view(model.projection).collect()}
    assert proj == {
        (1, 8): (1, 1, 1, 1, 1, 1),
        (4, 14): (1, 1, 1, 1, 1, 1),
        (10, 7): (2.5, 3.5, 3.5, 3.5, 3.5, 3.5),
        (10, 8): (3, 2.5, 3.5, 3.5, 3.5, 3.5),
        (10, 9): (1, 2, 1.5, 2.5, 2.5, 2.5),
        (10, 12): (1, 1, 2, 1.5, 2.5, 2.5),
        (30, 13): (1, 1, 1, 1, 1, 1),
        (40, 8): (-2, -2, -2, -2, -2, -2),
    }


def test_iterative_projection_equals_closed_form(golden):
    prim, sec, _ = golden
    ladder = fc.flow_model(prim, sec).ladder
    closed = sorted(tuple(r) for r in pr.cohort_projection_scaled(ladder).collect())
    iterated = sorted(tuple(r) for r in pr.cohort_projection_iterative_scaled(ladder).collect())
    assert closed == iterated


def test_report(golden):
    prim, sec, com = golden
    report = fc.enrolment_report(prim, sec, com)
    assert report.columns == ["commune", "com_id"] + [str(y) for y in range(2018, 2030)]
    got = sorted((tuple(r) for r in report.collect()), key=lambda r: r[1])
    n = None
    assert got == [
        ("France", 1, n, n, n, n, n, 1, 1, 1, 1, 1, 1, 1),
        ("Alpha", 10, 1, n, 3, 3, 3, 8, 8, 9, 11, 11, 12, 12),
        (n, 30, n, n, n, n, n, 1, 1, 1, 1, 1, 1, 1),
        ("Delta", 40, n, n, 3, n, n, 1, -2, -2, -2, -2, -2, -2),
    ]


def test_fused_flows_equal_joined_means(golden):
    prim, sec, _ = golden
    cells = fl.event_cells(fl.panel_events(pa.panel_rows(prim, sec)))
    joined = fl.flow_table_by_joins(
        fl.mean_of_counts(fl.repeater_counts(cells), "number_repeating", "avg_repeating"),
        fl.mean_of_counts(fl.inflow_counts(cells), "number_immigrant", "avg_immigrant"),
        fl.mean_of_counts(fl.outflow_counts(cells), "number_emigrant", "avg_emigrant"),
    )
    fused = fl.flow_table(fl.flow_cells(cells))
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, fused.collect()))


def _events(spark, rows):
    prim, sec, _ = registers(spark, rows)
    cells = fl.event_cells(fl.panel_events(pa.panel_rows(prim, sec)))

    def pick(df, c):
        return {(r.com_id, r.grade, r.school_year_start): r[c] for r in df.collect()}

    return (
        pick(fl.repeater_counts(cells), "number_repeating"),
        pick(fl.inflow_counts(cells), "number_immigrant"),
        pick(fl.outflow_counts(cells), "number_emigrant"),
    )


def test_gap_year_repeats_without_migration(spark):
    rep, arr, dep = _events(spark, [(1, 10, None, 2020, "s7"), (1, 10, None, 2023, "s7")])
    assert rep == {(10, 7, 2023): 1} and arr == {} and dep == {}


def test_repeat_while_moving_is_a_move(spark):
    rep, arr, dep = _events(spark, [(1, 10, None, 2020, "s7"), (1, 20, None, 2021, "s7")])
    assert rep == {}
    assert arr == {(20, 7, 2021): 1}
    assert dep == {(10, 7, 2020): 1, (20, 7, 2021): 1}


def test_same_year_tie_is_broken_by_grade(spark):
    rep, arr, _ = _events(spark, [(1, 10, None, 2022, "s7"), (1, 10, None, 2022, "s8"), (1, 10, None, 2023, "s8")])
    assert rep == {(10, 8, 2023): 1}
    assert arr == {(10, 7, 2022): 1, (10, 8, 2022): 1}


def test_edge_grades_give_no_events(spark):
    rep, arr, dep = _events(spark, [(1, 10, None, 2023, "p21"), (2, 10, None, 2020, "s13")])
    assert (rep, arr, dep) == ({}, {}, {})


def test_null_student_id_repeats_but_never_migrates(spark):
    rep, arr, dep = _events(spark, [(None, 10, None, 2021, "s7"), (None, 10, None, 2022, "s7")])
    assert rep == {(10, 7, 2022): 1} and arr == {} and dep == {}


def test_rows_after_base_year_do_not_change_report(spark):
    prim, sec, com = registers(spark, GOLDEN_ROWS + [(2, 10, None, 2024, "s9"), (20, 10, None, 2024, "s7")],
                               GOLDEN_COMMUNES)
    base = registers(spark, GOLDEN_ROWS, GOLDEN_COMMUNES)
    assert sorted(map(tuple, fc.enrolment_report(prim, sec, com).collect()), key=str) == sorted(
        map(tuple, fc.enrolment_report(*base).collect()), key=str
    )


def test_duplicate_dimension_id_duplicates_rows(spark):
    prim, sec, com = registers(spark, GOLDEN_ROWS, GOLDEN_COMMUNES + [(10, "Alpha 2")])
    names = sorted(r.commune for r in fc.enrolment_report(prim, sec, com).where("com_id = 10").collect())
    assert names == ["Alpha", "Alpha 2"]


def test_bucket_ids_keep_their_label_once(spark):
    prim, sec, com = registers(spark, GOLDEN_ROWS, GOLDEN_COMMUNES + [(1, "Shadowed again")])
    rows = fc.enrolment_report(prim, sec, com).where("com_id = 1").collect()
    assert [r.commune for r in rows] == ["France"]


def test_empty_registers_give_empty_report(spark):
    prim, sec, com = registers(spark, [], GOLDEN_COMMUNES)
    report = fc.enrolment_report(prim, sec, com)
    assert len(report.columns) == 14 and report.count() == 0


def test_history_counts_raw_rows(golden):
    _, sec, _ = golden
    pivot = {r.com_id: tuple(r)[1:] for r in hi.history_pivot(sec).collect()}
    assert pivot[10] == (1, None, 3, 3, 3, 8)
    assert pivot[20] == (None, 1, None, None, None, None)


def test_shifted_years_only_rename_columns(spark):
    shift = 5
    moved = [(e, c, p, y + shift, code) for e, c, p, y, code in GOLDEN_ROWS]
    prim, sec, com = registers(spark, moved, GOLDEN_COMMUNES)
    cfg = DEFAULT_CONFIG.with_base_year(DEFAULT_CONFIG.base_year + shift)
    got = sorted((tuple(r) for r in fc.enrolment_report(prim, sec, com, cfg).collect()), key=lambda r: r[1])
    want = sorted((tuple(r) for r in fc.enrolment_report(*registers(spark, GOLDEN_ROWS, GOLDEN_COMMUNES)).collect()),
                  key=lambda r: r[1])
    assert got == want
