"""Released counts against linear algebra and reference SQL, and the balance of each commune."""

import random

import numpy as np
import pytest

from cohortflow.operators import balance_sql, records_sql, release, release_sql
from cohortflow.plans import jobs, pipelines

from .compare import assert_same, duck, rows_of_spark

CASES = {
    "career_release": (jobs.career_release, release_sql.CAREER_RELEASE_SQL),
    "headcount_balance": (jobs.headcount_balance, balance_sql.HEADCOUNT_BALANCE_SQL),
    "correction_outcomes": (jobs.correction_outcomes, records_sql.CORRECTION_OUTCOMES_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, odd_dir, which, name):
    data = sf_dir if which == "sf0.01" else odd_dir
    job, sql = CASES[name]
    assert_same(job(spark, data), duck(data), sql)


def known_exactly(counts, hidden):
    """Which ``hidden`` places of one year's table follow from the shown ones: the unknowns fixed by the sums."""
    communes, grades = sorted({c for c, _, _ in counts if c is not None}), sorted({g for _, g, _ in counts if g is not None})
    unknown = {(c, g): i for i, (c, g, _) in enumerate(x for j, x in enumerate(counts) if j in hidden)}
    sums = [[(c, g) for g in grades] + [(c, None)] for c in [*communes, None]] + [[(c, g) for c in communes] + [(None, g)] for g in [*grades, None]]
    matrix = np.zeros((len(sums), len(unknown)))
    for row, parts in zip(matrix, sums):
        for place in parts:
            if place in unknown:
                row[unknown[place]] = -1 if place == parts[-1] else 1
    _, values, directions = np.linalg.svd(matrix)
    free = directions[np.count_nonzero(values > 1e-9) :]  # ways to change the unknowns without changing any sum
    order = [i for i in range(len(counts)) if i in hidden]
    return {order[i] for i in range(len(unknown)) if not len(free) or np.abs(free[:, i]).max() < 1e-9}


def check(counts, hidden, smallest=5):
    small = {i for i, (*_, n) in enumerate(counts) if n < smallest}
    assert small <= hidden and not known_exactly(counts, hidden) & small
    for i in hidden - small:
        assert known_exactly(counts, hidden - {i}) & small, counts[i]


def test_withheld_counts_cannot_be_worked_out_and_none_is_withheld_needlessly():
    r = random.Random(1)
    for _ in range(150):
        cells = {(c, g): r.choice([0, 1, 3, 4, 5, 9, 40, 300]) for c in range(r.randrange(1, 7)) for g in range(7, 7 + r.randrange(1, 5))}
        counts = [(c, g, n) for (c, g), n in cells.items() if n]
        for axis in (0, 1):
            for key in {place[axis] for place in cells}:
                total = sum(n for place, n in cells.items() if place[axis] == key)
                counts += [(key, None, total) if axis == 0 else (None, key, total)] * (total > 0)
        counts += [(None, None, sum(cells.values()))] * (sum(cells.values()) > 0)
        check(counts, release.withheld(counts, 5))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_release_shows_exact_counts_and_keeps_its_laws(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf0.01" else odd_dir
    want = {r[:3]: r[3] for r in duck(data).execute(release_sql.GRADE_COUNTS_SQL).fetchall()}
    got = {tuple(r)[:3]: r.tot for r in jobs.safe_headcount_release(spark, data).collect()}
    assert got.keys() == want.keys() and all(n in (None, want[k]) for k, n in got.items())
    for year in {k[0] for k in got}:
        places = [k for k in got if k[0] == year]
        check([(c, g, want[y, c, g]) for y, c, g in places], {i for i, k in enumerate(places) if got[k] is None})


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parts_of_the_balance_add_up(spark, sf_dir, odd_dir, which):
    for r in jobs.headcount_balance(spark, sf_dir if which == "sf0.01" else odd_dir).collect():
        assert r.opening + r.moved_in + r.from_primary + r.entered - r.moved_out - r.finished - r.gone == r.closing


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_student_records_match_sql_and_stay(spark, sf_dir, odd_dir, scratch, which):
    data = sf_dir if which == "sf0.01" else odd_dir
    for _ in range(2):
        assert_same(pipelines.student_year_record(spark, data, output_root=scratch), duck(data), records_sql.STUDENT_YEAR_RECORD_SQL)


def test_every_outcome_of_a_correction(spark):
    registers = spark.createDataFrame(
        [("primary", 2020, i, None if i == 3 else 7, "France", 21, None) for i in (1, 2, 3, 3, 4)] + [("primary", 2020, 4, 7, "france", 21, None)],
        "register string, school_year_start int, ele_id long, com_id int, pays_res string, grade_code int, loaded_at timestamp",
    )
    sent = [(1, 1, "delete", None, None, None, 5), (2, 9, "delete", None, None, None, 5), (3, 2, "upsert", 7, "France", 21, 5),
            (4, 3, "upsert", None, "France", 21, 5), (5, 4, "upsert", 7, "France", 21, 5), (6, 8, "upsert", 7, None, 21, 5),
            (7, 2, "delete", None, None, None, 5), (8, 2, "upsert", 1, None, 22, 4)]
    rows = [(i, "primary", 2020, student, com, text, code, action, at) for i, student, action, com, text, code, at in [*sent, sent[0]]]
    feed = spark.createDataFrame(rows, "correction_id long, register string, school_year_start int, ele_id long, com_id int, pays_res string, "
                                 "grade_code int, action string, recorded_at int")
    from cohortflow.operators.records import correction_outcomes

    got = {r.correction_id: (r.outcome, r.register_rows) for r in correction_outcomes(registers, feed).collect()}
    assert got == {1: ("deleted", 1), 2: ("nothing_to_delete", 0), 3: ("superseded", 1), 4: ("unchanged", 2), 5: ("changed", 2),
                   6: ("inserted", 0), 7: ("deleted", 1), 8: ("superseded", 1)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dossiers_hold_every_row_once(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf0.01" else odd_dir
    dossiers = jobs.student_dossier(spark, data).collect()
    con = duck(data)
    tables = ("primary_enrolment", "secondary_enrolment", "register_corrections")
    assert sum(x.copies for r in dossiers for x in r.records) == sum(
        con.execute(f"SELECT COUNT(ele_id) FROM {t}").fetchone()[0] for t in tables
    )
    assert len({r.ele_id for r in dossiers}) == len(dossiers)
    for r in dossiers[:500]:
        keys = [tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) if not hasattr(v, "year") else (True, v) for v in x) for x in r.records]
        assert keys == sorted(keys) and len(set(keys)) == len(keys)


def test_dossiers_count_equal_rows_and_keep_missing_values(spark):
    from cohortflow.operators.records import student_dossier

    held = [("primary", 2020, 1, 7, "France", 21, 3), ("primary", 2020, 1, 7, "france", 21, 3), ("secondary", None, 1, None, None, None, None), ("primary", 2020, None, 7, "France", 21, 3)]
    registers = spark.createDataFrame(held * 3 + held[:1], "register string, school_year_start int, ele_id long, com_id int, pays_res string, grade_code int, loaded_at int")
    sent = [(5, "primary", 2020, 1, 7, "France", 21, "upsert", 3), (None, None, None, 2, None, None, None, None, None)]
    feed = spark.createDataFrame(sent * 2, "correction_id long, register string, school_year_start int, ele_id long, com_id int, pays_res string, "
                                 "grade_code int, action string, recorded_at int")
    got = {r.ele_id: [tuple(x) for x in r.records] for r in student_dossier(registers, feed).collect()}
    assert got == {
        1: [(None, "register", "secondary", None, None, None, None, None, None, 3), (3, "correction", "primary", 2020, 7, "France", 21, "upsert", 5, 2),
            (3, "register", "primary", 2020, 7, "France", 21, None, None, 4), (3, "register", "primary", 2020, 7, "france", 21, None, None, 3)],
        2: [(None, "correction", None, None, None, None, None, None, None, 2)],
    }
    assert student_dossier(registers.limit(0), feed.limit(0)).count() == 0
