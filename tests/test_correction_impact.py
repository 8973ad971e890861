"""The forecast change caused by the correction feed, recomputed from two separate runs."""

from cohortflow.config import DEFAULT_CONFIG
from cohortflow.operators import audits as au
from cohortflow.operators import corrections as cr
from cohortflow.plans import forecast as fc
from cohortflow.plans import jobs
from cohortflow.sources import Registers, read_table


def _totals(df):
    return {(r.com_id, y): r[str(y)] for r in df.collect() for y in DEFAULT_CONFIG.forecast_years}


def test_impact_pairs_the_two_forecasts(spark, sf_dir):
    r = Registers.load(spark, sf_dir)
    winners = cr.winning_corrections(read_table(spark, sf_dir, "register_corrections"))
    corrected = cr.apply_corrections(au.tagged_registers(r.primary, r.secondary), winners)
    before = _totals(fc.flow_model(r.primary, r.secondary).totals)
    after = _totals(
        fc.flow_model(cr.native_register(corrected, "primary"), cr.native_register(corrected, "secondary")).totals
    )
    got = {
        (x.com_id, x.school_year_start): (x.forecast, x.corrected_forecast, x.change)
        for x in jobs.correction_forecast_impact(spark, sf_dir).collect()
    }
    want = {}
    for key in set(before) | set(after):
        b, a = before.get(key), after.get(key)
        want[key] = (b, a, None if a is None or b is None else a - b)
    assert got == want
    assert any(change not in (0, None) for _, _, change in got.values())
