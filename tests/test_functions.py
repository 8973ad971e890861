"""Column functions on literal inputs."""

from fractions import Fraction

from pyspark.sql import functions as F

from cohortflow.functions import cycle_to_grade, fold_text, resolve_residence, round_half_away


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_known_commune_id_is_kept(spark):
    got = one(spark, resolve_residence("c", "p"), "c int, p string", [(10, "France"), (3, None), (0, "Belgique")])
    assert got == [10, 3, 0]


def test_residence_text_is_folded_but_not_trimmed(spark):
    texts = ["LUXEMBÔURG", "France", "allemagne", "Bélgique", "Bélgique", " France", "Germany", "", None,
             "luxembourg ", "Lëtzebuerg"]
    got = one(spark, resolve_residence("c", "p"), "c int, p string", [(None, t) for t in texts])
    assert got == [0, 1, 2, 3, 3, 4, 4, 4, 4, 4, 4]


def test_fold_text(spark):
    got = one(spark, fold_text("p"), "p string", [("ÀÉÎÕÜ çñ",), ("Ałlemagne",), ("é",), (None,)])
    assert got == ["aeiou cn", "allemagne", "e", None]


def test_cycle_to_grade(spark):
    codes = [21, 22, 29, 31, 32, 39, 41, 42, 49, 11, None]
    got = one(spark, cycle_to_grade("c"), "c int", [(c,) for c in codes])
    assert got == [1, 2, 2, 3, 4, 4, 5, 6, 6, 11, None]


def test_round_half_away_is_exact(spark):
    scale = 6
    values = [Fraction(5, 2), Fraction(-5, 2), Fraction(4, 3) + Fraction(3, 2) - Fraction(4, 3), Fraction(7, 6),
              Fraction(-7, 6), Fraction(21, 2), Fraction(0)]
    scaled = [(int(v * scale),) for v in values]
    got = one(spark, round_half_away(F.col("s"), scale), "s long", scaled)
    assert got == [3, -3, 2, 1, -1, 11, 0]
