"""Tables for auditors and the public: agencies that reject more than expected, a
random sample of issued cards, and totals without small groups of people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolstat.operators.buckets import ages_of, in_buckets
from enrolstat.operators.joins import broadcast_if_small
from enrolstat.plans.quality import dedupe_enrolment_rows
from enrolstat.schema import ENROLMENT_COLUMNS
from enrolstat.session import materialize

# Parts that the rows of a state are dealt into to number its cards.
NUMBERING_PARTS = 4096


def agency_rejections_vs_expected(e: DataFrame, buckets: int = 10) -> DataFrame:
    """Each agency's rejections, and those expected from whom it served.

    Applicants are alike who share state, gender code and age bucket.  The expected
    number is what the agency would reject if it rejected each kind of applicant as
    often as all agencies together do.  Rows without an age are left out.
    """
    kind = ["state", "gender", "bucket"]
    ages = materialize(ages_of(e, ["private_agency", "state", "gender"]), "agency-ages")
    served = in_buckets(ages, buckets).groupBy("private_agency", *kind).agg(
        F.sum(F.col("g") + F.col("r")).alias("n"), F.sum("r").alias("r"))
    usual = served.groupBy(*kind).agg(F.sum("n").alias("_n"), F.sum("r").alias("_r"))
    due = F.coalesce(F.try_divide(F.col("n") * F.col("_r"), F.col("_n")), F.lit(0.0))
    return (served.join(broadcast_if_small(usual), kind).groupBy("private_agency")
            .agg(F.sum("n").alias("applications"), F.sum("r").alias("rejected"), F.sum(due).alias("expected"))
            .where("applications > 0").withColumn("ratio", F.try_divide("rejected", "expected")))


AGENCY_REJECTIONS_VS_EXPECTED_SQL = """
WITH b AS (SELECT min(age) AS lo, ceil((max(age) - min(age)) / 10)::BIGINT AS w FROM enrolment_counts),
c AS (SELECT private_agency, state, gender, sum(generated + rejected) AS n, sum(rejected) AS r,
             CASE WHEN w = 0 THEN 1 ELSE greatest(1, ceil((age - lo) / w)) END AS bucket
      FROM enrolment_counts, b WHERE age IS NOT NULL GROUP BY ALL),
u AS (SELECT state, gender, bucket, sum(r) / nullif(sum(n), 0) AS rate FROM c GROUP BY ALL),
a AS (SELECT private_agency, sum(n)::BIGINT AS applications, sum(r)::BIGINT AS rejected, sum(n * coalesce(rate, 0)) AS expected
      FROM c JOIN u USING (state, gender, bucket) GROUP BY 1)
SELECT *, rejected / nullif(expected, 0) AS ratio FROM a WHERE applications > 0
"""


def card_audit_sample(e: DataFrame, cards_per_state: int = 1000, seed: int = 42) -> DataFrame:
    """A random sample of every state's cards, as the rows that they belong to.

    The rows of a state are put in an order that depends on ``seed`` and their
    contents alone, and their cards are numbered through.  From a random start,
    every so-manieth card is drawn, so each has the same chance, whatever the size
    of its row, and none is drawn twice.  ``sampled_cards`` is the number of a row's
    cards drawn, copies taken together, and ``weight`` the number of cards that each
    stands for.  A state with fewer cards gives all.

    No state is numbered by one task: its rows are dealt into parts, and the cards of
    the parts before it give the first number of each.  Parts without a drawn card are
    not numbered.
    """
    order = F.xxhash64(F.lit(seed), *ENROLMENT_COLUMNS)
    rows = materialize(
        dedupe_enrolment_rows(e.where("generated > 0"))
        .select(*ENROLMENT_COLUMNS, (F.col("generated") * F.col("copies")).alias("_cards"))
        .withColumn("_order", order).withColumn("_part", F.pmod("_order", F.lit(NUMBERING_PARTS))), "cards")
    parts = rows.groupBy("state", "_part").agg(F.sum("_cards").alias("_in_part"))
    state, before = Window.partitionBy("state"), Window.partitionBy("state").orderBy("_part")
    drawn, start = F.least(F.lit(cards_per_state), F.col("_all")), F.pmod(F.xxhash64(F.lit(seed), "_state"), F.col("_all"))

    def drawn_among_first(cards):   # the whole part of (cards * drawn - start) / all, rounded up
        return F.floor((cards * drawn - start + F.col("_all") - 1) / F.col("_all"))

    def drawn_among_last(cards, end):
        return drawn_among_first(end) - drawn_among_first(end - cards)

    starts = parts.select(
        F.col("state").alias("_state"), F.col("_part").alias("_of"), F.sum("_in_part").over(state).alias("_all"),
        "_in_part", F.sum("_in_part").over(before).alias("_part_end"))
    starts = broadcast_if_small(materialize(
        starts.where(drawn_among_last(F.col("_in_part"), F.col("_part_end")) > 0)
        .select("_state", "_of", "_all", (F.col("_part_end") - F.col("_in_part")).alias("_start")), "card-numbers"))

    in_part = Window.partitionBy("state", "_part").orderBy("_order", *ENROLMENT_COLUMNS)
    numbered = rows.join(starts, F.col("state").eqNullSafe(F.col("_state")) & (F.col("_part") == F.col("_of"))).withColumn(
        "_end", F.col("_start") + F.sum("_cards").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
    sampled = drawn_among_last(F.col("_cards"), F.col("_end"))
    return numbered.withColumn("sampled_cards", sampled).where("sampled_cards > 0").select(
        *ENROLMENT_COLUMNS, "sampled_cards", (F.col("_all") / drawn).alias("weight"))


def public_release_table(e: DataFrame, min_applicants: int = 10) -> DataFrame:
    """Totals by month, gender and place, of groups of at least ``min_applicants``.

    Smaller groups of a district are put together; if that is still too few, those
    of a state are, and then those of all states.  What stays too small is withheld.
    Places that a row does not tell apart are null.
    """
    places, fixed = ["state", "district", "sub_district"], ["month", "gender"]
    group = materialize(e.groupBy(F.trunc("reg_date", "month").alias("month"), "gender", *places).agg(
        F.sum("generated").alias("generated"), F.sum("rejected").alias("rejected")), "release-groups")
    enough, released = F.col("generated") + F.col("rejected") >= min_applicants, []
    named = F.col("sub_district").isNotNull()
    for depth in (2, 1, 0, None):
        released.append(group.where(enough & named))
        if depth is None:
            break
        group = group.where(~(enough & named)).groupBy(*fixed, *places[:depth]).agg(
            F.sum("generated").alias("generated"), F.sum("rejected").alias("rejected"))
        group = group.select(*fixed, *places[:depth], *[F.lit(None).cast("string").alias(p) for p in places[depth:]],
                             "generated", "rejected")
        named = F.lit(True)
    return reduce(DataFrame.unionByName, released).select(*fixed, *places, "generated", "rejected")


PUBLIC_RELEASE_TABLE_SQL = """
WITH g3 AS (SELECT date_trunc('month', reg_date)::DATE AS month, gender, state, district, sub_district,
                   sum(generated) AS g, sum(rejected) AS r FROM enrolment_counts GROUP BY ALL),
ok3 AS (SELECT * FROM g3 WHERE sub_district IS NOT NULL AND g + r >= 10),
g2 AS (SELECT month, gender, state, district, sum(g) AS g, sum(r) AS r FROM g3
       WHERE sub_district IS NULL OR g + r < 10 GROUP BY ALL),
g1 AS (SELECT month, gender, state, sum(g) AS g, sum(r) AS r FROM g2 WHERE g + r < 10 GROUP BY ALL),
g0 AS (SELECT month, gender, sum(g) AS g, sum(r) AS r FROM g1 WHERE g + r < 10 GROUP BY ALL)
SELECT month, gender, state, district, sub_district, g::BIGINT AS generated, r::BIGINT AS rejected FROM ok3
UNION ALL SELECT month, gender, state, district, NULL, g::BIGINT, r::BIGINT FROM g2 WHERE g + r >= 10
UNION ALL SELECT month, gender, state, NULL, NULL, g::BIGINT, r::BIGINT FROM g1 WHERE g + r >= 10
UNION ALL SELECT month, gender, NULL, NULL, NULL, g::BIGINT, r::BIGINT FROM g0 WHERE g + r >= 10
"""
