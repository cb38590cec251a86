"""What changes from month to month, and what to expect next: acceptance by
state, age profiles of districts, and a forecast of cards.

Every report first reduces the table to one row per place and day, month or age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolstat.functions import pct
from enrolstat.operators.joins import broadcast_if_small
from enrolstat.session import materialize

FORECAST_DAYS = 28
# Weeks to take the mean over, and earlier periods on which to find out how many suit.
WEEKS_TO_TRY = (1, 2, 4, 8, 16)
PAST_CHECKS = 6


def _month(day: str = "reg_date") -> Column:
    return F.trunc(day, "month").alias("month")


def _with_previous(by_month: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each row's values and those of the calendar month before as ``previous_*``;
    rows that only the earlier month has are there too, with nulls."""
    before = by_month.select(*keys, F.add_months("month", 1).alias("month"),
                             *[F.col(v).alias(f"previous_{v}") for v in values])
    return by_month.join(before, [*keys, "month"], "full")


def acceptance_change_by_state(e: DataFrame) -> DataFrame:
    """Per month and state, its part in the change of overall acceptance.

    ``rate_effect`` is what the state's own acceptance changed, at its mean share of
    applications; ``mix_effect`` what its share changed, at its mean distance from
    the overall acceptance.  Over all states they add up to the whole change.  A
    state without applications in one of the months keeps its percentage.
    """
    by_state = materialize(e.groupBy(_month(), "state").agg(
        F.sum("generated").alias("g"), F.sum(F.col("generated") + F.col("rejected")).alias("n")).where("n > 0"), "monthly-states")
    overall = by_state.groupBy("month").agg(F.sum("g").alias("all_g"), F.sum("n").alias("all_n"))
    months = _with_previous(overall, [], ["all_g", "all_n"]).where("all_n > 0 AND previous_all_n > 0")
    pairs = _with_previous(by_state, ["state"], ["g", "n"]).join(broadcast_if_small(months), "month")

    now, before = pct("g", "n"), pct("previous_g", "previous_n")
    p, q = F.coalesce(now, before), F.coalesce(before, now)
    share = F.coalesce("n", F.lit(0)) / F.col("all_n")
    previous_share = F.coalesce("previous_n", F.lit(0)) / F.col("previous_all_n")
    overall_mean = (pct("all_g", "all_n") + pct("previous_all_g", "previous_all_n")) / 2
    return pairs.select("month", "state", now.alias("acceptance_pct"), before.alias("previous_pct"),
                        ((share + previous_share) / 2 * (p - q)).alias("rate_effect"),
                        ((share - previous_share) * ((p + q) / 2 - overall_mean)).alias("mix_effect"))


ACCEPTANCE_CHANGE_BY_STATE_SQL = """
WITH s AS (SELECT date_trunc('month', reg_date)::DATE AS month, state, sum(generated) AS g, sum(generated + rejected) AS n
           FROM enrolment_counts GROUP BY 1, 2 HAVING sum(generated + rejected) > 0),
o AS (SELECT month, 100 * sum(g) / sum(n) AS p, sum(n) AS n FROM s GROUP BY 1),
pairs AS (SELECT a.month, b.month AS earlier, a.p AS p1, b.p AS p0, a.n AS n1, b.n AS n0
          FROM o a JOIN o b ON b.month = a.month - INTERVAL 1 MONTH),
x AS (SELECT pairs.*, st.state, a.g / a.n * 100 AS acceptance_pct, b.g / b.n * 100 AS previous_pct,
             coalesce(a.n, 0) / n1 AS s1, coalesce(b.n, 0) / n0 AS s0
      FROM pairs CROSS JOIN (SELECT DISTINCT state FROM s) st
      LEFT JOIN s a ON a.month = pairs.month AND a.state = st.state
      LEFT JOIN s b ON b.month = pairs.earlier AND b.state = st.state
      WHERE a.n IS NOT NULL OR b.n IS NOT NULL)
SELECT month, state, acceptance_pct, previous_pct,
       (s1 + s0) / 2 * (coalesce(acceptance_pct, previous_pct) - coalesce(previous_pct, acceptance_pct)) AS rate_effect,
       (s1 - s0) * ((coalesce(acceptance_pct, previous_pct) + coalesce(previous_pct, acceptance_pct)) / 2 - (p1 + p0) / 2)
         AS mix_effect
FROM x
"""


def district_age_profile_drift(e: DataFrame) -> DataFrame:
    """Per district and month, by how many years the ages of its applicants moved.

    That is the area between the cumulative shares of the two months: the least
    average distance in years that turns one distribution into the other.  Between
    two ages that occur, the shares stay as they are.  Rows without an age are left out.
    """
    district = ["state", "district"]
    by_age = e.where("age IS NOT NULL").groupBy(*district, _month(), "age").agg(
        F.sum(F.col("generated") + F.col("rejected")).alias("n"))
    ages = materialize(by_age, "monthly-ages")
    totals = ages.groupBy(*district, "month").agg(F.sum("n").alias("applicants")).where("applicants > 0")
    both = _with_previous(totals, district, ["applicants"]).where("applicants IS NOT NULL AND previous_applicants IS NOT NULL")
    pairs = _with_previous(ages, [*district, "age"], ["n"]).join(both, [*district, "month"])

    by_year = Window.partitionBy(*district, "month").orderBy("age")
    reached = [F.sum(F.coalesce(n, F.lit(0))).over(by_year) / F.col(total)
               for n, total in (("n", "applicants"), ("previous_n", "previous_applicants"))]
    years = F.lead("age").over(by_year) - F.col("age")
    gaps = pairs.withColumn("_area", F.coalesce(F.abs(reached[0] - reached[1]) * years, F.lit(0.0)))
    return gaps.groupBy(*district, "month", "applicants", "previous_applicants").agg(F.sum("_area").alias("drift_years"))


DISTRICT_AGE_PROFILE_DRIFT_SQL = """
WITH a AS (SELECT state, district, date_trunc('month', reg_date)::DATE AS month, age, sum(generated + rejected) AS n
           FROM enrolment_counts WHERE age IS NOT NULL GROUP BY ALL),
t AS (SELECT state, district, month, sum(n) AS n FROM a GROUP BY ALL HAVING sum(n) > 0),
pairs AS (SELECT x.state, x.district, x.month, x.n AS n1, y.n AS n0
          FROM t x JOIN t y ON x.state = y.state AND x.district = y.district AND y.month = x.month - INTERVAL 1 MONTH),
years AS (SELECT unnest(generate_series((SELECT min(age) FROM a), (SELECT max(age) FROM a))) AS age),
f AS (SELECT p.*, y.age, coalesce(u.n, 0) / p.n1 - coalesce(w.n, 0) / p.n0 AS d
      FROM pairs p CROSS JOIN years y
      LEFT JOIN a u ON u.state = p.state AND u.district = p.district AND u.month = p.month AND u.age = y.age
      LEFT JOIN a w ON w.state = p.state AND w.district = p.district AND w.month = p.month - INTERVAL 1 MONTH AND w.age = y.age),
c AS (SELECT *, sum(d) OVER (PARTITION BY state, district, month ORDER BY age) AS gap FROM f)
SELECT state, district, month, n1::BIGINT AS applicants, n0::BIGINT AS previous_applicants, sum(abs(gap)) AS drift_years
FROM c GROUP BY ALL
"""


def _weekly_means(daily: DataFrame, cuts: Column, first: Column) -> DataFrame:
    """For each of the days ``cuts``, state and weekday: mean cards a day over some
    numbers of weeks that end with that day.  ``method`` says how many weeks, and
    whether the mean is that of the weekday or of all days.  Days without cards
    count as 0."""
    ago = F.datediff("cut", "day")
    uses = [F.struct(F.lit(own).alias("own"), weekday.alias("weekday"), F.lit(weight).alias("weight")) for own, weekday, weight in
            [(True, F.pmod(ago, F.lit(7)), 1.0), *[(False, F.lit(d), 1 / 7) for d in range(7)]]]
    counted = F.col("generated") * F.col("weight")
    sums = (daily.select("*", F.explode(cuts).alias("cut")).where("day <= cut")
            .select("state", "cut", "generated", ago.alias("ago"), F.inline(F.array(*uses)))
            .groupBy("state", "cut", "own", "weekday")
            .agg(*[F.sum(F.when(F.col("ago") < 7 * w, counted).otherwise(0)).alias(f"_{w}") for w in WEEKS_TO_TRY]))
    known = F.greatest(F.floor((F.datediff("cut", first) + 1) / 7), F.lit(1))
    means = [F.struct(F.struct(F.lit(w).alias("weeks"), F.col("own").alias("own")).alias("method"),
                      (F.col(f"_{w}") / F.least(F.lit(w), known)).alias("mean")) for w in WEEKS_TO_TRY]
    return sums.select("state", "cut", "weekday", F.inline(F.array(*means)))


def state_card_forecast(e: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Cards expected in every state for the ``days`` after the last enrolment day,
    and for as many days up to it, to compare with what was generated.

    The forecast is the mean of the last weeks, for each weekday or for all days.
    Which of them, and how many weeks, is decided by forecasts for earlier periods of
    the same length: the method with the least squared error, and repeating the last
    week is one of them.  What is forecast for a period never rests on that period or
    later ones.
    """
    daily = materialize(e.where("reg_date IS NOT NULL").groupBy("state", F.col("reg_date").alias("day"))
                        .agg(F.sum("generated").alias("generated")), "daily-cards")
    first, last = (F.lit(day).cast("date") for day in daily.agg(F.min("day"), F.max("day")).first())
    # Period k ends k times ``days`` before the last day; period -1 lies ahead.
    periods = F.sequence(F.lit(-1), F.lit(PAST_CHECKS))
    cut = F.date_sub(last, (F.col("period") + 1) * days)
    means = _weekly_means(daily, F.transform(periods, lambda k: F.date_sub(last, (k + 1) * days)), first)
    methods = [F.struct(F.lit(w).alias("weeks"), F.lit(own).alias("own")) for w in WEEKS_TO_TRY for own in (True, False)]
    asked = (daily.select("state").distinct().select("state", F.explode(periods).alias("period"))
             .select("state", "period", cut.alias("cut"), F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_ahead"))
             .select("state", "period", "cut", F.date_add("cut", F.col("_ahead")).alias("day"),
                     F.pmod(-F.col("_ahead"), F.lit(7)).alias("weekday"),
                     F.explode(F.array(*methods)).alias("method")))
    tried = materialize(
        asked.join(means, ["state", "cut", "weekday", "method"], "left").join(daily, ["state", "day"], "left")
        .select("state", "period", "day", "method", F.greatest(F.coalesce("mean", F.lit(0.0)), F.lit(0.0)).alias("forecast"),
                F.when(F.col("period") >= 0, F.coalesce("generated", F.lit(0))).alias("generated"),
                (F.col("day") >= first).alias("_known")), "card-forecasts")

    # The errors of a period count for later ones only.
    later = F.explode(F.filter(F.array(F.lit(-1), F.lit(0)), lambda k: k < F.col("period"))).alias("for_period")
    errors = tried.where("period >= 0").select("method", later, F.when(
        F.col("_known"), (F.col("forecast") - F.col("generated")) ** 2).otherwise(0.0).alias("error"))
    best = (errors.groupBy("for_period", "method").agg(F.sum("error").alias("error")).groupBy("for_period")
            .agg(F.min_by("method", F.struct("error", "method")).alias("method")).withColumnRenamed("for_period", "period"))
    return tried.join(F.broadcast(best), ["period", "method"]).select("state", "day", "generated", "forecast")
