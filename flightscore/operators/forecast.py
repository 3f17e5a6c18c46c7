"""What to expect of coming departures: delays and passengers; and whether the daily scores foresaw delays."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightscore.functions.features import DAY, FEATURES, KEY, delay_minutes
from flightscore.functions.ranking import attach_rank_stats
from flightscore.operators.scoring import ROW_ID, with_row_id
from flightscore.operators.totals import passenger_totals
from flightscore.sources.storage import materialize

#: A departure is late when it leaves more than so many minutes after its time.
LATE_MINUTES = 15
#: How much the mean flight says about a coming one, in shares of a flight's bookings.
MEAN_FLIGHT = 0.05


def delay_risk(features: DataFrame, as_of) -> DataFrame:
    """The probability of a late departure for every row from day `as_of` on.

    `features` is the daily feature table. A logistic regression learns from the departed
    flights of the days before, so nothing that happens on the day or later has an influence.
    Missing features take their mean over the past. Should all past flights be late, or none,
    everyone gets that share; without past flights the risk is null.
    """
    day = F.to_date(F.lit(str(as_of)))
    names = [f"_x{i}" for i in range(len(FEATURES))]
    # Long tails would rule a linear model, so values grow with the logarithm of their size.
    scaled = [(F.signum(F.col(c).cast("double")) * F.log1p(F.abs(F.col(c).cast("double")))).alias(n) for c, n in zip(FEATURES, names)]
    rows = features.select(*KEY, (delay_minutes() > LATE_MINUTES).cast("double").alias("label"), *scaled)
    past = materialize(rows.where((F.col(DAY) < day) & F.col("label").isNotNull()))
    coming = rows.where(F.col(DAY) >= day)
    seen = past.agg(F.avg("label").alias("share"), *[F.count(n).alias(n) for n in names]).first()
    if seen["share"] in (None, 0.0, 1.0):
        return coming.select(*KEY, F.lit(seen["share"]).cast("double").alias("delay_risk"))
    known = [n for n in names if seen[n]]
    steps = [Imputer(inputCols=known, outputCols=known), VectorAssembler(inputCols=known, outputCol="_raw"),
             StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
             LogisticRegression(regParam=0.01, maxIter=50)]
    for step in steps:
        model = step.fit(past) if hasattr(step, "fit") else step
        past, coming = model.transform(past), model.transform(coming)
    return coming.select(*KEY, vector_to_array("probability")[1].alias("delay_risk"))


def score_backtest(scored: DataFrame) -> DataFrame:
    """Per day, how well the daily scores foresaw the delays of the flights that departed.

    Precision and recall take class Difficult as the forecast of a late departure. The rank
    correlation is Pearson's over ranks in which equal values share their mean rank; it is
    null if all scores or all delays of the day are equal.
    """
    rows = materialize(with_row_id(scored.select(DAY, "difficulty_score", "difficulty_class", delay_minutes().alias("delay"))
                                   .where(F.col("delay").isNotNull())))
    late, difficult = F.col("delay") > LATE_MINUTES, F.col("difficulty_class") == "Difficult"
    counts = rows.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("departed_flights"), F.count_if(late).alias("late_flights"),
        F.count_if(difficult).alias("difficult_flights"), F.count_if(late & difficult).alias("late_difficult_flights"),
        F.avg(F.when(difficult, F.col("delay"))).alias("difficult_delay"), F.avg(F.when(~difficult, F.col("delay"))).alias("other_delay"))

    def ranked(column: str, name: str) -> DataFrame:
        # Twice the distance of the mean rank from the middle of the day: an exact whole number.
        place = F.expr("2 * n_below + n_equal - n_values").alias(name)
        return attach_rank_stats(rows.select(ROW_ID, DAY, column), [DAY], column, ROW_ID).select(ROW_ID, DAY, place)

    pairs = ranked("difficulty_score", "_s").join(ranked("delay", "_d").drop(DAY), ROW_ID)
    product = lambda a, b: F.sum(F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")).cast("double")
    # Both kinds of places have the mean 0.
    correlation = pairs.groupBy(DAY).agg(F.try_divide(product("_s", "_d"), F.sqrt(product("_s", "_s")) * F.sqrt(product("_d", "_d")))
                                         .alias("rank_correlation"))
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole)).alias
    return counts.join(F.broadcast(correlation), DAY).select(
        DAY, "departed_flights", "late_flights", "difficult_flights", "late_difficult_flights",
        share("late_difficult_flights", "difficult_flights")("precision"), share("late_difficult_flights", "late_flights")("recall"),
        "difficult_delay", "other_delay", "rank_correlation")


def passenger_forecast(flights: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    """The passengers that each departure after day `as_of` has so far, and will have in the end.

    Departures up to `as_of` show what share of all passengers had booked so many days before.
    With that share, the bookings so far tell the final number; the fewer passengers book so
    early, the more a flight is taken to be like the mean one. Bookings made after `as_of` have
    no influence; those without a date count as made. Without past bookings the forecast is
    what is booked.
    """
    day = F.to_date(F.lit(str(as_of)))
    known = bookings.where(F.col("pnr_creation_date").isNull() | (F.col("pnr_creation_date") <= day))
    coming = flights.where(F.col(DAY) > day).select(*KEY).distinct().join(
        passenger_totals(known.where(F.col(DAY) > day)).select(*KEY, F.col("total_pax").alias("booked_pax")), KEY, "left")
    coming = coming.fillna({"booked_pax": 0}).withColumn("_days", F.datediff(DAY, day))

    # The next three have one row, one per length of time before a departure, and one per coming day.
    past = flights.where(F.col(DAY) <= day).select(*KEY).distinct().agg(F.count(F.lit(1)).alias("_flights"))
    curve = known.where(F.col(DAY) <= day).groupBy(F.datediff(DAY, "pnr_creation_date").alias("_ahead")).agg(F.sum("total_pax").alias("_pax"))
    ahead = flights.where(F.col(DAY) > day).select(F.datediff(DAY, day).alias("_days")).distinct()
    early = F.col("_ahead").isNull() | (F.col("_ahead") >= F.col("_days"))
    shares = (ahead.crossJoin(F.broadcast(curve)).groupBy("_days")
              .agg((F.sum(F.when(early, F.col("_pax")).otherwise(0)) / F.sum("_pax")).alias("_share"), F.sum("_pax").alias("_all"))
              .crossJoin(F.broadcast(past)).select("_days", "_share", F.try_divide("_all", "_flights").alias("_mean")))
    size = (F.col("booked_pax") + MEAN_FLIGHT * F.col("_mean")) / (F.col("_share") + MEAN_FLIGHT)
    return coming.join(F.broadcast(shares), "_days", "left").select(
        *KEY, "booked_pax", (F.col("booked_pax") + F.coalesce((1 - F.col("_share")) * size, F.lit(0.0))).alias("expected_pax"))
