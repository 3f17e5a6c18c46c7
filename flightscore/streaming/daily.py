"""Batch-profile scores per day, published as each day's inputs complete.

The four fact inputs stream into staged copies kept by day (one restartable query each,
every micro-batch written once under its batch id). The caller names the last day whose
inputs are complete; without a name, the inputs are taken as complete as they stand. All
that has arrived, remarks included, is staged before a day is scored. A complete day is
published once. Should rows for it arrive all the same, its partition is replaced, so the
final rows never depend on the order of arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flightscore.functions.features import DAY, KEY
from flightscore.operators import features as feat
from flightscore.operators import scoring
from flightscore.operators.versions import current, day_versions, outdated, record
from flightscore.sources.exports import read_day_partitions, write_day_partitions
from flightscore.sources.storage import materialize
from flightscore.sources.tables import SCHEMAS, Inputs, read_table, table_path
from flightscore.streaming.changelog import stage_stream

STREAMED = ["flights", "pnr_flights", "bags", "pnr_remarks"]
RESULT_COLUMNS = [*KEY, "difficulty_score", "daily_rank", "daily_percentile", "difficulty_class", "primary_driver"]


def streaming_daily_scores(spark: SparkSession, tables_dir: str, out_dir: str, complete_through=None,
                           files_per_batch: int | None = None) -> DataFrame:
    staged = {n: stage_stream(spark, table_path(tables_dir, n), SCHEMAS[n], out_dir, n, files_per_batch)
              for n in STREAMED}
    inputs = Inputs(staged["flights"], staged["pnr_flights"], staged["pnr_remarks"], staged["bags"],
                    read_table(spark, tables_dir, "airports"))
    output, versions_store = os.path.join(out_dir, "scores"), os.path.join(out_dir, "versions")
    todo = outdated(spark, day_versions(inputs), versions_store, last_day=complete_through)

    def pick(df: DataFrame) -> DataFrame:
        return df.join(todo, DAY, "left_semi")

    day_inputs = Inputs(pick(inputs.flights), pick(inputs.pnr_flights), inputs.pnr_remarks, pick(inputs.bags),
                        inputs.airports)
    table = materialize(scoring.with_row_id(feat.batch_feature_table(day_inputs)))
    scores = scoring.rank_batch(table).select(*RESULT_COLUMNS)
    write_day_partitions(scores, output)
    record(todo, versions_store)
    return current(spark, read_day_partitions(spark, output, scores.schema), versions_store)
