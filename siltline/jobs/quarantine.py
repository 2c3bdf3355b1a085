"""Reprocessing of quarantined messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siltline.frames import materialize
from siltline.jobs.loading import LoadConfig, Loader
from siltline.tables.merging import match_keys


def replay(spark: SparkSession, load: LoadConfig) -> DataFrame:
    """Reprocess quarantined messages with a corrected or more lenient config and return the recovered rows.

    Rows are upserted using the table's merge policy, so with event-time ordering they never replace newer rows.
    Only then is the quarantine overwritten with the messages that still fail, so a crash in between loses no
    data and the replay is safe to retry. Stop ingestion into the table before running this.
    """
    loader = Loader(spark, load)
    messages = loader.quarantine.read().drop("rejected_for")
    recovered_df, rejected_df = loader.split(
        messages, partial(materialize, label="replay")
    )
    output_df = loader.as_stored(recovered_df)
    if audit_log := loader.audit_log:
        audit_log.create(output_df)
        audit_log.append(
            match_keys(
                output_df, audit_log.read(), load.table.addressing_columns, "left_anti"
            )
        )
    loader.table.upsert(output_df)
    loader.quarantine.overwrite(rejected_df)
    return recovered_df
