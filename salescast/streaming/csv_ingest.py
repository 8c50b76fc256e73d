"""Delivered CSV files ingested as they arrive, each file exactly once.

The stream's rows are whole files. Each micro-batch parses its files,
cleans the records, drops lines equal to any line ingested before
(streaming de-duplication state without watermark) and appends the rest to
the clean lines table through the file sink, whose commit log together with
the checkpoint makes every delivered file count exactly once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salescast.config import CLEAN_COLUMNS
from salescast.operators import cleaning as cl
from salescast.sources import csv_drops as cd


def ingest_stream(drops: DataFrame) -> DataFrame:
    records = cd.typed_row_id(cd.drop_records(drops))
    return cl.drop_missing(records).dropDuplicates(list(CLEAN_COLUMNS))


def start_csv_ingest(drops: DataFrame, table: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    writer = (
        ingest_stream(drops).writeStream.outputMode("append").format("parquet")
        .option("path", table).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
