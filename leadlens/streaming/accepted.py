"""Good rows of delivered CSV files, each written once, for streams that follow.

The stream's state holds, for each file name, the delivery that counts and
whether its header was right; lines that come before their header wait there.
So no batch reads again what earlier ones have read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from leadlens.functions.cells import fill_na
from leadlens.operators import ingest as rules
from leadlens.sources.csv_lines import header_matches, parse_cells, quote_count

ACCEPTED = "feed string, arrived_at timestamp, line string"
ROWS = "feed string, arrived_at timestamp, cells array<string>"


def _accept(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Data lines of a file's first delivery, as soon as its header is known to be right."""
    lines = pd.concat(list(batches)).sort_values(["arrived_at", "delivery_id", "line_no"])
    delivery, verdict, waiting = state.get if state.exists else (int(lines["delivery_id"].iloc[0]), "unknown", [])
    own = lines[lines["delivery_id"] == delivery]
    head = own.loc[own["line_no"] == 1, "header_ok"]
    if len(head):
        verdict = "right" if head.iloc[0] else "wrong"
    text = [*waiting, *own.loc[(own["line_no"] > 1) & (own["line"] != ""), "line"]]
    state.update((delivery, verdict, text if verdict == "unknown" else []))
    if verdict == "right" and text:
        first = lines.iloc[0] if own.empty else own.iloc[0]
        yield pd.DataFrame({"feed": first["feed"], "arrived_at": first["arrived_at"], "line": text})


def start(spark: SparkSession, landing: str, schema: StructType, rows: str, checkpoint: str,
                    files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Write the feed, arrival and cells of every good row of the deliveries in ``landing`` to ``rows``.

    Of several deliveries of one file the first to arrive counts.  With
    ``available_now`` the stream stops after what has landed; started again with
    the same ``checkpoint``, it goes on from there.
    """
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    head = F.when(F.col("line_no") == 1, F.coalesce(rules.per_feed(F.col("feed"), lambda spec: header_matches(F.col("line"), spec)), F.lit(False)))
    lines = source.select("file_name", "delivery_id", "arrived_at", "feed", "line_no", "line", head.alias("header_ok"))
    accepted = lines.groupBy("file_name").applyInPandasWithState(
        _accept, ACCEPTED, "delivery long, verdict string, waiting array<string>", "append", "NoTimeout"
    )
    cells = accepted.where(quote_count(F.col("line")) % 2 == 0).withColumn("cells", parse_cells(F.col("line")))
    good = cells.where(F.size("cells") == rules.per_feed(F.col("feed"), lambda spec: F.lit(len(spec.columns))))
    return run(good.select("feed", "arrived_at", "cells").writeStream.format("parquet").option("path", rows).outputMode("append"), checkpoint, available_now)


def accepted_rows(spark: SparkSession, rows: str) -> DataFrame:
    """The stream of rows that :func:`start` writes."""
    return spark.readStream.schema(ROWS).parquet(rows)


def customer_id() -> Column:
    """The cleaned customer id, which is the first cell in both feeds."""
    return fill_na(F.get("cells", F.lit(0))).alias("customer_id")


def upserts(changed: DataFrame, output: str) -> DataStreamWriter:
    """Write the rows that a batch changed to a folder of its own, which a replay of the batch overwrites."""

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return changed.writeStream.outputMode("update").foreachBatch(write)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
