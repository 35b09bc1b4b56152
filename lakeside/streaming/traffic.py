"""Traffic totals kept current as new log files arrive.

The stream parses each new line under the batch job's rule. Well-formed lines feed a streaming
sum per phone (state kept in the checkpoint) whose changed rows are upserted into a keyed table
every micro-batch; malformed lines go to a set-aside folder through Spark's exactly-once file
sink. After a stop, both queries resume from their checkpoints, so no line counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeside.operators.traffic import parse_flow_lines, totals
from lakeside.sources.keyed_table import KeyedTable
from lakeside.sources.tables import stream_path

TOTALS_SCHEMA = StructType([
    StructField("phone", StringType()),
    StructField("up_flow", LongType()),
    StructField("down_flow", LongType()),
    StructField("sum_flow", LongType()),
])


def read_lines(spark: SparkSession, source: str, source_format: str = "text",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream log lines (``value``) from new files of ``source``."""
    reader = spark.readStream.format(source_format).schema("value STRING")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source_format == "text":
        reader = reader.option("lineSep", "\n")
    return reader.load(stream_path(source))


def totals_sink(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed table ``phone -> totals`` that the stream upserts into."""
    return KeyedTable(spark, path, ["phone"], TOTALS_SCHEMA)


def start_totals(spark: SparkSession, source: str, sink: KeyedTable, set_aside: str,
                 checkpoint: str, source_format: str = "text",
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 compact_every: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the totals query and the set-aside query; both resume from ``checkpoint``. The
    totals table is compacted every ``compact_every`` micro-batches if given."""
    lines = read_lines(spark, source, source_format, max_files_per_trigger)
    parsed = parse_flow_lines(lines)
    updated = totals(parsed)
    main = (updated.writeStream.outputMode("update")
            .foreachBatch(sink.batch_writer(compact_every))
            .option("checkpointLocation", f"{checkpoint}/totals"))
    aside = (parsed.where(~F.col("valid")).select("line", "reason").writeStream
             .format("parquet").option("path", set_aside)
             .option("checkpointLocation", f"{checkpoint}/set_aside"))
    if available_now:
        main, aside = main.trigger(availableNow=True), aside.trigger(availableNow=True)
    return main.start(), aside.start()
