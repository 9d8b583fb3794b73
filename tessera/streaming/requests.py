"""Configured request processing applied to request files as they arrive.

The single header is the first line of the first file to arrive. It is found
in the first micro-batch with lines and stored beside the results
(``<output>/_header``), so a restart keeps it; later copies of it are data.
Each micro-batch writes its result lines as the text partition of its batch id
under ``<output>/lines``; a replayed batch replaces that partition, so no line is
there twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import strip_cr
from tessera.operators.partitions import read_partitions, replace_partition
from tessera.operators.processing import RuleProcessor, apply_python_processor
from tessera.plans.requests import BAND_RULES, PythonProcessorSpec, read_config
from tessera.sources.headed import Header, find_header, headed_records, without_header
from tessera.sources.lines import number_lines, read_lines_stream
from tessera.streaming.batches import start_batches

HEADER_SCHEMA = "source_file STRING, line_no BIGINT, value STRING, batch_id BIGINT"


def _stored_header(spark: SparkSession, path: str, delimiter: str) -> Header | None:
    row = read_partitions(spark, path, HEADER_SCHEMA).first()
    return row and Header(row["source_file"], row["line_no"], tuple(row["value"].split(delimiter)))


def start_request_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_location: str,
    *,
    rules: RuleProcessor | None = BAND_RULES,
    python: PythonProcessorSpec | None = None,
    delimiter: str = "\t",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start processing request files arriving under ``input_path`` into ``output_path``.

    The processor is ``python`` when given (built once, its model broadcast),
    else the SQL ``rules``.
    """
    factory = python.factory(spark) if python is not None else None
    if factory is None:
        rules.validate()
    root = output_path.rstrip("/")

    def batch(df: DataFrame, batch_id: int) -> None:
        lines = number_lines(df, input_path)
        header = _stored_header(spark, f"{root}/_header", delimiter)
        if header is None:
            if lines.isEmpty():  # only empty files so far
                return
            header = find_header(lines, delimiter)
            if factory is None:
                rules.validate(spark, header.names)
            row = [(header.source_file, header.line_no, delimiter.join(header.names))]
            replace_partition(spark.createDataFrame(row, HEADER_SCHEMA.rsplit(",", 1)[0]), f"{root}/_header", "batch_id", batch_id)
        if factory is None:
            out = rules.apply(headed_records(lines, header, delimiter))
        else:
            data = without_header(lines, header).withColumn("value", strip_cr("value")).where(F.col("value") != "")
            out = apply_python_processor(data, factory, header.names, delimiter)
        replace_partition(out, f"{root}/lines", "batch_id", batch_id, fmt="text")

    lines = read_lines_stream(spark, input_path, max_files_per_trigger)
    return start_batches(lines, batch, checkpoint_location, trigger)


def start_configured_request_stream(
    spark: SparkSession,
    config_path: str,
    checkpoint_location: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream a job configuration describes (see ``tessera.plans.requests``).

    The output folder may already exist, as it does when a stopped stream is
    started again.
    """
    config = read_config(config_path, spark, check_output=False)
    return start_request_stream(
        spark, config.input_path, config.output_path, checkpoint_location,
        rules=config.rules, python=config.python, delimiter=config.delimiter,
        max_files_per_trigger=max_files_per_trigger, trigger=trigger,
    )


def read_request_results(spark: SparkSession, output_path: str) -> DataFrame:
    """Every result line written so far: ``value``."""
    return read_partitions(spark, f"{output_path.rstrip('/')}/lines", "value STRING, batch_id BIGINT", fmt="text").select("value")
