"""Streaming reads of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, directory: str, glob: str, schema, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Parquet files matching ``glob`` in ``directory`` as a stream, in arrival order of the files.

    ``directory`` may be a pattern; see ``table_pattern``.

    The source records which files it has consumed in the query's checkpoint, so a restart resumes after
    the last committed micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def table_pattern(path: str) -> str:
    """A pattern that only ``path`` matches. A stream accepts a single file only through a pattern, and so reads
    a table the same way whether it is one file or a folder of files."""
    return f"{path[:-1]}[{path[-1]}]"


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Run a stream until every available file is consumed, then stop (micro-batch by micro-batch)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
