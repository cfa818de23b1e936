"""Replay stored tables of any size and layout through a streaming job."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import SparkSession

from footfall.sources.folders import Folder
from footfall.sources.streams import FolderSource, ReadOptions
from footfall.streaming.job import StreamJob

ROWS_PER_FILE = 2_000_000


def replay(
    spark: SparkSession,
    stored_source: FolderSource,
    folder: str,
    configure_job: Callable[[StreamJob], None],
    batch_rows: int | None = None,
) -> StreamJob:
    """Run the job set up by ``configure_job`` over all of ``stored_source``, then return it.

    The table's files may not be in arrival order, so it is first copied into files that are
    range-partitioned by arrival time. The job reads them in one run, in micro-batches of about
    ``batch_rows`` rows with one file per core. After a failure, repeat the call to resume.
    """
    job_folder = Folder(spark, folder)
    num_cores = spark.sparkContext.defaultParallelism
    input_folder = job_folder / "inbox"
    if not input_folder.exists():
        df = stored_source.read(spark)
        staging_folder = job_folder.staging()
        num_batches = max(
            math.ceil(df.count() / (batch_rows or ROWS_PER_FILE * num_cores)), 1
        )
        df.repartitionByRange(num_batches * num_cores, "arrived_at").write.parquet(
            staging_folder.path
        )
        # Spark reads the oldest files first, so set each mtime from the file's partition index.
        for name in staging_folder.names("part-"):
            (staging_folder / name).set_modified(millis=int(name.split("-")[1]) + 1)
        staging_folder.publish_as(input_folder)

    source = FolderSource(
        (input_folder.path,),
        stored_source.schema,
        ReadOptions(batch_limit=num_cores),
        in_order=True,
    )
    job = StreamJob(spark, source, folder)
    configure_job(job)
    job.finish()
    return job
