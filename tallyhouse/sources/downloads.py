"""Download archives in parallel, directly to shared storage."""

from http.client import IncompleteRead
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.session import repartition_across_cores
from tallyhouse.sources.archives import archive_file_name
from tallyhouse.sources.files import map_records
from tallyhouse.sources.storage import Folder, materialize
from tallyhouse.sources.task_io import iter_chunks, put_file

_DOWNLOADS_SCHEMA = build_schema(archive_id=LONG, source_url=TEXT, file_name=TEXT)


def download_archives(
    sources: DataFrame, folder: str, timeout_seconds: int = 300
) -> DataFrame:
    """Download each (archive_id, source_url) to `folder` for the Bronze load and return a manifest.

    A rejected or truncated download fails its task, which Spark retries, and never leaves a visible
    file. URLs are treated as trusted input and can point to anything an executor can access.
    """
    target_uri = Folder(sources.sparkSession, folder).uri

    def stream_url(url: str):
        response = urlopen(url, timeout=timeout_seconds)
        yield from iter_chunks(response)
        if remaining_bytes := getattr(response, "length", None):
            raise IncompleteRead(b"", remaining_bytes)

    def download_partition(records):
        for record in records:
            put_file(target_uri, record["file_name"], stream_url(record["source_url"]))
            yield record

    requests = sources.select("archive_id", "source_url", archive_file_name())
    downloads = map_records(
        repartition_across_cores(requests, "archive_id"),
        download_partition,
        _DOWNLOADS_SCHEMA,
    )
    return materialize(downloads.withColumn("fetched_ts", current_timestamp()))
