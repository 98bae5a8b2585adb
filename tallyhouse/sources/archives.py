"""Read ZIP archives as DataFrames of member metadata.

Only metadata is shuffled. Each task streams the content it needs from the archive, and members
of stored archives are partitioned by size, so a large archive is processed in parallel and does
not have to fit in memory.
"""

import sys
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    desc,
    format_string,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    substring_index,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import keep_first
from tallyhouse.schemas import INT, LONG, TEXT, build_schema
from tallyhouse.sources.files import (
    read_file_metadata,
    is_csv_name,
    map_records,
    repartition_by_bytes,
)
from tallyhouse.sources.storage import Folder, materialize
from tallyhouse.sources.task_io import (
    ARCHIVE_ERRORS,
    iter_chunks,
    fingerprint,
    open_archive,
    put_file,
)

# Member positions are 1-based. Position 0 is the archive's own row, so every archive is recorded.
ARCHIVE_ROW = 0

_CONTENTS_SCHEMA = build_schema(
    archive_id=LONG,
    archive_path=TEXT,
    member_position=INT,
    member_path=TEXT,
    size_bytes=LONG,
    sha256=TEXT,
    damage=TEXT,
)
_ARCHIVE_KEY = ("archive_id", "archive_path")
_MEMBER_ORDER = ("archive_path", "member_position")


def find_archives(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """List the archive_id and archive_path of each '*.zip' file in a folder without reading it.

    The id is the file name's numeric prefix, or 0 if there is none. The highest id takes
    precedence, with ties broken by the greatest path.
    """
    numeric_prefix = regexp_extract("path", r"/(-?[0-9]+)[^/]*\z", 1).try_cast(LONG)
    return read_file_metadata(reader, folder, "*.[zZ][iI][pP]").select(
        coalesce(numeric_prefix, lit(0)).alias("archive_id"),
        col("path").alias("archive_path"),
    )


def archive_file_name() -> Column:
    """Format archive_id as a file_name that `find_archives` can parse."""
    return format_string("%08d.zip", "archive_id").alias("file_name")


def to_file_rows(archives: DataFrame) -> DataFrame:
    """Convert (archive_id, zip_bytes) rows to (file_name, file_bytes) rows."""
    return archives.select(archive_file_name(), col("zip_bytes").alias("file_bytes"))


def scan_contents(archives: DataFrame) -> DataFrame:
    """Read every archive member in full, recording its size, checksum and any read error.

    `archives` must have archive_id and either archive_path or zip_bytes. The result has one row per
    archive and one per member. It is expensive to compute, so materialize it before reuse.
    """

    def checksum_member(archive, member):
        try:
            entry = archive.infolist()[member["member_position"] - 1]
            return member | fingerprint(iter_chunks(archive.open(entry)))
        except ARCHIVE_ERRORS as error:
            return member | {"damage": type(error).__name__}

    def list_members(records):
        for record in records:
            zip_bytes = record.pop("zip_bytes", None)
            archive_row = record | {"member_position": ARCHIVE_ROW}
            try:
                with open_archive(record.get("archive_path", zip_bytes)) as archive:
                    for position, entry in enumerate(archive.infolist(), start=1):
                        member = record | {
                            "member_position": position,
                            "member_path": entry.filename,
                            "size_bytes": min(entry.file_size, sys.maxsize),
                        }
                        yield (
                            member
                            if zip_bytes is None
                            else checksum_member(archive, member)
                        )
            except ARCHIVE_ERRORS as error:
                archive_row["damage"] = type(error).__name__
            yield archive_row

    def checksum_members(records):
        groups = groupby(
            records, lambda r: (r["archive_path"], r["member_position"] == ARCHIVE_ROW)
        )
        for (path, is_archive_row), group in groups:
            if is_archive_row:
                yield from group
            else:
                with open_archive(path) as archive:
                    yield from (checksum_member(archive, member) for member in group)

    if "zip_bytes" in archives.columns:
        return map_records(
            archives.select("archive_id", "zip_bytes"), list_members, _CONTENTS_SCHEMA
        )
    listing = materialize(
        map_records(archives.select(*_ARCHIVE_KEY), list_members, _CONTENTS_SCHEMA)
    )
    return map_records(
        repartition_by_bytes(listing, *_MEMBER_ORDER),
        checksum_members,
        _CONTENTS_SCHEMA,
    )


def check_archive_readability(contents: DataFrame) -> DataFrame:
    """Return one row per archive, with is_readable true if it had no read errors."""
    return contents.groupBy(*_ARCHIVE_KEY).agg(
        bool_and(isnull("damage")).alias("is_readable")
    )


def unreadable_archives(contents: DataFrame) -> DataFrame:
    """Return the archives that cannot be read in full, with one error type for each."""
    error_rows = contents.filter(isnotnull("damage"))
    return error_rows.groupBy(*_ARCHIVE_KEY).agg(F.min("damage").alias("damage"))


def get_readable_members(contents: DataFrame) -> DataFrame:
    """Return the members of fully readable archives, with their base name as file_name."""
    unreadable_keys = unreadable_archives(contents).drop("damage")
    members = contents.filter(col("member_position") != ARCHIVE_ROW).drop("damage")
    readable_members = lookup(
        members, unreadable_keys, _ARCHIVE_KEY, "anti", nulls_match=True
    )
    return readable_members.withColumn(
        "file_name", substring_index("member_path", "/", -1)
    )


def get_csv_members(contents: DataFrame) -> DataFrame:
    """Return the CSV members of fully readable archives."""
    return get_readable_members(contents).filter(is_csv_name("member_path"))


def deduplicate_members(members: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Deduplicate by file_name, keeping the last member of the highest-precedence archive."""
    precedence = [desc(column) for column in (*_ARCHIVE_KEY, "member_position")]
    return keep_first(members, ["file_name"], [*precedence, *tiebreakers])


def extract_members(members: DataFrame, folder: str) -> int:
    """Extract members of stored archives, unchanged, into a flat folder under their file_name.

    Only the base name is used, which prevents path traversal. Returns the number of files written.
    """
    target = Folder(members.sparkSession, folder)
    target.make()
    target_uri = target.uri

    def extract_partition(records):
        for path, group in groupby(records, itemgetter("archive_path")):
            with open_archive(path) as archive:
                for member in group:
                    entry = archive.infolist()[member["member_position"] - 1]
                    put_file(
                        target_uri,
                        member["file_name"],
                        iter_chunks(archive.open(entry)),
                    )
                    yield member

    member_metadata = members.select(*_MEMBER_ORDER, "file_name", "size_bytes")
    partitioned_members = repartition_by_bytes(member_metadata, *_MEMBER_ORDER)
    return map_records(
        partitioned_members, extract_partition, build_schema(file_name=TEXT)
    ).count()
