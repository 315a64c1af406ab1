"""Detect corrupt or truncated compressed files in a single parallel pass."""

from __future__ import annotations

import bz2
import gzip
import re
import string
import sys
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from lanewise.plans.parallel import task_count

_ZSTANDARD = partial(pa.CompressedInputStream, compression="zstd")
_DECOMPRESSORS = {
    ".gz": gzip.open,
    ".bz2": bz2.open,
    ".zst": _ZSTANDARD,
    ".zstd": _ZSTANDARD,
}
_CHUNK_BYTES = 1 << 20
# The bz2 module and Arrow report corruption as a plain OSError whose message starts with one of these prefixes.
_CORRUPTION_MESSAGES = (
    "Invalid data stream",
    "Truncated compressed stream",
    "ZSTD decompress failed",
)

# Pickle this module by value so executors can run the integrity check without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_damaged(url: str) -> bool:
    """Return whether decompression shows the archive is truncated or corrupt. Inaccessible files return False."""
    try:
        # Hadoop leaves non-ASCII characters unescaped and uses its own s3a scheme for S3.
        fs, path = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", url), string.punctuation)
        )
        with fs.open_input_stream(path, None) as compressed, _DECOMPRESSORS[
            PurePosixPath(url).suffix
        ](compressed) as reader:
            while reader.read(_CHUNK_BYTES):
                pass
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return True
    except (OSError, pa.ArrowException) as error:
        return str(error).startswith(_CORRUPTION_MESSAGES)
    return False


def _filter_corrupt_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(
            pa.array(map(is_damaged, batch["url"].to_pylist()), pa.bool_())
        )


def find_corrupt_archives(spark: SparkSession, urls: Iterable[str]) -> set[str]:
    """Return the URLs of corrupt gzip, bzip2 and Zstandard files. Other file types are not opened.

    Each task decompresses its files in 1 MiB chunks and discards the output, so memory use is independent of file size.
    """
    archives = [url for url in urls if PurePosixPath(url).suffix in _DECOMPRESSORS]
    if not archives:
        return set()
    urls_df = spark.createDataFrame(pa.table({"url": archives})).repartition(
        min(len(archives), task_count(spark))
    )
    return {
        row.url
        for row in urls_df.mapInArrow(_filter_corrupt_files, urls_df.schema).collect()
    }
