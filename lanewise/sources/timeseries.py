"""Write line-protocol points to a folder or a time-series database."""

from __future__ import annotations

import sys
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Sender = Callable[[list[str]], None]

LINES_PER_REQUEST = 5000

# Pickle senders by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class InfluxSender:
    """Posts lines to the InfluxDB 2 write endpoint, and fails the task if they are rejected."""

    url: str
    org: str
    bucket: str
    token: str = field(repr=False)
    timeout_seconds: float = 60

    def request(self, lines: list[str]) -> urllib.request.Request:
        query = urllib.parse.urlencode(
            {"org": self.org, "bucket": self.bucket, "precision": "ns"}
        )
        headers = {
            "Authorization": f"Token {self.token}",
            "Content-Type": "text/plain; charset=utf-8",
        }
        return urllib.request.Request(
            f"{self.url.rstrip('/')}/api/v2/write?{query}",
            "\n".join(lines).encode(),
            headers,
        )

    def __call__(self, lines: list[str]) -> None:
        urllib.request.urlopen(
            self.request(lines), timeout=self.timeout_seconds
        ).close()


def send_lines(points_df: DataFrame, sender: Sender) -> None:
    """Pass every ``line`` to ``sender`` on the executors, in batches that are never empty.

    A retried task resends its lines, which is idempotent: a point overwrites one with the same tags and timestamp.
    """

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LINES_PER_REQUEST):
                sender(batch.column(0).slice(start, LINES_PER_REQUEST).to_pylist())
            yield batch.slice(0, 0)

    points_df.select("line").mapInArrow(send_batches, "line string").write.format(
        "noop"
    ).mode("append").save()


def write_lines(points_df: DataFrame, target: str | Sender) -> None:
    """Write every ``line`` to a sender, or to a folder as text files, overwriting its contents."""
    if isinstance(target, str):
        points_df.select("line").write.mode("overwrite").text(target)
    else:
        send_lines(points_df, target)
