"""Write line-protocol points from the executors, in batches, to a directory or a time-series database."""

import os
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession

from lanewise.folders import VersionedOutput, exists, glob_paths, touch

Sender = Callable[[Sequence[str]], None]

POINTS_PER_REQUEST = 5_000
POINTS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class HttpSender:
    """Posts points to a write endpoint, such as `https://host/api/v2/write?org=...&bucket=...`.

    The token is read on each executor from the environment variable named by `token_variable`, so it
    never appears in query plans, logs or command lines.
    """

    url: str
    token_variable: str | None = None
    timeout_seconds: float = 30

    def __call__(self, points: Sequence[str]) -> None:
        headers = {"Content-Type": "text/plain; charset=utf-8"}
        if self.token_variable:
            headers["Authorization"] = f"Token {os.environ[self.token_variable]}"
        request = urllib.request.Request(
            self.url, "\n".join(points).encode(), headers, method="POST"
        )
        urllib.request.urlopen(request, timeout=self.timeout_seconds).close()


def write_points(
    points: DataFrame, destination: str | Sender, delivery_id: str, edition: str = ""
) -> None:
    """Write the `point` column to a sender, or to text files in `<destination>/<delivery_id>`.

    Writes are idempotent: a directory that already has the delivery is skipped, and a time-series database keeps
    one point per series and timestamp. Writing a different `edition` of a delivery replaces the previous one.
    """
    lines_df = points.select("point")
    if isinstance(destination, str):
        spark = points.sparkSession
        marker = f"_EDITION{edition}"
        output = VersionedOutput(spark, f"{destination}/{delivery_id}")
        if (latest_dir := output.latest()) is None or not exists(
            spark, f"{latest_dir}/{marker}"
        ):
            with output.new() as version_dir:
                lines_df.write.option("maxRecordsPerFile", POINTS_PER_FILE).text(
                    version_dir
                )
                touch(spark, f"{version_dir}/{marker}")
        return

    def send_partition(rows: Iterator[Row]) -> None:
        while batch := [row.point for row in islice(rows, POINTS_PER_REQUEST)]:
            destination(batch)

    lines_df.foreachPartition(send_partition)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read the `point` lines of all committed deliveries under `path`."""
    data_paths = [
        data_path
        for delivery_dir in glob_paths(spark, f"{path}/*")
        for data_path in VersionedOutput(spark, delivery_dir).current()
    ]
    return spark.read.text(data_paths).toDF("point")
