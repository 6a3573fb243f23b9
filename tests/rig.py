"""Test harness for running streaming jobs with restarts and injected failures."""

from collections.abc import Callable
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from bargain_radar.sources.inputs import stream_folder
from bargain_radar.streaming.job import StreamJob
from tests.builders import make_arrow_table, make_record
from tests.comparison import values


class StreamHarness:
    """Manage a streaming job's input directories and rerun it from the same checkpoints."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.idle_job = StreamJob(spark, self.path("job"))
        self._file_numbers = count()

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def source(self, name: str, schema: str, **options):
        """Return a file-source stream and a function that appends rows to its input directory."""
        input_dir = self.folder / name
        input_dir.mkdir()

        def append_rows(*rows: dict) -> None:
            pq.write_table(make_arrow_table(rows, schema), input_dir / "_landing")
            (input_dir / "_landing").rename(
                input_dir / f"{next(self._file_numbers)}.parquet"
            )

        return stream_folder(self.spark, str(input_dir), schema, **options), append_rows

    def run(self, setup_job: Callable, *args, finish: bool = False) -> None:
        """Start the job, process all available input, and stop it."""
        with StreamJob(self.spark, self.path("job")) as job:
            setup_job(job, *args)
            (job.finish if finish else job.catch_up)()

    def forget_last_commits(self) -> None:
        """Delete each query's latest checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in self.folder.glob("job/checkpoints/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def set_aside(self, name: str, column: str) -> list:
        return values(self.idle_job.quarantine(name).read(), column)


def make_enriched_record(
    offset: int, minute: float, price: float, item_id: str = "a"
) -> dict:
    return make_record(
        offset, minute, {"id": item_id, "cleanName": "Storm Bow", "price": price}
    )


def stats(
    offset: int, minute: float, avg_price: float, name: str = "Storm Bow"
) -> dict:
    return make_record(
        offset,
        minute,
        {"cleanName": name, "avgPrice": avg_price, "STD": 1, "threshold": 0},
    )


def fail_once(monkeypatch, table, method_name: str) -> None:
    def raise_storage_error(*args) -> None:
        monkeypatch.undo()
        raise OSError("storage is away")

    monkeypatch.setattr(table, method_name, raise_storage_error)
