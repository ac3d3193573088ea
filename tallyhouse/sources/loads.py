"""Change detection for incremental loads: find the source rows a table has not yet ingested.

Loads may arrive out of order, and a run may start while a load is only partially written. Each
table commit therefore records two kinds of progress metadata:

- A file checkpoint: the max modification time of the processed files and a checksum of their
  paths. As long as the checksum still matches, only newer files are read.
- Load statistics: the row count and max ``loaded_at`` timestamp for each load date. These are the
  fallback for catalog tables and for directories whose files were compacted, replaced or
  backdated. A date is reprocessed if either value has increased.
"""

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from operator import gt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    lit,
    timestamp_micros,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.periods import to_day
from tallyhouse.sources.readers import LOAD_TIME, read_files, read_source, source_files
from tallyhouse.sources.tables import StoredTable

LoadStats = tuple[int, str]
"""The row count and max load timestamp for one load date."""

_EMPTY_LOAD_STATS: LoadStats = (0, "")


@dataclass(frozen=True)
class Run:
    """A numbered batch of raw rows and the progress metadata to commit with it.

    ``everything`` is None when all rows are new. If an earlier run may have processed some of
    them, it holds all source rows up to and including this run, so results can be recomputed.
    """

    number: int
    rows: DataFrame
    everything: DataFrame | None
    progress: Mapping[str, object]


def _find_new_files(
    files_df: DataFrame | None, file_checkpoint: Sequence[int] | None
) -> tuple:
    """Return the new file paths (None if undetermined) and the updated file checkpoint."""
    if files_df is None:
        return None, None

    def compute_checksum(condition: Column) -> Column:
        return zero_if_null(bit_xor(when(condition, xxhash64("path"))))

    high_water_mark, expected_checksum = file_checkpoint or (0, None)
    is_processed = col("written") <= high_water_mark
    actual_checksum, new_paths, *new_checkpoint = files_df.agg(
        compute_checksum(is_processed),
        collect_list(when(~is_processed, col("path"))),
        zero_if_null(F.max("written")),
        compute_checksum(lit(True)),
    ).first()
    return new_paths if actual_checksum == expected_checksum else None, new_checkpoint


def _filter_by_load_dates(df: DataFrame, load_dates: Iterable[str]) -> DataFrame:
    date_literals = ", ".join(f"DATE '{date.fromisoformat(day)}'" for day in load_dates)
    return df.filter(
        f"CAST({LOAD_TIME} AS DATE) IN ({date_literals})"
        if date_literals
        else lit(False)
    )


def _compute_daily_load_stats(df: DataFrame) -> dict[str, LoadStats]:
    stats_df = df.groupBy(to_day(LOAD_TIME)).agg(
        F.count("*"), F.max(LOAD_TIME).cast("string")
    )
    stats_by_date = {
        day: (count, max_loaded_at) for day, count, max_loaded_at in stats_df.collect()
    }
    if None in stats_by_date:
        raise ValueError(
            f"{stats_by_date[None][0]} rows have no {LOAD_TIME}, and belong to no run."
        )
    return {day.isoformat(): stats for day, stats in stats_by_date.items()}


def pending_runs(
    table: StoredTable, source: str, name: str, cutoffs: Sequence[date]
) -> list[Run]:
    """Split unprocessed source rows into runs at the given load date cutoffs.

    Progress is stored with the table, so a rerun or restarted job processes only the remaining
    data. The source must retain all previously delivered rows.
    """
    spark, processed_stats = table.spark, dict(table.progress.get("loads", {}))
    files_df = source_files(spark, source, name)
    new_paths, file_checkpoint = _find_new_files(files_df, table.progress.get("files"))
    if new_paths == []:
        return []
    if new_paths:
        source_df, updated_stats = read_files(spark, source, name, new_paths), {}
        for day, (count, max_loaded_at) in _compute_daily_load_stats(source_df).items():
            prev_count, prev_max_loaded_at = processed_stats.get(day, _EMPTY_LOAD_STATS)
            updated_stats[day] = count + prev_count, max(
                max_loaded_at, prev_max_loaded_at
            )
    else:
        source_df = read_source(spark, source, name, load_time=True)
        if file_checkpoint:
            # Defer files that arrived after the listing to the next run.
            modified_at = col("_metadata.file_modification_time")
            source_df = source_df.filter(
                modified_at <= timestamp_micros(lit(file_checkpoint[0]))
            )
        source_stats = _compute_daily_load_stats(source_df).items()
        updated_stats = {
            day: stats
            for day, stats in source_stats
            if any(map(gt, stats, processed_stats.get(day, _EMPTY_LOAD_STATS)))
        }

    boundaries = sorted(cutoff.isoformat() for cutoff in cutoffs)
    batches = {
        index: list(load_dates)
        for index, load_dates in groupby(
            sorted(updated_stats), lambda day: bisect_right(boundaries, day)
        )
    }
    if not batches and (
        not table.exists or file_checkpoint != table.progress.get("files")
    ):
        batches = {0: []}
    run_number = table.progress.get("run", 0)
    runs = []
    for batch_index, load_dates in batches.items():
        is_reprocessing = not new_paths and any(
            day in processed_stats for day in load_dates
        )
        run_number = (
            max(run_number, batch_index) + 1 if load_dates else max(run_number, 1)
        )
        processed_stats = processed_stats | {
            day: updated_stats[day] for day in load_dates
        }
        run_checkpoint = file_checkpoint if batch_index == max(batches) else None
        progress = {
            "run": run_number,
            "loads": processed_stats,
            "files": run_checkpoint,
        }
        history_df = (
            _filter_by_load_dates(source_df, processed_stats)
            if is_reprocessing
            else None
        )
        runs.append(
            Run(
                run_number,
                _filter_by_load_dates(source_df, load_dates),
                history_df,
                progress,
            )
        )
    return runs
