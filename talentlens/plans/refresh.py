"""Refresh pipeline: load each source in order in its own transaction, then rebuild the summary.

Each step commits its run metadata and input fingerprints together with its tables. If the previous
run is unfinished, the refresh resumes it and skips the completed steps whose inputs are
unchanged.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from talentlens.functions.dates import timestamp
from talentlens.jobs import job
from talentlens.operators.sizing import is_small, create_local_dataframe
from talentlens.plans import lookups, offers, summary, surveys, trainings
from talentlens.plans.context import Counts, PreparedLoad, Run
from talentlens.schemas import UNMATCHED_VALUES
from talentlens.scratch import materialize, new_scratch_path
from talentlens.sources.pages import course_cards, course_tags
from talentlens.threads import started
from talentlens.warehouse.layout import Warehouse
from talentlens.warehouse.store import Store
from talentlens.warehouse.views import count_rows_by_table

log = logging.getLogger(__name__)

# Each phase depends on the earlier phases being committed: offers read the new populations, and
# the summary reads everything. Steps within a phase are prepared concurrently but committed in this
# order, so the archive takes precedence for any year that the latest survey also covers.
_PHASES: tuple[dict[str, Callable[[Run], PreparedLoad]], ...] = (
    {"departments": lookups.prepare_populations},
    {
        "offers": offers.prepare_offers,
        "survey_latest": surveys.prepare_latest_survey,
        "survey_archive": surveys.prepare_survey_archive,
        "trainings": trainings.prepare_catalog,
    },
    {"summary": summary.prepare_summary},
)
SOURCES = tuple(step for phase in _PHASES[:-1] for step in phase)
STAGES = ("extract", "transform", "all")

# Input dependencies of each step. The archive must be reloaded whenever the latest survey changes.
_INPUTS = {
    "departments": ("population",),
    "offers": ("offers", "population", "dictionary"),
    "survey_latest": ("survey_latest", "dictionary"),
    "survey_archive": ("survey_archive", "survey_latest", "dictionary"),
    "trainings": ("listing", "detail", "dictionary"),
    "summary": (),
}

_RUN_METADATA_KEY = "refresh"

# The run id and a step's input fingerprints.
RunStamp = dict[str, str | None]


@dataclass(frozen=True)
class StepReport:
    """The result of one step. ``status`` is 'done', or 'done earlier' if skipped on a restart."""

    step: str
    status: str
    counts: Counts
    seconds: float


class RefreshStopped(Exception):
    """Raised by a ``before_commit`` hook to abort a refresh."""


def plan_steps(stage: str = "all", source: str = "all") -> list[str]:
    """Return step names in order: 'extract' loads sources and 'transform' builds the summary."""
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}: choose one of {', '.join(STAGES)}")
    if source not in (*SOURCES, "all"):
        raise ValueError(
            f"Unknown source {source!r}: choose all or one of {', '.join(SOURCES)}"
        )
    load_steps = [
        name for name in SOURCES if source in (name, "all") and stage != "transform"
    ]
    return load_steps if stage == "extract" else [*load_steps, "summary"]


def _get_step_store(warehouse: Warehouse, step: str) -> Store:
    return warehouse.population if step == "departments" else warehouse.market


def _get_step_metadata(warehouse: Warehouse, step: str) -> dict:
    return (
        _get_step_store(warehouse, step)
        .snapshot()
        .notes.get(f"{_RUN_METADATA_KEY}/{step}", {})
    )


def _get_completed_step_report(
    warehouse: Warehouse, step: str, stamp: RunStamp
) -> StepReport | None:
    metadata = _get_step_metadata(warehouse, step)
    if metadata.get("stamp") == stamp:
        return StepReport(step, "done earlier", metadata["counts"], metadata["seconds"])
    return None


def _resume_or_start_run(warehouse: Warehouse, steps: list[str]) -> str:
    """Return the id of the unfinished run of these steps, starting a new run if there is none."""
    with warehouse.market.transaction() as txn:
        last_run = txn.notes.get(_RUN_METADATA_KEY)
        final_stamp = _get_step_metadata(warehouse, steps[-1]).get("stamp", {})
        if (
            not last_run
            or last_run["steps"] != steps
            or final_stamp.get("run") == last_run["run"]
        ):
            txn.notes[_RUN_METADATA_KEY] = {"run": uuid.uuid4().hex, "steps": steps}
    return txn.notes[_RUN_METADATA_KEY]["run"]


def _prepare_with_timing(
    prepare: Callable[[Run], PreparedLoad], run: Run
) -> tuple[PreparedLoad, float]:
    start_time = time.monotonic()
    return prepare(run), time.monotonic() - start_time


def _commit_step(
    load: PreparedLoad,
    prepare_seconds: float,
    stamp: RunStamp,
    before_commit: Callable[[StepReport], None],
) -> StepReport:
    start_time = time.monotonic()
    with load.store.transaction() as txn:
        load.write(txn)
        seconds = round(prepare_seconds + time.monotonic() - start_time, 1)
        report = StepReport(load.name, "done", load.counts, seconds)
        metadata = {"stamp": stamp, "counts": load.counts, "seconds": seconds}
        txn.notes[f"{_RUN_METADATA_KEY}/{load.name}"] = metadata
        before_commit(report)
    log.info("Loaded %s in %.1f s: %s", load.name, seconds, load.counts)
    return report


def refresh(
    run: Run,
    stage: str = "all",
    source: str = "all",
    before_commit: Callable[[StepReport], None] = lambda report: None,
) -> list[StepReport]:
    """Run the selected steps, resuming the previous run of the same steps if it was interrupted.

    ``before_commit`` receives each step's report after its writes finish. If it raises, that
    step is rolled back. For a dry run, see ``plan_steps``.
    """
    steps = plan_steps(stage, source)
    if any("dictionary" in _INPUTS[step] for step in steps):
        # Fail fast on an invalid dictionary, before any step writes.
        log.info(
            "The dictionary is %s", "broadcast" if is_small(run.aliases) else "shuffled"
        )
    run_id = _resume_or_start_run(run.warehouse, steps)
    fingerprints = run.inputs.fingerprints(
        {kind for step in steps for kind in _INPUTS[step]}
    )
    stamps = {
        step: {"run": run_id} | {kind: fingerprints.get(kind) for kind in _INPUTS[step]}
        for step in steps
    }
    reports = {
        step: _get_completed_step_report(run.warehouse, step, stamps[step])
        for step in steps
    }
    for phase in _PHASES:
        pending_steps = [step for step in phase if step in steps and not reports[step]]
        with started(
            run.spark,
            *(
                partial(_prepare_with_timing, phase[step], run)
                for step in pending_steps
            ),
        ) as futures:
            for step, future in zip(pending_steps, futures, strict=True):
                reports[step] = _commit_step(
                    *future.result(), stamps[step], before_commit
                )
    return list(reports.values())


def find_unmatched_entries(run: Run) -> DataFrame:
    """Return the ``source``, ``context`` and ``value`` of each entry with no dictionary match."""
    inputs, aliases = run.inputs, run.aliases
    details = materialize(
        trainings.aggregate_tags_by_slug(course_tags(inputs.pages(), aliases, run.site))
    )
    catalog = trainings.build_catalog_batch(
        course_cards(inputs.pages(), run.site), details, run.site
    )
    entries = {
        "offers": offers.build_untagged_entries(
            offers.build_landed_batch(inputs.files("offers"), aliases)
        ),
        **{
            source.kind: source.unknown(
                source.answers(inputs.survey(source.kind).records), aliases
            )
            for source in (surveys.LATEST_SOURCE, surveys.ARCHIVE_SOURCE)
        },
        "trainings": trainings.build_unknown_tag_entries(catalog),
    }
    labelled = (df.withColumn("source", lit(source)) for source, df in entries.items())
    return reduce(DataFrame.unionByName, labelled)


@job
def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    stage: str = "all",
    source: str = "all",
) -> DataFrame:
    """Load every source in order, rebuild the market summary and return it."""
    run = Run.on_tables(spark, data_dir, warehouse_dir)
    refresh(run, stage, source)
    market_summary = summary.stored_summary(run.warehouse.market.snapshot())
    return market_summary.select("skill", "category", *summary.SUMMARY_MEASURES)


@job
def load_metrics(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a refresh and return each market step's metrics, to reconcile inputs with outputs."""
    reports = refresh(Run.on_tables(spark, data_dir, warehouse_dir))
    rows = [
        (report.step, metric, value)
        for report in reports
        if report.step != "departments"
        for metric, value in report.counts.items()
    ]
    return create_local_dataframe(
        spark, rows, "source string, metric string, value bigint"
    )


@job
def resume_stopped_refresh(
    spark: SparkSession, data_dir: str, *, stop_in: str = "survey_archive"
) -> DataFrame:
    """Simulate a restart: abort a scratch refresh just before ``stop_in`` commits, then resume it.

    Returns the row counts visible to readers after the abort ('stopped') and resume ('finished').
    """

    def abort_at_step(report: StepReport) -> None:
        if report.step == stop_in:
            raise RefreshStopped(stop_in)

    def count_committed_rows(label: str) -> DataFrame:
        counts = count_rows_by_table(Warehouse.at(spark, warehouse_dir).read_all())
        return counts.select(lit(label).alias("moment"), "*")

    warehouse_dir = new_scratch_path(spark, "warehouse")
    with suppress(RefreshStopped):
        refresh(
            Run.on_tables(spark, data_dir, warehouse_dir), before_commit=abort_at_step
        )
    stopped_counts = count_committed_rows("stopped")
    refresh(Run.on_tables(spark, data_dir, warehouse_dir))
    return stopped_counts.unionByName(count_committed_rows("finished"))


@job
def unmatched_values_log(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Log and return the unmatched values from all four sources, without loading the sources."""
    run = Run.on_tables(spark, data_dir, warehouse_dir)
    entries = find_unmatched_entries(run).withColumn("logged_at", timestamp(run.now))
    with run.warehouse.market.transaction() as txn:
        logged = txn.append(UNMATCHED_VALUES, entries)
    return logged.drop("logged_at")
