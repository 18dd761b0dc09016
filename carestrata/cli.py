"""The command line: run a job, a stream or a query."""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Sequence
from datetime import datetime, timezone

from pandas import Timedelta
from pyspark.sql import SparkSession

from carestrata.jobs import (
    allergy_mart,
    bronze,
    documents,
    enrolment,
    landing,
    master_data,
    refresh,
    risk,
)
from carestrata.plans import identity, matching, observations, stays
from carestrata.queries.catalog import all_queries
from carestrata.session import build_session
from carestrata.sources.feeds import Feeds, validate_table_columns
from carestrata.sources.folders import load_landing_feeds
from carestrata.sources.hl7_fields import LAYOUTS
from carestrata.sources.parsed import Sources
from carestrata.storage.warehouse import Warehouse
from carestrata.streaming import documents as document_streams
from carestrata.streaming import ingest
from carestrata.streaming import measures as measure_streams
from carestrata.streaming.base import read_table_streams

PATIENT_MATCHERS = {
    "exact": identity.patient_crosswalk,
    "fuzzy": matching.patient_matches,
}
STREAMS = {
    "hl7": ingest.Hl7Ingest,
    "segments": ingest.SegmentStream,
    "xml": ingest.DocumentIngest,
    "documents": document_streams.DocumentStream,
    "events": measure_streams.EventStream,
    "followup": measure_streams.FollowupStream,
    "denominators": measure_streams.DenominatorStream,
    "medication-errors": measure_streams.MedicationErrorStream,
    "immunization": measure_streams.ImmunizationStream,
    "measures": measure_streams.RestatementStream,
}


def _load_sources(
    spark: SparkSession, options: argparse.Namespace, needed: Sequence[str]
) -> Sources:
    """The feeds from their raw tables or landing folders, and other `needed` tables, checked, from the table folder."""
    folders = {"hl7": options.hl7, "ccda": options.ccda, "csv": options.csv}
    if not (options.tables or options.raw or any(folders.values())):
        raise SystemExit("Give --tables, --raw or at least one landing folder.")
    raw = options.raw and Warehouse(spark, options.raw)
    landed = {
        feed
        for feed in folders
        if folders[feed] or raw and raw.exists(landing.RAW_FEEDS[feed.upper()].table)
    }
    tables = None
    if options.tables:
        validate_table_columns(
            spark,
            options.tables,
            [name for name in needed if name.split("_")[0] not in landed],
        )
        tables = Feeds.from_tables(spark, options.tables)
    feeds = load_landing_feeds(
        spark, options.run_time, *folders.values(), others=tables
    )
    return (
        landing.read_raw_sources(raw, feeds, options.hl7_layout)
        if raw
        else Sources(feeds, options.hl7_layout)
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild bronze, silver and the five families of measures."""
    sources = _load_sources(spark, options, refresh.INPUTS)
    warehouse = Warehouse(spark, options.warehouse)
    refresh.refresh_warehouse(
        sources, warehouse, options.run_time, PATIENT_MATCHERS.get(options.link)
    ).show(100, truncate=False)


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the feeds as raw lines and documents. From landing folders alone, only new and corrected files load."""
    warehouse = Warehouse(spark, options.warehouse)
    folders = {
        feed: folder
        for feed in landing.RAW_FEEDS
        if (folder := getattr(options, feed.lower()))
    }
    if options.landing:
        history = landing.load_landing(
            spark, options.landing, options.warehouse, options.run_time, options.verify
        )
    elif folders and not options.tables:
        history = landing.load_new_files(
            folders, warehouse, options.run_time, options.verify
        )
    else:
        bronze.load_raw(
            _load_sources(
                spark, options, ["hl7_files", "ccda_files", "csv_lines"]
            ).feeds,
            warehouse,
        )
        return
    history.groupBy("feed", "action").count().orderBy("feed", "action").show()


def _members(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the enrolled members and member months of each payer."""
    sources = _load_sources(spark, options, ["csv_lines"])
    enrolment.load_member_months(
        sources, Warehouse(spark, options.warehouse), options.run_time.date()
    )


def _allergens(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add new allergens to the lasting dimension, and replace the allergy fact."""
    allergy_mart.refresh_mart(
        _load_sources(spark, options, allergy_mart.INPUTS),
        Warehouse(spark, options.warehouse),
    )


def _clinical(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the merged stays and the conformed observations of each master patient."""
    sources = _load_sources(
        spark,
        options,
        ["hl7_files", "ccda_files", "csv_lines", "csv_encounters", "csv_patients"],
    )
    sources = sources.parsed_once(identity.READS, observations.READS, stays.READS)
    for load in (master_data.load_stays, master_data.load_observations):
        load(sources, Warehouse(spark, options.warehouse))


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply new and corrected C-CDA documents to the stored domain tables."""
    files = _load_sources(spark, options, ["ccda_files"]).feeds["ccda_files"]
    print(
        documents.load_documents(
            files, Warehouse(spark, options.warehouse), options.run_time
        ).totals
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the feeds into the patient tables and the provider, facility and payer crosswalks."""
    sources = _load_sources(
        spark, options, ["hl7_files", "ccda_files", "csv_lines", "csv_patients"]
    )
    master_data.merge_all(
        sources, Warehouse(spark, options.warehouse), options.run_time
    )


def _risk(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the discharges of the last 30 days for their risk of readmission."""
    sources = _load_sources(
        spark, options, ["hl7_files", "ccda_files", "csv_encounters", "csv_patients"]
    )
    risk.score_open_discharges(
        sources, Warehouse(spark, options.warehouse), options.run_time, options.train
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep tables current from feed tables and landing folders that grow by new files."""
    fixed = Feeds.from_tables(spark, options.tables) if options.tables else None
    warehouse = Warehouse(spark, options.warehouse)
    job = STREAMS[options.name](warehouse, fixed=fixed, parts=options.parts)
    if options.follow_xml and (
        options.ccda or options.name == "xml" or "ccda_files" not in job.feeds
    ):
        raise SystemExit(
            "--follow-xml takes the place of --ccda, for the streams that shred documents."
        )
    given = {"hl7_files": options.hl7, "ccda_files": options.ccda}
    folders = {feed: given[feed] for feed in job.feeds if given.get(feed)}
    followed = ingest.DocumentIngest.feeds if options.follow_xml else ()
    others = [feed for feed in job.feeds if feed not in (*folders, *followed)]
    if others and not options.tables:
        raise SystemExit(f"Give --tables for {', '.join(others)}.")
    while True:
        started = time.monotonic()
        job.catch_up(
            read_table_streams(spark, options.tables, others, options.files_per_batch),
            **folders,
        )
        if followed:
            job.follow(ingest.DocumentIngest(warehouse))
        if not options.every:
            return
        time.sleep(max(0, started + options.every.total_seconds() - time.monotonic()))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of one result, or write all of it."""
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carestrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, tables_required: bool) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument(
            "--tables",
            required=tables_required,
            help="folder of feed tables, each <name>.parquet",
        )
        added.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        return added

    def add_places(job: argparse.ArgumentParser, *landed: str) -> None:
        for feed in landed:
            job.add_argument(
                f"--{feed}",
                help=f"landing folder of {feed.upper()} files, in place of their tables",
            )
        job.add_argument("--warehouse", required=True, help="folder to write to")

    runs = (_refresh, _land, _reload, _merge, _allergens, _clinical, _members, _risk)
    jobs = {run: command(run, tables_required=False) for run in runs}
    for job in jobs.values():
        add_places(job, "hl7", "ccda", "csv")
        job.add_argument(
            "--raw",
            help="warehouse of the land command, whose raw tables are read in place of feeds",
        )
        job.add_argument("--hl7-layout", choices=LAYOUTS, default="standard")
        job.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            help="UTC time that the run is as of (default: now); give it again to resume a stopped refresh",
        )
    jobs[_refresh].add_argument(
        "--link",
        choices=PATIENT_MATCHERS,
        help="link patients across feeds for follow-up and ADE",
    )
    jobs[_land].add_argument(
        "--landing",
        help="folder with subfolders hl7, ccda, csv, json/<table>, parquet/<table>",
    )
    jobs[_land].add_argument(
        "--verify",
        action="store_true",
        help="read even the files whose size and times stand",
    )
    jobs[_risk].add_argument(
        "--train",
        action="store_true",
        help="train and store a model, rather than load it",
    )

    stream = command(_stream, tables_required=False)
    stream.add_argument("name", choices=STREAMS)
    add_places(stream, "hl7", "ccda")
    stream.add_argument(
        "--follow-xml",
        action="store_true",
        help="take the documents that the xml stream has stored",
    )
    stream.add_argument(
        "--every",
        type=Timedelta,
        help='catch up at an interval such as "5 minutes" (default: once)',
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files of each feed in one batch"
    )
    stream.add_argument(
        "--parts",
        type=int,
        help="partitions per month of each table; fixed by the first batch",
    )

    query = command(_query, tables_required=True)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("carestrata").setLevel(logging.INFO)
    options.run(
        build_session(settings=dict(setting.split("=", 1) for setting in options.conf)),
        options,
    )
