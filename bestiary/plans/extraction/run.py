"""The extraction job: fetch, process and clean up, restartable after any step."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.operators.frames import create_empty_df, union_all
from bestiary.operators.joins import skew_join
from bestiary.plans.extraction.documents import (
    get_latest_response_ids,
    reduce_selected_responses,
    write_documents,
)
from bestiary.plans.extraction.listings import LISTING_KEY, filter_crawl_pages
from bestiary.plans.extraction.manifests import (
    build_manifest_entries,
    read_manifests,
    write_manifests,
)
from bestiary.sources.folders import Folder, OwnedFolder
from bestiary.sources.inputs import read_input
from bestiary.sources.json_arrays import archive_files
from bestiary.sources.scratch import materialize, resolve_output_folder
from bestiary.sources.tables import AppendTable, BatchFolder, Journal, SnapshotTable

RESOURCE_KEY = [*LISTING_KEY, "url"]

# A delivery is the set of files that one batch landed for one listing.
DELIVERY_KEY = [*LISTING_KEY, "landing_batch"]


class LandingZone:
    """A landing folder with idempotent writes, holding exactly one copy of the latest document per run and URL.

    The outcome of each response is first committed to ``ledger``, a write-ahead log. ``files`` and ``quarantine`` are
    derived from it batch by batch, so a restart writes only what is missing. When a newer response supersedes a landed
    document, the delivery containing it is ``withdrawn``, and its other documents are rewritten with the new batch.
    """

    def __init__(self, root: Folder):
        response_schema = "run_id bigint, endpoint string, url string, response_id bigint, reason string, body string"
        self.ledger = Journal(
            root / "reduced_documents",
            f"{response_schema}, document string, landing_batch bigint",
        )
        self.quarantine = AppendTable(
            root / "quarantine/reduced_documents", response_schema
        )
        self.withdrawn = AppendTable(
            root / "withdrawn_files",
            "run_id bigint, endpoint string, landing_batch bigint",
        )
        self.files = BatchFolder(root / "landing")

    def land(self, responses: DataFrame, latest_ids: DataFrame) -> None:
        """Reduce and land the responses in ``latest_ids`` (one per resource), skipping those already in the ledger."""
        self.ledger.carry_out(self._deliver)
        batch = self.ledger.next_batch()
        carried_over = create_empty_df(self.ledger.spark, self.ledger.schema)
        if batch > 1:
            active = self._standing()
            latest_ids = materialize(
                latest_ids.join(
                    self.ledger.read(), [*RESOURCE_KEY, "response_id"], "left_anti"
                )
            )
            outdated = (
                active.join(latest_ids, RESOURCE_KEY, "left_semi")
                .select(*DELIVERY_KEY)
                .distinct()
            )
            carried_over = skew_join(active, materialize(outdated), DELIVERY_KEY).join(
                latest_ids, RESOURCE_KEY, "left_anti"
            )
        entries = union_all(
            [reduce_selected_responses(responses, latest_ids), carried_over]
        )
        self.ledger.append(entries.withColumn("landing_batch", F.lit(batch)), batch)
        self.ledger.carry_out(self._deliver)

    def _standing(self, before_batch: int | None = None) -> DataFrame:
        """Return the active ledger entries: those whose documents are in the landing folder."""
        landed = self.ledger.read(before_batch).filter("reason IS NULL")
        return skew_join(
            landed, self.withdrawn.read(before_batch), DELIVERY_KEY, "left_anti"
        )

    def _deliver(self, entries: DataFrame, batch: int) -> None:
        if batch > 1:
            outdated = (
                self._standing(batch)
                .join(entries, RESOURCE_KEY, "left_semi")
                .select(*DELIVERY_KEY)
                .distinct()
            )
            self.withdrawn.append(outdated, batch)
        if self.withdrawn.has(batch):
            directory_sql = f"concat('{self.files.PREFIX}', landing_batch, '/run_id=', run_id) AS directory"
            files_to_archive = self.withdrawn.read_batches([batch]).selectExpr(
                directory_sql, "endpoint AS ending"
            )
            archive_files(files_to_archive, self.files.folder)

        def write_files() -> None:
            if not self.files.has(batch):
                with self.files.writing(batch) as pending:
                    write_documents(entries.filter("reason IS NULL"), pending)

        quarantine_rejects = partial(
            self.quarantine.append, entries.filter("reason IS NOT NULL"), batch
        )
        run_concurrently(self.ledger.spark, [write_files, quarantine_rejects])


class Extraction:
    """A single attempt at the fetch, process and cleanup steps, using the tables under ``root``.

    Each attempt writes its own manifests and removes only those. Fetching is cheap compared to processing,
    so a restart fetches again and then processes only what no earlier attempt has landed.
    """

    def __init__(self, root: Folder):
        self.manifests = OwnedFolder(root / "manifests", "attempt")
        self.page_quarantine = SnapshotTable(root / "quarantine/listing_pages")
        self.listed = SnapshotTable(root / "listed_resources")
        self.landing = LandingZone(root)
        self._landed = False

    def fetch(self, pages: DataFrame) -> None:
        """Write the manifests for all crawl runs."""
        entries, rejects = build_manifest_entries(pages)
        writes = [
            partial(write_manifests, entries, self.manifests),
            partial(self.page_quarantine.publish, rejects),
        ]
        run_concurrently(pages.sparkSession, writes)

    def process(self, responses: DataFrame) -> None:
        """Read the manifests and land each listed URL's latest response, reduced according to its listing's endpoint."""
        listed_urls = self.listed.publish(
            read_manifests(self.manifests).select(*RESOURCE_KEY).distinct()
        )
        self.landing.land(
            responses,
            get_latest_response_ids(responses).join(listed_urls, ["run_id", "url"]),
        )
        self._landed = True

    def cleanup(self) -> None:
        """Remove the manifests, or raise ``RuntimeError`` if their documents haven't been landed yet."""
        if not self._landed:
            raise RuntimeError(
                "the manifests are still needed: their documents haven't been landed"
            )
        self.manifests.remove()

    def reconcile(self, pages: DataFrame) -> DataFrame:
        """Count the URLs in each listing that were landed, were rejected or have no document yet."""
        outcomes = self.landing.ledger.read().selectExpr(
            *RESOURCE_KEY, "landing_batch", "reason IS NULL AS is_landed"
        )
        resources = (
            union_all(
                [self.listed.read().withColumn("is_listed", F.lit(True)), outcomes]
            )
            .groupBy(*RESOURCE_KEY)
            .agg(
                F.max("is_listed").alias("is_listed"),
                F.max_by("is_landed", "landing_batch").alias("is_landed"),
            )
            .filter("is_listed")
        )
        return (
            union_all([resources, filter_crawl_pages(pages).select(*LISTING_KEY)])
            .groupBy(*LISTING_KEY)
            .agg(
                F.count("url").alias("listed"),
                F.expr("count_if(is_landed) AS landed"),
                F.expr("count_if(NOT is_landed) AS rejected"),
                F.expr("count(url) - count(is_landed) AS missing"),
            )
        )


def extract_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run fetch, process and cleanup, then reconcile each crawl run's listed URLs against its landed documents.

    The report has one row per run and endpoint, breaking down the distinct URLs ``listed`` into those
    ``landed``, those ``rejected`` because their document can't be reduced, and those still ``missing``.
    """
    pages = read_input(spark, data_dir, "listing_pages")
    extraction = Extraction(resolve_output_folder(spark, output))
    extraction.fetch(pages)
    extraction.process(read_input(spark, data_dir, "api_responses"))
    extraction.cleanup()
    return extraction.reconcile(pages)
