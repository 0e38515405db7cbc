"""Publish one landing location per site and endpoint, where each crawl run replaces the previous one.

A location's current file set has the folders ``documents``, ``manifest`` and ``origin``. ``origin`` records the site,
endpoint and run, and is written even if the run has nothing else to publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.json_values import string
from bestiary.functions.sql_text import case_when, literal
from bestiary.model import LINK_TABLES
from bestiary.operators.frames import union_all
from bestiary.operators.joins import skew_join
from bestiary.plans.extraction.documents import (
    get_latest_response_ids,
    reduce_selected_responses,
)
from bestiary.plans.extraction.listings import (
    filter_crawl_pages,
    get_latest_pages,
    get_usable_pages,
)
from bestiary.plans.staging.files import split_files
from bestiary.session import exact_variants
from bestiary.sources.folders import Folder, OwnedFolder
from bestiary.sources.inputs import read_input
from bestiary.sources.json_arrays import (
    FILE_SET_PATH_SQL,
    publish_sets,
    read_whole_files,
    write_json_arrays,
)
from bestiary.sources.scratch import materialize, resolve_output_folder

_SOURCE_KEY = ["site", "endpoint"]
_SOURCE_RUN_KEY = [*_SOURCE_KEY, "run_id"]


def _folder_name_sql(text: str) -> str:
    """Build SQL for a path-safe folder name: a readable slug of column ``text`` plus a hash to avoid collisions."""
    slug = f"left(regexp_replace({text}, '[^A-Za-z0-9]+', '-'), 80)"
    return f"concat_ws('-', '{text}', {slug}, left(sha2({text}, 256), 20))"


_LOCATION = f"concat({_folder_name_sql('site')}, '/', {_folder_name_sql('endpoint')})"


class SiteLanding:
    """The landing locations under ``folder``, which the staging loader can ingest individually or together."""

    def __init__(self, folder: Folder):
        self.folder = folder
        folder.create()

    def publish(self, pages: DataFrame, responses: DataFrame) -> None:
        """Overwrite each location with its latest run that has a usable page, unless a newer run is already published."""
        listings = materialize(
            get_latest_pages(
                get_usable_pages(filter_crawl_pages(pages)), ["urls"], _SOURCE_RUN_KEY
            )
        )
        latest_runs = (
            union_all([listings, self.origins()])
            .groupBy(*_SOURCE_KEY)
            .agg(F.max("run_id").alias("run_id"))
        )
        listings = materialize(
            skew_join(listings, latest_runs, _SOURCE_RUN_KEY, "left_semi")
        )
        origins = listings.select(*_SOURCE_RUN_KEY).distinct()
        manifests = listings.selectExpr(
            *_SOURCE_RUN_KEY, "explode(array_compact(urls)) AS url"
        ).distinct()
        documents = reduce_selected_responses(
            responses,
            get_latest_response_ids(responses).join(manifests, ["run_id", "url"]),
        )

        output_specs = {
            "origin": (origins, "'origin'", "to_json(struct(*))"),
            "manifest": (manifests, "'manifest'", "to_json(struct(*))"),
            "documents": (documents.filter("reason IS NULL"), "endpoint", "document"),
        }
        elements = union_all(
            df.selectExpr(
                f"{_LOCATION} || '/{name}' AS directory",
                f"{suffix_sql} AS ending",
                f"{element_sql} AS element",
            )
            for name, (df, suffix_sql, element_sql) in output_specs.items()
        )
        pending = OwnedFolder(self.folder, "_pending")
        try:
            rebalanced = elements.hint("rebalance", "directory")
            write_json_arrays(
                rebalanced,
                pending,
                element="element",
                directory="directory",
                ending="ending",
            )
            publish_sets(
                origins.selectExpr(f"{_LOCATION} AS location"), pending, self.folder
            )
        finally:
            pending.remove()

    def origins(self) -> DataFrame:
        """Return the site, endpoint and run of each ``published`` file set."""
        origin_sql = "from_json(content, 'array<struct<site: string, endpoint: string, run_id: bigint>>')"
        return self._files("origin", ending="origin").selectExpr(
            "published", f"inline({origin_sql})"
        )

    def documents(self) -> DataFrame:
        """Return all current documents, parsed by :func:`split_files` and joined to their origin."""
        return skew_join(
            split_files(self._files("documents")),
            materialize(self.origins()),
            ["published"],
        )

    def _files(self, part: str, ending: str = "") -> DataFrame:
        files = read_whole_files(self.folder, ending).filter(
            f"path RLIKE '/{part}/[^/]*$'"
        )
        return files.selectExpr(f"{FILE_SET_PATH_SQL} AS published", "content")


def republish_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest run's manifest and documents to a stable location per site and endpoint under ``landing``.

    A run with a usable page overwrites the whole location, even if it has fewer documents or none. For each listed URL,
    the run's latest successful response is landed if it can be reduced. The result is read back from the locations:
    one row per document with its origin, ``id``, ``name`` and the number of ``elements`` in its list.
    """
    landing = SiteLanding(resolve_output_folder(spark, output) / "landing")
    landing.publish(
        *(
            read_input(spark, data_dir, name)
            for name in ("listing_pages", "api_responses")
        )
    )
    elements_sql = case_when(
        (
            f"endpoint = {literal(table.entity)}",
            f"try_variant_get(data, '$.{table.list_key}', 'array<struct<>>')",
        )
        for table in LINK_TABLES
    )
    name_sql = string("try_variant_get(data, '$.name')")
    columns = (
        "doc_id AS id",
        f"{name_sql} AS name",
        f"bigint(array_size({elements_sql})) AS elements",
    )
    with exact_variants(spark):
        return materialize(landing.documents().selectExpr(*_SOURCE_RUN_KEY, *columns))
