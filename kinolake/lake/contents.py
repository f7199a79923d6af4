"""Query plans that derive each lake table from its inputs and upstream tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection
from typing import TypeVar

from pyspark.sql import DataFrame

from kinolake.lake.store import Lake
from kinolake.operators.checks import require_rows
from kinolake.operators.joins import semi_join, bloom_prefilter
from kinolake.plans import star_schema
from kinolake.scope import Scope
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.schemas import DOCUMENT, NAME_ID, TITLE_ID
from kinolake.sources.scratch import Scratch

Value = TypeVar("Value")

# Direct upstream dependencies of each lake table.
UPSTREAM_TABLES = {
    "movies_titles": (),
    "tmdb_movies": (),
    "movies_titles_details": ("tmdb_movies",),
    "movies_ratings": ("movies_titles", "tmdb_movies"),
    "movies_finances": ("movies_titles", "tmdb_movies"),
    "movies_principal_crew": ("movies_titles",),
    "movies_crew_names": ("movies_principal_crew",),
}
# Inputs that each table reads in addition to its upstream tables.
TABLE_INPUTS = {
    "movies_titles": ("title_basics", "title_akas"),
    "tmdb_movies": ("tmdb_raw",),
    "movies_titles_details": ("title_basics", "title_akas"),
    "movies_ratings": ("title_ratings",),
    "movies_finances": (),
    "movies_principal_crew": ("title_principals",),
    "movies_crew_names": ("name_basics",),
}


class TablePlans:
    """Query plans for the lake tables. Shareable across threads; opens each upstream table once."""

    def __init__(self, catalogue: Catalogue, lake: Lake, scope: Scope) -> None:
        self._catalogue = catalogue
        self._lake = lake
        self._scope = scope
        self._shared_titles: DataFrame | None = None
        self._opened: dict[str, object] = {}
        self._opening = {name: threading.Lock() for name in UPSTREAM_TABLES}

    def share_titles(self, tables: Collection[str], scratch: Scratch) -> None:
        """Materialize one scan of the two dumps for the non-empty check and both title tables."""
        if "movies_titles" in tables or "movies_titles_details" in tables:
            titles = self._local_titles(self._catalogue)
            if "movies_titles_details" not in tables:
                titles = titles.where(self._scope.covers_language())
                titles = titles.select(*star_schema.TITLE_COLUMNS)
            self._shared_titles = scratch.materialize(titles)

    def share(self, name: str, scratch: Scratch) -> DataFrame:
        """Materialize a copy of a table for downstream tables to read instead of its partitions."""
        self._opened[name] = scratch.materialize(self.of(name))
        return self._opened[name]

    def require_titles(self) -> None:
        """Raise if no titles are in scope, so an empty result cannot overwrite good data."""
        in_scope_df = self._local_titles(self._catalogue).where(
            self._scope.covers_language()
        )
        require_rows(in_scope_df, f"movies_titles for {self._scope}")

    def eligible(self, name: str) -> DataFrame | None:
        """Return the ids that can appear in a table, or ``None`` if it is unrestricted."""
        match name:
            case "tmdb_movies":
                return None
            case "movies_titles" | "movies_titles_details":
                return (
                    self._catalogue.movies()
                    .where(self._scope.covers_year())
                    .select(TITLE_ID)
                )
            case "movies_crew_names":
                return self._stored("movies_principal_crew").select(NAME_ID)
        return self._stored("movies_titles").select(TITLE_ID)

    def of(
        self, name: str, ids: DataFrame | None = None, **filtered_inputs: DataFrame
    ) -> DataFrame:
        """Build a table's DataFrame, optionally filtered by title or person ``ids``.

        Its upstream tables must already be written. ``filtered_inputs`` overrides catalogue inputs
        with DataFrames that are already filtered to these ids.
        """
        inputs = (
            self._catalogue.with_tables(**filtered_inputs)
            if filtered_inputs
            else self._catalogue
        )
        match name:
            case "movies_titles":
                return star_schema.movies_titles(
                    self._local_titles(inputs, ids), self._scope
                )
            case "tmdb_movies":
                return _filter_by_ids(inputs.table("tmdb_raw", DOCUMENT.names), ids)
            case "movies_titles_details":
                titles = self._local_titles(inputs, ids)
                return star_schema.movies_titles_details(titles, self._documents())
            case "movies_crew_names":
                credits = self._stored("movies_principal_crew")
                return star_schema.movies_crew_names(
                    inputs.people(), _filter_by_ids(credits, ids)
                )
        titles = _filter_by_ids(self._stored("movies_titles"), ids)
        match name:
            case "movies_ratings":
                return star_schema.movies_ratings(
                    titles, inputs.ratings(), self._documents()
                )
            case "movies_finances":
                return star_schema.movies_finances(titles, self._documents())
            case "movies_principal_crew":
                credits = inputs.credits()
                if ids is None:
                    credits = bloom_prefilter(credits, titles, TITLE_ID)
                return star_schema.movies_principal_crew(credits, titles)

    def _local_titles(
        self, inputs: Catalogue, ids: DataFrame | None = None
    ) -> DataFrame:
        if self._shared_titles is not None:
            return _filter_by_ids(self._shared_titles, ids)
        return star_schema.local_titles(
            _filter_by_ids(inputs.movies(), ids), inputs.akas(), self._scope
        )

    def _documents(self) -> star_schema.TitleDocuments:
        return self._once("tmdb_movies", star_schema.TitleDocuments)

    def _stored(self, name: str) -> DataFrame:
        return self._once(name, lambda df: df)

    def _once(self, name: str, transform: Callable[[DataFrame], Value]) -> Value:
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = transform(self._lake.read(name))
            return self._opened[name]


def _filter_by_ids(df: DataFrame, ids: DataFrame | None) -> DataFrame:
    return df if ids is None else semi_join(df, ids, ids.columns)
