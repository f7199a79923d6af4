"""Storage layouts for the seven lake tables, listed in dependency order."""

from __future__ import annotations

from dataclasses import replace

from kinolake.sources.schemas import (
    BIGINT,
    DOCUMENT,
    DOUBLE,
    INT,
    NAME_ID,
    STRING,
    TITLE_ID,
    schema,
)
from kinolake.sources.tables import Layout

REGION_AND_YEAR = ("region", "start_year")


def _region_year_layout(**columns) -> Layout:
    # Co-locate a movie's rows from all regions so their repeated values compress in the shuffle.
    return Layout(
        schema(**columns), REGION_AND_YEAR, (TITLE_ID,), spread_by=("start_year",)
    )


LAYOUTS = {
    "movies_titles": _region_year_layout(
        imdb_title_id=STRING,
        title=STRING,
        is_adult=INT,
        language=STRING,
        region=STRING,
        start_year=INT,
    ),
    "tmdb_movies": Layout(DOCUMENT, compact=True),
    "movies_titles_details": _region_year_layout(
        imdb_title_id=STRING,
        title=STRING,
        original_title=STRING,
        primary_title=STRING,
        is_original_title=INT,
        ordering=INT,
        genres=STRING,
        language=STRING,
        region=STRING,
        overview=STRING,
        start_year=INT,
        runtime=INT,
        release_date=STRING,
    ),
    "movies_ratings": _region_year_layout(
        imdb_title_id=STRING,
        title=STRING,
        region=STRING,
        language=STRING,
        start_year=INT,
        imdb_total_votes=INT,
        imdb_avg_rating=DOUBLE,
        tmdb_total_votes=BIGINT,
        tmdb_avg_rating=DOUBLE,
    ),
    "movies_finances": _region_year_layout(
        imdb_title_id=STRING,
        title=STRING,
        language=STRING,
        region=STRING,
        start_year=INT,
        revenue=BIGINT,
        budget=BIGINT,
    ),
    # Sorted rather than partitioned by movie: a lookup still reads one file, and this avoids a
    # partition directory for every ten rows.
    "movies_principal_crew": Layout(
        schema(
            imdb_title_id=STRING,
            ordering=INT,
            imdb_name_id=STRING,
            category=STRING,
            job=STRING,
            characters=STRING,
        ),
        sort_by=(TITLE_ID, "ordering"),
    ),
    "movies_crew_names": Layout(
        schema(
            imdb_name_id=STRING,
            primary_name=STRING,
            birth_year=INT,
            death_year=INT,
            primary_profession=STRING,
            known_for_titles=STRING,
        ),
        partition_by=("birth_year",),
        sort_by=(NAME_ID,),
    ),
}
TABLES = tuple(LAYOUTS)

CREDITS_BY_MOVIE_LAYOUT = replace(
    LAYOUTS["movies_principal_crew"],
    partition_by=(TITLE_ID,),
    sort_by=("ordering",),
    small_folders=True,
)
