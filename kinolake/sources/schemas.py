"""Input schemas and the mapping from source column names to lake column names."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

TITLE_ID = "imdb_title_id"
NAME_ID = "imdb_name_id"


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields`` followed by nullable ``columns``."""
    return StructType([*fields, *(StructField(*column) for column in columns.items())])


TITLE_BASICS = schema(
    tconst=STRING,
    titletype=STRING,
    primarytitle=STRING,
    originaltitle=STRING,
    isadult=INT,
    startyear=INT,
    endyear=INT,
    runtimeminutes=INT,
    genres=STRING,
)
TITLE_AKAS = schema(
    titleid=STRING,
    ordering=INT,
    title=STRING,
    region=STRING,
    language=STRING,
    types=STRING,
    attributes=STRING,
    isoriginaltitle=INT,
)
TITLE_RATINGS = schema(tconst=STRING, averagerating=DOUBLE, numvotes=INT)
TITLE_PRINCIPALS = schema(
    tconst=STRING,
    ordering=INT,
    nconst=STRING,
    category=STRING,
    job=STRING,
    characters=STRING,
)
NAME_BASICS = schema(
    nconst=STRING,
    primaryname=STRING,
    birthyear=INT,
    deathyear=INT,
    primaryprofession=STRING,
    knownfortitles=STRING,
)

# The ten TMDB document fields stored in the lake.
DOCUMENT = schema(
    id=BIGINT,
    imdb_id=STRING,
    revenue=BIGINT,
    budget=BIGINT,
    overview=STRING,
    popularity=DOUBLE,
    release_date=STRING,
    status=STRING,
    vote_average=DOUBLE,
    vote_count=BIGINT,
)
_NAMED_ITEM = schema(id=BIGINT, name=STRING)
TMDB_RAW = schema(
    *DOCUMENT,
    title=STRING,
    adult=BOOLEAN,
    runtime=BIGINT,
    genres=ArrayType(_NAMED_ITEM),
    production_companies=ArrayType(_NAMED_ITEM),
    belongs_to_collection=_NAMED_ITEM,
)

TMDB_FILES = schema(file_name=STRING, fetched_at=TIMESTAMP, body=STRING)
RATING_UPDATES = schema(
    update_id=BIGINT,
    tconst=STRING,
    averagerating=DOUBLE,
    numvotes=INT,
    observed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
TITLE_DUMP_LINES = schema(line_no=BIGINT, line_text=STRING)
# CDC metadata columns that precede the new values in aka, credit and name change records.
_CHANGE = schema(change_id=BIGINT, received_at=TIMESTAMP, deleted=BOOLEAN)

INPUT_SCHEMAS = {
    "title_basics": TITLE_BASICS,
    "title_akas": TITLE_AKAS,
    "title_ratings": TITLE_RATINGS,
    "title_principals": TITLE_PRINCIPALS,
    "name_basics": NAME_BASICS,
    "tmdb_raw": TMDB_RAW,
    "tmdb_files": TMDB_FILES,
    "rating_updates": RATING_UPDATES,
    "title_dump_lines": TITLE_DUMP_LINES,
    "aka_changes": schema(*_CHANGE, *TITLE_AKAS),
    "credit_changes": schema(*_CHANGE, *TITLE_PRINCIPALS),
    "name_changes": schema(*_CHANGE, *NAME_BASICS),
}

# Version ordering columns for rating updates and crawled documents. Higher values are newer.
READING_VERSION = ("observed_at", "update_id")
CRAWL_VERSION = ("fetched_at", "file_name")

# Maps source column names to lake column names. Unlisted columns keep their names.
LAKE_NAMES = {
    "tconst": TITLE_ID,
    "titleid": TITLE_ID,
    "titletype": "title_type",
    "primarytitle": "primary_title",
    "originaltitle": "original_title",
    "isadult": "is_adult",
    "startyear": "start_year",
    "endyear": "end_year",
    "runtimeminutes": "runtime",
    "isoriginaltitle": "is_original_title",
    "averagerating": "imdb_avg_rating",
    "numvotes": "imdb_total_votes",
    "nconst": NAME_ID,
    "primaryname": "primary_name",
    "birthyear": "birth_year",
    "deathyear": "death_year",
    "primaryprofession": "primary_profession",
    "knownfortitles": "known_for_titles",
}
