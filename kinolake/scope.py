"""Year, region and language filters for builds and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    """Filter criteria for localized titles.

    An unset year or region (``None`` or blank) matches any non-null value. Rows with a null year
    or region are always excluded, because the stored tables are partitioned by those columns.
    Settings are compared as literals and never interpolated into SQL.
    """

    year: int | None = None
    region: str | None = None
    language: str = "en"
    include_unknown_language: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "year", None if _is_blank(self.year) else int(self.year)
        )
        object.__setattr__(
            self, "region", None if _is_blank(self.region) else self.region
        )

    def covers_year(self) -> Column:
        return _matches_setting("start_year", self.year)

    def covers_region(self) -> Column:
        return _matches_setting("region", self.region)

    def covers_partition(self) -> Column:
        return self.covers_region() & self.covers_year()

    def covers_language(self) -> Column:
        language = F.col("language")
        is_match = language == self.language
        return (
            is_match | language.isNull() if self.include_unknown_language else is_match
        )


def _is_blank(setting: object) -> bool:
    return setting is None or not str(setting).strip()


def _matches_setting(column: str, setting: object) -> Column:
    return (
        F.col(column).isNotNull()
        if setting is None
        else F.col(column) == F.lit(setting)
    )


AWARD_SCOPE = Scope(year=2021, region="US")
WORLDWIDE = Scope()
