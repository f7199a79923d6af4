"""A Spark movie data lake that builds a Parquet star schema and reports from raw catalogue files."""

from kinolake.scope import AWARD_SCOPE, WORLDWIDE, Scope

__all__ = ["AWARD_SCOPE", "WORLDWIDE", "Scope"]
