"""Logical plans for the data model: DataFrame transformations independent of storage."""
