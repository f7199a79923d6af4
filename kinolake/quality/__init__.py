"""Data quality audits of the inputs: profiling, completeness and rows a build would drop."""
