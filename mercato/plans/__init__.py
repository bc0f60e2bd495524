"""Jobs over a folder of the five tables: reports, the report batch and validation."""
