"""The storage layer: five entity and four link tables, with their loads, repairs and data quality checks."""
