"""starmart: a PySpark engine that turns coded traveller-arrival records into a checked star schema.

The package reads the raw inputs (arrival records, a SAS format code book, city demographics,
airports and city temperatures), derives lookup dimensions from the code book, cleans and gates the
arrival fact against its dimensions, writes a day-partitioned Parquet warehouse, checks it, and runs
reports over it. Every step is a DataFrame-to-DataFrame function so Catalyst plans whole jobs.

Subpackages:

* ``sources``   readers and writers (Parquet with declared schemas, delimited text, numbered text
                lines).
* ``functions`` Column expressions: SAS day counts, date parsing, text cleaning, rounding.
* ``operators`` reusable DataFrame operators: size-checked semi and anti joins, keyed merges,
                deduplication, ranking, shares, profiles.
* ``plans``     the jobs: code book dimensions, warehouse build, quality checks, reports,
                temperature series, incremental loads and models.
* ``streaming`` Structured Streaming versions of the ingest, counting, upsert and dedupe jobs.
"""

__all__ = ["session"]
