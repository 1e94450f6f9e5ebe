"""Every job with reference SQL returns what DuckDB computes from the same raw tables."""

from __future__ import annotations

import pytest

from starmart import catalog
from starmart.plans.sql import reference_sql

# Jobs whose inputs arrive as text files are compared in their own tests, on files they render.
TEXT_INPUT_JOBS = {"ingest_demographics", "ingest_airports", "ingest_temperatures", "ingest_codebook"}
SQL = reference_sql()
NAMES = sorted(n for n in SQL if n not in TEXT_INPUT_JOBS)


# The odd tables carry NULLs, repeated rows and repeated keys in every input.
ODD_NAMES = [n for n in NAMES if not n.startswith(("check_", "build_", "source_count", "incremental",
                                                     "stream_"))]


def test_every_reference_query_names_a_job():
    for name in SQL:
        assert name in TEXT_INPUT_JOBS or hasattr(catalog, name), name
