"""The jobs: code book dimensions, the warehouse build, quality checks, reports and models."""
