"""Reports over the warehouse: counts, shares, ranks, cubes, correlations and sketches."""
