"""Temperature series jobs: climatology, station anomalies, country trends and gap filling."""
