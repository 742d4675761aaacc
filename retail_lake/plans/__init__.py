"""Jobs of the lake: raw -> silver cleaning, gold models, quality suites and the daily refresh."""
