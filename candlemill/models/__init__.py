"""Statistical models fitted to market-wide bar data."""
