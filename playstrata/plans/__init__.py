"""The bronze, silver and gold layer jobs and the daily refresh that orchestrates them."""
