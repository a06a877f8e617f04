"""Analytics on warehouse data and rule hits: audits, summaries, activity, networks and estimates."""
