"""DataFrame operators: cleaning, features, regression, reports and ingestion."""
