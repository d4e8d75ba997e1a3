"""Statistical models trained on the form and odds tables with Spark ML."""
