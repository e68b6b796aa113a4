"""Where published rows go: the Parquet table target and the push target."""
