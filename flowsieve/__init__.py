"""Network-flow classification on Spark: ingest flow records from CSV exports or a
message topic, train and apply a weighted random-forest pipeline, keep a prediction
store, and answer dashboard questions over it, in batch and as streams."""

__version__ = "0.1.0"
