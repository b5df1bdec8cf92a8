"""Output storage: report collections, Parquet tables and the cluster's shared scratch space."""
