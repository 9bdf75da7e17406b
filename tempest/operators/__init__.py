"""DataFrame -> DataFrame operators. Each works on batch DataFrames and, where
Spark can run the same plan incrementally, on streaming ones too."""
