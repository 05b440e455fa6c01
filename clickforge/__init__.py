"""clickforge: display-advertising click data preparation and modelling on Spark.

The package turns impression logs, user and ad dimensions and behaviour logs into
training sets (behaviour profiles, enrichment joins, reproducible sampling and
stratified splits, fitted feature transforms, behaviour sequences and negative
sampling), trains and evaluates a two-tower click model, and reports metrics.
Everything is a function from DataFrames to DataFrames; jobs in ``plans`` read
Parquet tables from a folder given as an argument.
"""

__version__ = "0.1.0"
