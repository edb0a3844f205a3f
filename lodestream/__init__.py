"""lodestream: batch and streaming ingestion and analytics on Spark DataFrames.

The package moves HR tables between file formats, SQL databases, catalog tables and
keyed (latest-row-per-key) tables; answers join and count queries over them; counts
words; and parses, filters, routes and archives streams of vmstat lines, social posts
and agent event envelopes. Everything is expressed with the DataFrame / SQL API so that
Catalyst plans it and Tungsten runs it; Python runs only inside the one user-defined
function the product exposes on purpose.

Layout:
    functions/  column expressions (no Python per row)
    sources/    batch readers: files, JDBC, catalog, raw employee records
    sinks/      batch writers and the keyed table
    operators/  DataFrame -> DataFrame transformations, joins and aggregates
    streaming/  stream sources, micro-batch runners and stream sinks / routes
    plans/      end-to-end jobs over a directory of Parquet tables
    __main__    ``python -m lodestream``: run a batch job from the command line
"""

__version__ = "0.1.0"
