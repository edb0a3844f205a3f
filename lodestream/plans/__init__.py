"""End-to-end jobs. Each ``run_*`` function takes a SparkSession and the directory that
holds the input tables (one Parquet file or folder per table, named after the table)
and returns the job's result as a lazy DataFrame. Jobs that write (keyed tables, catalog
tables, files) write below a fresh folder of the shared checkpoint folder and return
what reading their output gives."""
