"""variantlake: clinical cancer-variant analytics on Spark DataFrames.

The package turns a clinical variant warehouse, raw lab exports and public
catalogue files (clinical significance, somatic mutations, population
frequencies) into annotated somatic and germline cohorts, VCF files, gene
rankings and data-quality reports. Every job is a lazy DataFrame plan made of
built-in Spark expressions, so the same code runs in local mode and on a
cluster.

Layout:

* ``sources``    readers and writers: Parquet tables, VCF lines, delimited files, JDBC
* ``functions``  column expressions: contigs, INFO fields, description keys, sample types
* ``operators``  table-level jobs: joins, classification, aggregation, loads, exports
* ``plans``      named end-to-end queries that read a folder of tables
* ``streaming``  incremental ingest of lab exports with Structured Streaming
"""

__version__ = "0.1.0"
