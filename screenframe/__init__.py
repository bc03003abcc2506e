"""screenframe: Spark jobs for wide gene-dependency score matrices.

Score files arrive as CSV text (one row per cell-line model, one column per
gene).  The package turns them into long columnar tables, parses gene
headers, joins model metadata, ranks and searches dependencies, summarises
score distributions, runs data-quality checks, exchanges tables over JDBC and
refreshes its outputs when source files change.

Layout:

* ``functions``  column expressions (CSV fields, header parsing, cells, terms)
* ``sources``    readers and writers (listing, score lines, model sheets,
                 versioned table store, JDBC)
* ``operators``  DataFrame -> DataFrame building blocks (top-k, unpivot,
                 distributions, search, quantiles, learning)
* ``plans``      the user-facing jobs, each ``job(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the discovery jobs
"""

__version__ = "0.1.0"
