"""folio: recommendation and data-quality jobs for book catalogs on Spark.

The package turns raw catalog, reader, rating, content and request-log tables
into cleaned tables, quality reports, similarity edges and ranked answers for
whole tables of requests.  Everything is expressed as DataFrame plans so that
Catalyst and adaptive execution choose joins, partitioning and pushdown.

Layout:
    functions/  column expressions (text normalisation, ISBN checks, vectors)
    operators/  DataFrame-in, DataFrame-out building blocks
    sources/    readers and writers (Parquet tables, CSV dialects, JDBC, model stores)
    plans/      end-to-end jobs over a folder of input tables
    streaming/  Structured Streaming jobs over the request log and request stream
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
