"""tagtide: Spark jobs for question-and-answer site snapshots.

The package turns landed search-API pages into dated snapshot tables, keeps
those tables clean and current, derives per-tag trend and contributor metrics,
and groups question titles into topics with TF-IDF, latent semantic analysis
and k-means.  Every job is a composition of DataFrame and MLlib operations, so
the heavy lifting runs on the executors and scales with the cluster.

Layout:
    sources    reading tables and landed pages, writing snapshot and metric tables
    functions  column expressions: dates, staff rules, markup and tokenisation
    operators  DataFrame -> DataFrame building blocks, grouped by subject
    plans      runnable jobs that read a data folder and write their outputs
    streaming  Structured Streaming ingestion of pages as they land
"""

__version__ = "0.1.0"
