"""larder: warehouse sync and customer analytics for a grocery-delivery business on Spark.

The package turns landed API pages and report files into warehouse tables under the
merge policies the business uses (insert-only, upsert, change log, month refresh,
daily snapshot) and builds the CRM feeds (customer profile, delivered carts,
abandoned carts) from the operational order database.

Layout:
    functions  Column -> Column helpers (time, money, postcodes, text)
    sources    table readers, landed-page parsing, report-file parsing, CSV sink
    operators  DataFrame -> DataFrame building blocks (merges, link tables, ranking, graphs)
    plans      the jobs: order metrics, CRM exports, ingest loads, analytics
    streaming  Structured Streaming versions of the file loads and event dedup
"""

__all__ = ["session"]
