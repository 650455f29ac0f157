"""Patent-application analytics on Spark.

The package turns raw search-result pages of patent applications into a
deduplicated current-state corpus, searches it for watch-list targets
(companies, title keywords, classification codes, law firms) in one pass,
and derives per-target tables, portfolio metrics, rankings, text reports and
dashboard numbers.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.

Layout:
    functions  Column-expression helpers (text normalisation, status
               categories, date parsing, JSON scalar extraction).
    sources    Readers and writers: raw tables, watch lists, processed CSV
               tables, text reports, raw hit exports.
    operators  Reusable relational operators: corpus building, search,
               numbering, name resolution, technology scoring, ranking,
               data-quality audits, graph components.
    plans      The four target pipelines and their aggregates and reports.
    streaming  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
