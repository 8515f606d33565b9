"""paysift: payment failure analytics on Spark DataFrames.

The package finds where online payments fail and what the failures cost. It reads a
star of payments (one fact, a raw text feed and six lookups), resolves each payment to
its current version, and breaks failure rates and lost value down by bank, payment
mode, device, time, merchant and payer. Every operator is a lazy DataFrame
transformation built from Spark's own functions, so Catalyst prunes, pushes down and
plans the work.

Layout:
    schemas      declared table schemas and text length limits
    session      a session builder with the settings the jobs expect
    functions/   Column expressions: exact rates, labels, time parts, hash draws
    sources/     typed table reads, CSV and JDBC sinks, the shared work folder
    operators/   DataFrame -> DataFrame analytics, checks, feed parsing, scoring
    plans/       multi-step jobs: all-or-nothing load, reports, incremental tables
    streaming/   Structured Streaming ingest and running aggregates
    jobs         one (spark, root) entry point per named query
"""

__version__ = "0.1.0"
