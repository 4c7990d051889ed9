"""The reports.

staff     rosters, pay statistics, pay rankings and bonuses within departments
sales     reports over the current version of every sale (running totals, trends,
          rankings, shares, summaries, quality)
changes   staff change feed: master, salary history, month-end headcount
approx    approximate quantiles and distinct counts, heavy sellers, repeatable samples
modeling  seller forecasts and segments
publish   jobs that write tables: current sales, quarantine, published results,
          the full report run and the incremental load

``*_sql`` modules hold reference SQL (DuckDB dialect) stating what each exact report
returns; the tests compare the reports with it.
"""
